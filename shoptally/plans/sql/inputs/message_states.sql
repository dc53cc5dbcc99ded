-- One state per valid message, in the columns of inputs/states.
SELECT time_window, event_source, event_type, dimension_channel, 1 AS events, gmv, refund,
       (event_type = 'payment_refund')::INT AS refund_events,
       [order_id] AS orders, [user_id] AS users, broker_time, doc
FROM {{inputs/valid_messages}}
