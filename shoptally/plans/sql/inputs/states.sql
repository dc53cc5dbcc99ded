-- The metric states under short names, with times as plain UTC.
SELECT make_timestamp(epoch_us(time_window)) AS time_window, event_source, event_type,
       dimension_channel, total_events_state AS events, total_gmv_state AS gmv,
       refund_sum_state AS refund, refunded_order_count_state AS refund_events,
       unique_orders_state AS orders, unique_users_state AS users
FROM metrics_minutely
