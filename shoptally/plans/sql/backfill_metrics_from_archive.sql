WITH states AS (
    SELECT * FROM {{inputs/states}} WHERE strftime(time_window, '%Y%m') <> '202603'
    UNION ALL
    SELECT time_window, event_source, event_type, dimension_channel, 1, gmv, refund,
           (event_type = 'payment_refund')::INT, [order_id], [user_id]
    FROM {{inputs/current_events}}
    WHERE strftime(time_window, '%Y%m') = '202603'
)
SELECT time_window, event_source, event_type, dimension_channel,
       sum(events)::BIGINT AS total_events_count,
       sum(gmv) AS total_gmv_sum,
       sum(refund) AS total_refund_sum,
       sum(refund_events)::BIGINT AS total_refunded_order_count,
       list_unique(flatten(list(orders)))::BIGINT AS unique_orders_count,
       list_unique(flatten(list(users)))::BIGINT AS unique_users_count
FROM states
GROUP BY ALL
