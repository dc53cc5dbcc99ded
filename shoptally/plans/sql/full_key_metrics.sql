SELECT time_window, event_source, event_type, dimension_channel, count(*) AS state_rows,
       sum(events)::BIGINT AS total_events_count,
       sum(gmv) AS total_gmv_sum,
       sum(refund) AS total_refund_sum,
       sum(refund_events)::BIGINT AS total_refunded_order_count,
       list_unique(flatten(list(orders)))::BIGINT AS unique_orders_count,
       list_unique(flatten(list(users)))::BIGINT AS unique_users_count
FROM {{inputs/states}}
GROUP BY ALL
