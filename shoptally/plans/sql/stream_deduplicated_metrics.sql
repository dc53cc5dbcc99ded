SELECT time_window, event_source, event_type, dimension_channel,
       count(*) AS total_events_count, sum(gmv) AS total_gmv_sum, sum(refund) AS total_refund_sum,
       count(*) FILTER (event_type = 'payment_refund') AS total_refunded_order_count
FROM {{inputs/newest_messages}}
GROUP BY ALL
