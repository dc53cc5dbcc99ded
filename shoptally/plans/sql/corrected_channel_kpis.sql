WITH channels AS (
    SELECT time_window, dimension_channel,
           count(*) AS total_events_count,
           sum(if(event_type = 'order', value, 0)) AS total_gmv_sum,
           sum(if(event_type = 'payment_refund', value, 0)) AS total_refund_sum,
           count(*) FILTER (event_type = 'payment_refund') AS total_refunded_order_count,
           count(DISTINCT order_id) FILTER (order_id NOT IN ('', 'None')) AS unique_orders_count,
           count(DISTINCT user_id) FILTER (user_id NOT IN ('', 'None')) AS unique_users_count
    FROM {{inputs/current_events}}
    GROUP BY ALL
)
SELECT *,
       if(total_gmv_sum > 0, total_refund_sum / total_gmv_sum, 0) AS gmv_refund_rate_ratio,
       if(total_events_count > 0, total_refunded_order_count / total_events_count, 0)
           AS order_refund_rate_ratio
FROM channels
