WITH periods AS (
    SELECT grain, date_trunc(grain, time_window)::TIMESTAMP AS period_start, dimension_channel,
           sum(events)::BIGINT AS total_events_count,
           sum(gmv) AS total_gmv_sum,
           sum(refund) AS total_refund_sum,
           sum(refund_events)::BIGINT AS total_refunded_order_count,
           list_unique(flatten(list(orders)))::BIGINT AS unique_orders_count,
           list_unique(flatten(list(users)))::BIGINT AS unique_users_count
    FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM {{inputs/states}})
    GROUP BY ALL
)
SELECT *,
       if(total_gmv_sum > 0, total_refund_sum / total_gmv_sum, 0) AS gmv_refund_rate_ratio,
       if(total_events_count > 0, total_refunded_order_count / total_events_count, 0)
           AS order_refund_rate_ratio
FROM periods
