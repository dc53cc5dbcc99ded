SELECT time_window, dimension_channel,
       sum(per_type.total_events_count)::BIGINT AS total_events_count,
       sum(per_type.total_gmv_sum) AS total_gmv_sum,
       sum(per_type.total_refund_sum) AS total_refund_sum,
       sum(per_type.total_refunded_order_count)::BIGINT AS total_refunded_order_count,
       max(per_type.unique_orders_count) AS unique_orders_count,
       max(per_type.unique_users_count) AS unique_users_count,
       if(sum(per_type.total_gmv_sum) > 0,
          sum(per_type.total_refund_sum) / sum(per_type.total_gmv_sum), 0) AS gmv_refund_rate_ratio,
       if(sum(per_type.total_events_count) > 0,
          sum(per_type.total_refunded_order_count) / sum(per_type.total_events_count), 0)
           AS order_refund_rate_ratio
FROM {{full_key_metrics}} AS per_type
GROUP BY time_window, dimension_channel
ORDER BY time_window DESC, dimension_channel
