WITH refunds AS (
    SELECT order_id, sum(value) AS refunded FROM {{inputs/current_events}}
    WHERE event_type = 'payment_refund'
    GROUP BY order_id
),
hours AS (
    SELECT date_trunc('hour', ordered_at) AS order_hour, dimension_channel,
           count(*) AS order_count, sum(order_value) AS order_value,
           count(refunded) AS refunded_orders, coalesce(sum(refunded), 0) AS refunded_value
    FROM {{inputs/first_orders}} LEFT JOIN refunds USING (order_id)
    GROUP BY ALL
)
SELECT *, refunded_orders / order_count AS refunded_order_share,
       if(order_value > 0, refunded_value / order_value, 0) AS refunded_value_share
FROM hours
