WITH money AS (
    SELECT order_id,
           count(*) FILTER (event_type = 'payment') AS payment_attempts,
           min(event_time) FILTER (
               event_type = 'payment' AND coalesce(status, '') NOT IN ('failed', 'pending')
           ) AS paid_at,
           count(*) FILTER (event_type = 'payment_refund') AS refund_events,
           sum(if(event_type = 'payment_refund', value, 0)) AS refunded_value
    FROM {{inputs/current_events}}
    WHERE event_type IN ('order', 'payment', 'payment_refund') AND order_id NOT IN ('', 'None')
    GROUP BY order_id
)
SELECT order_id, ordered_at, order_value, payment_attempts, paid_at, refunded_value,
       CASE WHEN ordered_at IS NULL THEN 'no_order'
            WHEN paid_at IS NULL THEN 'unpaid'
            WHEN refund_events = 0 THEN 'paid'
            WHEN refunded_value - order_value > 0.005 THEN 'over_refunded'
            WHEN order_value - refunded_value > 0.005 THEN 'partly_refunded'
            ELSE 'refunded' END AS settlement
FROM money LEFT JOIN {{inputs/first_orders}} USING (order_id)
