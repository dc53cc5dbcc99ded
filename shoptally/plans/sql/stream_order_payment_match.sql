WITH events AS (
    SELECT * FROM {{inputs/valid_messages}} WHERE order_id NOT IN ('', 'None')
),
payments AS (
    SELECT order_id, event_time FROM events
    WHERE event_type = 'payment'
      AND coalesce(doc ->> '$.data.status', '') NOT IN ('failed', 'pending')
)
SELECT o.order_id, o.event_time AS ordered_at, min(p.event_time) AS paid_at,
       date_diff('second', o.event_time, min(p.event_time)) AS seconds_to_pay,
       min(p.event_time) IS NOT NULL AS is_paid
FROM events AS o
LEFT JOIN payments AS p
    ON p.order_id = o.order_id
   AND p.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 30 MINUTE
WHERE o.event_type = 'order'
GROUP BY o.order_id, o.event_time
