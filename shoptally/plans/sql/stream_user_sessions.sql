WITH gaps AS (
    SELECT user_id, event_time, event_type,
           event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM {{inputs/archive}}
    WHERE user_id NOT IN ('', 'None')
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY event_time) AS session_number
    FROM gaps
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'order') AS order_events,
       count(*) FILTER (event_type = 'payment') AS payment_events,
       count(*) FILTER (event_type = 'payment_refund') AS refund_events
FROM numbered
GROUP BY user_id, session_number
