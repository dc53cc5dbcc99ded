SELECT user_id, count(*) AS event_count, count(*) FILTER (event_type = 'order') AS order_events,
       sum(gmv) AS gmv, sum(refund) AS refunds,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       last(dimension_channel ORDER BY event_time, ingest_time, dimension_channel) AS last_channel
FROM {{inputs/archive}}
WHERE user_id NOT IN ('', 'None')
GROUP BY user_id
