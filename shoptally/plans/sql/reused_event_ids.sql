SELECT event_id, count(*) AS stored_rows, count(DISTINCT event_time) AS distinct_times,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(DISTINCT user_id) AS distinct_users
FROM {{inputs/archive}}
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING distinct_times > 1
