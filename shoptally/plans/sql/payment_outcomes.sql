SELECT date_trunc('hour', event_time) AS event_hour, dimension_channel,
       count(*) AS payment_count,
       count(*) FILTER (status = 'success') AS success_count,
       count(*) FILTER (status = 'failed') AS failed_count,
       count(*) FILTER (status = 'pending') AS pending_count,
       payment_count - success_count - failed_count - pending_count AS other_count,
       failed_count / nullif(success_count + failed_count, 0) AS failure_rate,
       avg(duration) AS mean_duration_ms,
       list(duration ORDER BY duration NULLS LAST)[(count(duration) * 95 + 99) // 100]
           AS p95_duration_ms
FROM {{inputs/current_events}}
WHERE event_type = 'payment'
GROUP BY event_hour, dimension_channel
