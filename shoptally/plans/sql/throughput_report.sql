SELECT date_trunc('hour', ingest_time) AS ingest_hour,
       sum(stored)::BIGINT AS row_count, sum(stored) / 3600 AS mean_per_second,
       count(*) AS active_seconds, count(*) FILTER (stored >= 100) AS seconds_at_target,
       max(stored) AS peak_per_second,
       first(ingest_time ORDER BY stored DESC, ingest_time) AS peak_second
FROM (SELECT ingest_time, count(*) AS stored FROM {{inputs/archive}} GROUP BY ALL)
GROUP BY ALL
