WITH lags AS (
    SELECT date_trunc('minute', ingest_time) AS ingest_minute, event_source,
           date_diff('second', event_time, ingest_time) AS lag
    FROM {{inputs/archive}}
)
SELECT ingest_minute, event_source, count(*) AS row_count,
       count(*) FILTER (lag < 0) AS early_count,
       count(*) FILTER (lag BETWEEN 0 AND 4) AS on_time_count,
       count(*) FILTER (lag >= 5) AS late_count,
       list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS p50_lag_s,
       list(lag ORDER BY lag)[(count(*) * 95 + 99) // 100] AS p95_lag_s,
       list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99_lag_s,
       max(lag) AS max_lag_s
FROM lags
GROUP BY ingest_minute, event_source
