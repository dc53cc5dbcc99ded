WITH hourly AS (
    SELECT dimension_channel, date_trunc('hour', time_window) AS hour_start,
           sum(events) AS events, sum(gmv) AS gmv
    FROM {{inputs/states}}
    GROUP BY ALL
),
grid AS (
    SELECT dimension_channel,
           unnest((SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)
                   FROM hourly)) AS hour_start
    FROM (SELECT DISTINCT dimension_channel FROM hourly)
),
filled AS (
    SELECT dimension_channel, hour_start,
           coalesce(events, 0)::BIGINT AS event_count, coalesce(gmv, 0) AS gmv
    FROM grid LEFT JOIN hourly USING (dimension_channel, hour_start)
)
SELECT *,
       (sum(event_count) OVER last_day)::BIGINT AS events_24h,
       sum(gmv) OVER last_day AS gmv_24h,
       lag(gmv, 24) OVER last_day AS gmv_day_before,
       CASE WHEN gmv_day_before > 0.005 THEN gmv / gmv_day_before END AS gmv_day_ratio
FROM filled
WINDOW last_day AS (PARTITION BY dimension_channel ORDER BY hour_start ROWS 23 PRECEDING)
