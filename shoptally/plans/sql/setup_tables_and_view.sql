SELECT relation_name, strftime(time, '%Y%m')::INT AS event_month, count(*) AS row_count
FROM (
    SELECT 'raw_events' AS relation_name, event_time AS time FROM {{inputs/archive}}
    UNION ALL
    SELECT 'metrics_minutely', time_window FROM {{inputs/states}}
    UNION ALL
    SELECT 'metrics_aggregated_minutely', time_window FROM {{channel_kpis_minutely}}
)
GROUP BY ALL
