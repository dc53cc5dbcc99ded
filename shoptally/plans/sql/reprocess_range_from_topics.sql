WITH contents AS (
    SELECT time_window, dimension_channel, 1 AS archived, false AS is_new FROM {{inputs/archive}}
    UNION ALL BY NAME
    SELECT *, false AS is_new FROM {{inputs/states}}
    UNION ALL BY NAME
    SELECT time_window, dimension_channel, 1 AS archived, 1 AS events, gmv, refund, true AS is_new
    FROM {{inputs/newest_messages}}
)
SELECT date_trunc('hour', time_window) AS event_hour, dimension_channel,
       coalesce(sum(archived), 0)::BIGINT AS archived_rows,
       coalesce(sum(events), 0)::BIGINT AS total_events_count,
       coalesce(sum(gmv), 0) AS total_gmv_sum,
       coalesce(sum(refund), 0) AS total_refund_sum
FROM contents
WHERE is_new = (time_window >= TIMESTAMP '2026-04-02 12:00:00'
                AND time_window < TIMESTAMP '2026-04-03')
GROUP BY ALL
