-- Streamed rows are stamped with the present time, so they replace stored versions. Among
-- themselves they are told apart by batch, which is why rows are not counted per channel.
WITH events AS (
    SELECT event_id, event_time FROM {{inputs/archive}}
    UNION ALL
    SELECT event_id, event_time FROM {{inputs/valid_messages}}
    WHERE broker_time >= TIMESTAMP '2026-04-03'
),
contents AS (
    SELECT event_time AS time_window, if(event_id IS NULL, count(*), 1) AS archived
    FROM events
    GROUP BY event_id, event_time
    UNION ALL BY NAME
    SELECT * FROM {{inputs/states_with_new_messages}}
)
SELECT date_trunc('hour', time_window) AS event_hour,
       coalesce(sum(archived), 0)::BIGINT AS archived_rows,
       coalesce(sum(events), 0)::BIGINT AS total_events_count,
       coalesce(sum(gmv), 0) AS total_gmv_sum,
       coalesce(sum(refund), 0) AS total_refund_sum
FROM contents
GROUP BY ALL
