WITH versions AS (
    SELECT * FROM {{inputs/archive}}
    WHERE event_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id, event_time, ingest_time
        ORDER BY event_source DESC, event_type DESC, order_id DESC, user_id DESC,
                 dimension_channel DESC, payload_json DESC, is_deleted DESC)
),
revisions AS (
    SELECT * FROM versions
    QUALIFY payload_json IS DISTINCT FROM
        lag(payload_json) OVER (PARTITION BY event_id, event_time ORDER BY ingest_time)
)
SELECT event_id, event_time, (row_number() OVER in_order)::INT AS revision_number,
       ingest_time AS valid_from, lead(ingest_time) OVER in_order AS valid_to,
       dimension_channel, amount
FROM revisions
WINDOW in_order AS (PARTITION BY event_id, event_time ORDER BY ingest_time)
QUALIFY count(*) OVER (PARTITION BY event_id, event_time) > 1
