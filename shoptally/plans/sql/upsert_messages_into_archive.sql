WITH merged AS (
    SELECT * FROM {{archive_backup_and_restore}}
    UNION ALL
    SELECT event_id, event_time, date_trunc('second', broker_time), event_source, event_type,
           order_id, user_id, dimension_channel, payload_json, 0::SMALLINT
    FROM {{inputs/valid_messages}}
)
SELECT * FROM merged
QUALIFY event_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY event_id, event_time
    ORDER BY ingest_time DESC, event_source DESC, event_type DESC, order_id DESC, user_id DESC,
             dimension_channel DESC, payload_json DESC, is_deleted DESC)
