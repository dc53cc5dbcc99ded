-- Every archive row, whether it is current, and the payload of the row that is.
SELECT *,
       event_id IS NULL OR row_number() OVER versions = 1 AS is_current,
       first_value(payload_json) OVER versions AS current_payload
FROM {{inputs/archive}}
WINDOW versions AS (
    PARTITION BY event_id, event_time
    ORDER BY ingest_time DESC, event_source DESC, event_type DESC, order_id DESC, user_id DESC,
             dimension_channel DESC, payload_json DESC, is_deleted DESC)
