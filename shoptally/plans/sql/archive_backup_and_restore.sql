SELECT event_id, event_time, ingest_time, event_source, event_type, order_id, user_id,
       dimension_channel, payload_json, is_deleted
FROM {{inputs/archive}}
