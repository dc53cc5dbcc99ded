SELECT strftime(event_time, '%Y%m')::INT AS event_month, event_id, event_time, ingest_time,
       event_source, event_type, order_id, user_id, dimension_channel
FROM {{inputs/archive}}
WHERE event_time >= TIMESTAMP '2026-03-31 23:00:00' AND event_time < TIMESTAMP '2026-04-01 01:00:00'
