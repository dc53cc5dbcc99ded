WITH events AS (
    SELECT *, CASE WHEN json_type(doc, '$.data.items_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN (doc ->> '$.data.items_count')::DOUBLE END AS items
    FROM {{inputs/current_events}}
)
SELECT event_id, event_time, event_type, order_id,
       CASE WHEN json_type(doc, 'source') = 'VARCHAR' THEN doc ->> 'source' END AS source_tag,
       amount, data_amount,
       CASE WHEN items = trunc(items)
            THEN try_cast(doc ->> '$.data.items_count' AS BIGINT) END AS items_count,
       CASE WHEN duration = trunc(duration)
            THEN try_cast(doc ->> '$.data.duration_ms' AS BIGINT) END AS duration_ms,
       status AS payment_status, gmv AS gmv_amount, refund AS refund_amount
FROM events
