-- Every archive row with its minute, the contents of its payload and its money.
WITH objects AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time,
                      make_timestamp(epoch_us(ingest_time)) AS ingest_time),
           CASE WHEN NOT json_valid(payload_json) THEN NULL
                WHEN json_type(payload_json) <> 'OBJECT' THEN NULL
                WHEN len(json_keys(payload_json)) <> list_unique(json_keys(payload_json)) THEN NULL
                -- DuckDB tolerates NaN, infinities and trailing commas.
                WHEN regexp_matches(regexp_replace(payload_json, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                                    '(?i)nan|inf|,\s*[\]}]') THEN NULL
                ELSE payload_json END AS doc
    FROM raw_events
),
fields AS (
    SELECT *,
           CASE WHEN json_type(doc, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> 'amount')::DOUBLE END AS amount,
           CASE WHEN json_type(doc, '$.data.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.data.amount')::DOUBLE END AS data_amount,
           CASE WHEN json_type(doc, '$.data.duration_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.data.duration_ms')::DOUBLE END AS duration,
           CASE WHEN json_type(doc, '$.data.status') = 'VARCHAR'
                THEN doc ->> '$.data.status' END AS status,
           coalesce((doc ->> 'source') IN ('LowLoadTest', 'HighLoadTest'), false) AS is_listed
    FROM objects
)
SELECT *,
       date_trunc('minute', event_time) AS time_window,
       coalesce(amount, data_amount, 0) AS value,
       if(event_type = 'order' AND is_listed, coalesce(amount, 0), 0) AS gmv,
       if(event_type = 'payment_refund', coalesce(amount, 0), 0) AS refund
FROM fields
