-- Every message with its event fields and the reason, if any, to reject it.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS payload_json FROM {{inputs/messages}}
),
objects AS (
    SELECT *,
           CASE WHEN NOT json_valid(payload_json) THEN NULL
                WHEN json_type(payload_json) <> 'OBJECT' THEN NULL
                WHEN len(json_keys(payload_json)) <> list_unique(json_keys(payload_json)) THEN NULL
                -- DuckDB tolerates NaN, infinities and trailing commas.
                WHEN regexp_matches(regexp_replace(payload_json, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                                    '(?i)nan|inf|,\s*[\]}]') THEN NULL
                ELSE payload_json END AS doc
    FROM texts
),
times AS (
    SELECT *,
           regexp_extract(
               doc ->> 'event_time',
               '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:[.,]\d+)?)?)?'
               || '(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?)?$',
               ['date', 'h', 'm', 's', 'sign', 'zone_h', 'zone_m']) AS t
    FROM objects
),
events AS (
    SELECT * EXCLUDE (t),
           doc ->> 'event_id' AS event_id,
           try_cast(t.date AS DATE) + to_seconds(
               ('0' || t.h)::INT * 3600 + ('0' || t.m)::INT * 60 + ('0' || t.s)::INT
               - (t.sign || '1')::INT
                 * (('0' || t.zone_h)::INT * 3600 + ('0' || t.zone_m)::INT * 60)
           ) AS event_time,
           topic AS event_source,
           coalesce(doc ->> 'event_type', 'None') AS event_type,
           if(json_exists(doc, 'order_id'), coalesce(doc ->> 'order_id', 'None'), '') AS order_id,
           if(json_exists(doc, 'user_id'), coalesce(doc ->> 'user_id', 'None'), '') AS user_id,
           if(json_exists(doc, 'dimension_channel'),
              coalesce(doc ->> 'dimension_channel', 'None'), 'Unknown') AS dimension_channel,
           CASE WHEN json_type(doc, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> 'amount')::DOUBLE END AS amount,
           coalesce((doc ->> 'source') IN ('LowLoadTest', 'HighLoadTest'), false) AS is_listed
    FROM times
)
SELECT *,
       CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN coalesce(doc ->> 'event_time', '') = '' THEN 'missing_time'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN json_exists(doc, 'amount') AND amount IS NULL
                 AND (event_type = 'payment_refund' OR (event_type = 'order' AND is_listed))
            THEN 'bad_amount' END AS reason
FROM events
