WITH archive AS {{inputs/archive}},
objects AS (
    SELECT event_source, ingest_time, 'top' AS field_level, doc::JSON AS object FROM archive
    UNION ALL
    SELECT event_source, ingest_time, 'data', doc -> 'data' FROM archive
    WHERE json_type(doc, 'data') = 'OBJECT'
),
fields AS (
    SELECT * EXCLUDE (object), unnest(json_keys(object)) AS field_name,
           unnest(json_type(object, '$.*')) AS sql_type
    FROM objects
)
SELECT event_source, field_level, field_name,
       CASE WHEN sql_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN sql_type = 'VARCHAR' THEN 'string'
            ELSE lower(sql_type) END AS json_type,
       count(*) AS row_count, min(ingest_time) AS first_seen, max(ingest_time) AS last_seen
FROM fields
GROUP BY ALL
