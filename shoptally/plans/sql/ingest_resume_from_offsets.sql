WITH placed AS (
    SELECT topic, partition_id, msg_offset, reason, next_offset AS start_offset,
           coalesce(msg_offset >= next_offset, true) AS is_read
    FROM {{inputs/decoded_messages}}
    LEFT JOIN (SELECT * FROM {{inputs/positions}} WHERE group_id = 'metrics-processor')
        USING (topic, partition_id)
)
SELECT topic, partition_id, start_offset,
       count(*) FILTER (is_read) AS read_count,
       count(*) FILTER (is_read AND reason IS NULL) AS accepted_count,
       count(reason) FILTER (is_read) AS rejected_count,
       coalesce(max(msg_offset) FILTER (is_read) + 1, start_offset) AS committed_offset
FROM placed
GROUP BY topic, partition_id, start_offset
