WITH readings AS (
    SELECT group_id, topic, partition_id, next_offset, msg_offset, broker_time,
           coalesce(msg_offset >= next_offset, true) AS is_unread
    FROM {{inputs/messages}}
    JOIN (SELECT DISTINCT group_id, topic FROM offset_commits) USING (topic)
    LEFT JOIN {{inputs/positions}} USING (group_id, topic, partition_id)
)
SELECT group_id, topic, partition_id, next_offset AS committed_offset,
       max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (is_unread) AS unread_count,
       min(broker_time) FILTER (is_unread) AS oldest_unread_time,
       coalesce((epoch_us(max(broker_time)) - epoch_us(oldest_unread_time)) // 1000000, 0)
           AS lag_seconds
FROM readings
GROUP BY group_id, topic, partition_id, next_offset
