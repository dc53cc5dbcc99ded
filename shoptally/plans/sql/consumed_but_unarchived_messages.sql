SELECT topic, partition_id, msg_offset, broker_time, event_id, event_time, event_type
FROM {{inputs/valid_messages}}
JOIN {{inputs/positions}} USING (topic, partition_id)
ANTI JOIN (SELECT event_id, event_time FROM {{inputs/archive}}) USING (event_id, event_time)
WHERE group_id = 'metrics-processor' AND msg_offset < next_offset AND event_id IS NOT NULL
