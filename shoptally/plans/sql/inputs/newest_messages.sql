-- The message of each event that reached the broker last.
SELECT * FROM {{inputs/valid_messages}}
QUALIFY event_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY event_id, event_time
    ORDER BY broker_time DESC, topic DESC, partition_id DESC, msg_offset DESC)
