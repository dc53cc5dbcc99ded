SELECT topic, partition_id, msg_offset, broker_time, reason, msg_value
FROM {{inputs/decoded_messages}}
WHERE reason IS NOT NULL
