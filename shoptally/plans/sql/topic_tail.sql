SELECT topic, partition_id, msg_offset, broker_time, reason, payload_json
FROM {{inputs/decoded_messages}}
QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset DESC) <= 5
