SELECT event_source, partition_id, msg_offset, event_id, event_time, time_window,
       strftime(event_time, '%Y%m')::INT AS event_month,
       event_type, order_id, user_id, dimension_channel, payload_json
FROM {{inputs/valid_messages}}
