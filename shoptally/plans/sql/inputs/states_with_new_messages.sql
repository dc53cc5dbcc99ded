-- The stored states, and one for each valid message that arrived after they were written.
SELECT * FROM {{inputs/states}}
UNION ALL BY NAME
SELECT * FROM {{inputs/message_states}} WHERE broker_time >= TIMESTAMP '2026-04-03'
