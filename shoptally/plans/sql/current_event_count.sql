SELECT count(*) AS total_count FROM {{inputs/current_events}}
