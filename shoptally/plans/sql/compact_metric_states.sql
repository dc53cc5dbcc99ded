SELECT * EXCLUDE (state_rows) FROM {{full_key_metrics}}
