SELECT count(*) AS total_count FROM raw_events
