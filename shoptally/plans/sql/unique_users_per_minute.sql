SELECT time_window AS minute_window, list_unique(flatten(list(users)))::BIGINT AS unique_users_count
FROM {{inputs/states}}
GROUP BY time_window
ORDER BY time_window DESC
