SELECT * FROM {{unique_users_per_minute}} ORDER BY minute_window DESC LIMIT 10
