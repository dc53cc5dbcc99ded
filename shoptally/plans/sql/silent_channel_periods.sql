WITH states AS {{inputs/states}},
gaps AS (
    SELECT dimension_channel,
           lag(time_window) OVER (PARTITION BY dimension_channel ORDER BY time_window)
               + INTERVAL 1 MINUTE AS silent_from,
           time_window AS resumed_at
    FROM (SELECT DISTINCT time_window, dimension_channel FROM states)
)
SELECT *,
       date_diff('minute', silent_from, resumed_at) AS silent_minutes,
       (SELECT coalesce(sum(events), 0)::BIGINT FROM states
        WHERE time_window >= silent_from AND time_window < resumed_at) AS other_events
FROM gaps
WHERE date_diff('minute', silent_from, resumed_at) >= 30
