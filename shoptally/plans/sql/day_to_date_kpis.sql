WITH minutes AS (
    SELECT time_window, dimension_channel,
           sum(events) AS events, sum(gmv) AS gmv, sum(refund) AS refund
    FROM {{inputs/states}}
    GROUP BY ALL
),
first_visits AS (
    SELECT min(time_window) AS time_window, dimension_channel
    FROM (SELECT time_window, dimension_channel, unnest(users) AS id FROM {{inputs/states}}) AS s
    WHERE id IS NOT NULL
    GROUP BY s.time_window::DATE, dimension_channel, id
),
arrivals AS (
    SELECT time_window, dimension_channel, count(*) AS users FROM first_visits GROUP BY ALL
)
SELECT time_window, dimension_channel,
       (sum(events) OVER so_far)::BIGINT AS events_to_date,
       sum(gmv) OVER so_far AS gmv_to_date,
       sum(refund) OVER so_far AS refunds_to_date,
       (sum(coalesce(users, 0)) OVER so_far)::BIGINT AS users_to_date,
       coalesce(users, 0) AS new_users
FROM minutes LEFT JOIN arrivals USING (time_window, dimension_channel)
WINDOW so_far AS (PARTITION BY time_window::DATE, dimension_channel ORDER BY time_window)
