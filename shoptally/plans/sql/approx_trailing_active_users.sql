-- Exact counts, which the sketches equal up to 65,536 users.
WITH days AS (
    SELECT time_window::DATE AS event_date, sum(events)::BIGINT AS event_count
    FROM {{inputs/states}}
    GROUP BY ALL
),
visits AS (
    SELECT DISTINCT *
    FROM (SELECT time_window::DATE AS seen_on, unnest(users) AS id FROM {{inputs/states}})
    WHERE id NOT IN ('', 'None')
)
SELECT event_date, event_count,
       count(DISTINCT id) FILTER (seen_on = event_date) AS users_1d,
       count(DISTINCT id) FILTER (seen_on > event_date - 7) AS users_7d,
       count(DISTINCT id) AS users_30d
FROM days LEFT JOIN visits ON seen_on BETWEEN event_date - 29 AND event_date
GROUP BY event_date, event_count
