-- Exact counts, which the sketches equal up to 65,536 users.
WITH audiences AS (
    SELECT strftime(time_window, '%Y%m')::INT AS event_month, dimension_channel AS channel,
           list(DISTINCT id) AS ids
    FROM (SELECT time_window, dimension_channel, unnest(users) AS id FROM {{inputs/states}})
    WHERE id NOT IN ('', 'None')
    GROUP BY ALL
)
SELECT a.event_month, a.channel AS channel_a, b.channel AS channel_b,
       len(a.ids) AS users_a, len(b.ids) AS users_b,
       list_unique(a.ids || b.ids)::BIGINT AS users_either,
       users_a + users_b - users_either AS users_both
FROM audiences AS a JOIN audiences AS b ON a.event_month = b.event_month AND a.channel < b.channel
