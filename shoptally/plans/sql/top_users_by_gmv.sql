WITH buyers AS (
    SELECT event_time::DATE AS event_date, dimension_channel, user_id,
           round(sum(gmv), 2) AS gmv, count(*) AS order_events
    FROM {{inputs/current_events}}
    WHERE event_type = 'order' AND is_listed AND user_id NOT IN ('', 'None')
    GROUP BY ALL
)
SELECT event_date, dimension_channel,
       (row_number() OVER (PARTITION BY event_date, dimension_channel
                           ORDER BY gmv DESC, user_id))::INT AS user_rank,
       user_id, gmv, order_events
FROM buyers
QUALIFY user_rank <= 10
