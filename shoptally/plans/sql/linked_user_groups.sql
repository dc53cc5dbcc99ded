-- Each user takes the least label among their neighbours until no label changes.
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT user_id, order_id FROM {{inputs/current_events}}
    WHERE user_id NOT IN ('', 'None') AND order_id NOT IN ('', 'None')
),
stars AS (
    SELECT user_id, max(user_id) OVER (PARTITION BY order_id) AS neighbour FROM pairs
),
links AS MATERIALIZED (
    SELECT user_id, neighbour FROM stars UNION SELECT neighbour, user_id FROM stars
),
labelled (user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM pairs
    UNION ALL
    SELECT links.neighbour, min(changed.group_id)
    FROM labelled AS changed
    JOIN links ON links.user_id = changed.user_id
    JOIN recurring.labelled AS known ON known.user_id = links.neighbour
    WHERE changed.group_id < known.group_id
    GROUP BY links.neighbour
),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_size, count(DISTINCT order_id) AS group_orders
    FROM labelled JOIN pairs USING (user_id)
    GROUP BY group_id
)
SELECT user_id, group_id, group_size, group_orders FROM labelled JOIN sizes USING (group_id)
