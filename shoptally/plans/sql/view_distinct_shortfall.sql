WITH viewed AS (
    SELECT time_window, dimension_channel,
           unique_users_count AS view_users, unique_orders_count AS view_orders
    FROM {{channel_kpis_minutely}}
),
united AS (
    SELECT time_window, dimension_channel,
           list_unique(flatten(list(users)))::BIGINT AS true_users,
           list_unique(flatten(list(orders)))::BIGINT AS true_orders
    FROM {{inputs/states}}
    GROUP BY ALL
)
SELECT time_window, dimension_channel, view_users, true_users, view_orders, true_orders
FROM viewed JOIN united USING (time_window, dimension_channel)
WHERE true_users > view_users OR true_orders > view_orders
