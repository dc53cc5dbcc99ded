WITH events AS (SELECT *, user_id IN ('48524', '48835') AS is_erased FROM {{inputs/archive}}),
states AS (SELECT * FROM {{inputs/states}}),
affected AS (
    SELECT time_window, event_source, event_type, dimension_channel FROM events WHERE is_erased
    UNION
    SELECT time_window, event_source, event_type, dimension_channel FROM states
    WHERE list_has_any(users, ['48524', '48835'])
),
remaining AS (
    SELECT * FROM states
    ANTI JOIN affected USING (time_window, event_source, event_type, dimension_channel)
    UNION ALL BY NAME
    SELECT time_window, event_source, event_type, dimension_channel, 1 AS events, gmv, refund,
           (event_type = 'payment_refund')::INT AS refund_events,
           [order_id] AS orders, [user_id] AS users
    FROM events SEMI JOIN affected USING (time_window, event_source, event_type, dimension_channel)
    WHERE NOT is_erased
    UNION ALL BY NAME
    SELECT time_window, event_source, event_type, dimension_channel, 1 AS archived
    FROM events WHERE NOT is_erased
)
SELECT time_window, event_source, event_type, dimension_channel,
       count(archived) AS archived_rows,
       coalesce(sum(events), 0)::BIGINT AS total_events_count,
       coalesce(sum(gmv), 0) AS total_gmv_sum,
       coalesce(sum(refund), 0) AS total_refund_sum,
       coalesce(sum(refund_events), 0)::BIGINT AS total_refunded_order_count,
       list_unique(flatten(list(orders)))::BIGINT AS unique_orders_count,
       list_unique(flatten(list(users)))::BIGINT AS unique_users_count
FROM remaining
GROUP BY ALL
