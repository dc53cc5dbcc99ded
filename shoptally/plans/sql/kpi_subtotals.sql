SELECT event_date,
       grouping(s.event_source, s.event_type, s.dimension_channel)::INT AS rolled_up,
       coalesce(s.event_source, '*') AS event_source,
       coalesce(s.event_type, '*') AS event_type,
       coalesce(s.dimension_channel, '*') AS dimension_channel,
       sum(events)::BIGINT AS total_events_count,
       sum(gmv) AS total_gmv_sum,
       sum(refund) AS total_refund_sum,
       sum(refund_events)::BIGINT AS total_refunded_order_count,
       list_unique(flatten(list(users)))::BIGINT AS unique_users_count
FROM (SELECT *, time_window::DATE AS event_date FROM {{inputs/states}}) AS s
GROUP BY event_date, CUBE (s.event_source, s.event_type, s.dimension_channel)
