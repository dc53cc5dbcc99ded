SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, dimension_channel,
       count(*) AS event_count, sum(gmv) AS gmv, sum(refund) AS refunds,
       count(DISTINCT user_id) AS unique_users_count
FROM (SELECT *, time_window - to_minutes(unnest(range(5))) AS window_start FROM {{inputs/archive}})
GROUP BY window_start, dimension_channel
