SELECT time_window, dimension_channel,
       count(*) FILTER (is_timely) AS timely_events, count(*) AS final_events,
       sum(if(is_timely, gmv, 0)) AS timely_gmv, sum(gmv) AS final_gmv,
       count(DISTINCT user_id) FILTER (is_timely) AS timely_users,
       count(DISTINCT user_id) AS final_users,
       max(ingest_time) AS settled_at
FROM (SELECT *, ingest_time < time_window + INTERVAL 65 SECOND AS is_timely FROM {{inputs/archive}})
GROUP BY time_window, dimension_channel
HAVING NOT bool_and(is_timely)
