SELECT time_window,
       sum(metric_events)::BIGINT AS events_before, sum(archive_events)::BIGINT AS events_after,
       sum(metric_gmv) AS gmv_before, sum(archive_gmv) AS gmv_after,
       sum(metric_refunds) AS refunds_before, sum(archive_refunds) AS refunds_after
FROM {{inputs/archive_beside_metrics}}
GROUP BY time_window
HAVING bool_or(archive_events <> metric_events
               OR abs(archive_gmv - metric_gmv) > 0.005
               OR abs(archive_refunds - metric_refunds) > 0.005)
