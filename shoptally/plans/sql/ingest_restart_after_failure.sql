SELECT date_trunc('hour', event_time) AS event_hour, event_source,
       count(*) AS archived_rows, sum(gmv) AS archived_gmv,
       count(*) AS metric_events, sum(gmv) AS metric_gmv, sum(refund) AS metric_refunds
FROM {{inputs/valid_messages}}
GROUP BY ALL
