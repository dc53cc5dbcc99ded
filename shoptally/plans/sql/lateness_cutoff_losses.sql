WITH events AS (
    SELECT event_source, gmv,
           date_diff('second', event_time,
                     if(event_id IS NULL, ingest_time,
                        min(ingest_time) OVER (PARTITION BY event_id, event_time))) AS lateness
    FROM {{inputs/ranked_archive}}
    QUALIFY is_current
)
SELECT event_source, cutoff_seconds,
       count(*) FILTER (lateness > cutoff_seconds) AS lost_events,
       lost_events / count(*) AS lost_event_share,
       sum(if(lateness > cutoff_seconds, gmv, 0)) AS lost_gmv
FROM (SELECT *, unnest([5, 60, 3600, 86400, 30 * 86400]) AS cutoff_seconds FROM events)
GROUP BY event_source, cutoff_seconds
