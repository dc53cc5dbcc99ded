-- Per full key, the totals of the current events and of the states.
WITH archived AS (
    SELECT time_window, event_source, event_type, dimension_channel,
           count(*) AS events, sum(gmv) AS gmv, sum(refund) AS refund
    FROM {{inputs/current_events}}
    GROUP BY ALL
),
stated AS (
    SELECT time_window, event_source, event_type, dimension_channel,
           sum(events)::BIGINT AS events, sum(gmv) AS gmv, sum(refund) AS refund
    FROM {{inputs/states}}
    GROUP BY ALL
)
SELECT time_window, event_source, event_type, dimension_channel,
       CASE WHEN m.events IS NULL THEN 'missing_in_metrics'
            WHEN a.events IS NULL THEN 'missing_in_archive'
            WHEN a.events <> m.events THEN 'count_differs'
            WHEN abs(a.gmv - m.gmv) > 0.005 OR abs(a.refund - m.refund) > 0.005
            THEN 'amount_differs' END AS finding,
       coalesce(a.events, 0) AS archive_events, coalesce(m.events, 0) AS metric_events,
       coalesce(a.gmv, 0) AS archive_gmv, coalesce(m.gmv, 0) AS metric_gmv,
       coalesce(a.refund, 0) AS archive_refunds, coalesce(m.refund, 0) AS metric_refunds
FROM archived AS a
FULL JOIN stated AS m USING (time_window, event_source, event_type, dimension_channel)
