WITH hours AS (
    SELECT date_trunc('hour', time_window) AS hour_start, dimension_channel,
           sum(refund_events)::BIGINT AS refund_events,
           round(sum(refund), 2) AS refunds, round(sum(gmv), 2) AS gmv
    FROM {{inputs/states}}
    GROUP BY ALL
)
SELECT *, if(gmv > 0, refunds / gmv, 0) AS refund_ratio
FROM hours
WHERE refund_events >= 2 AND 4 * refunds > gmv
