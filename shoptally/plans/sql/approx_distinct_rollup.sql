-- Exact counts, which the sketches equal up to 32,768 ids per hour and 65,536 per period.
SELECT grain, period_start, dimension_channel, total_events_count,
       unique_users_count AS unique_users_estimate, unique_orders_count AS unique_orders_estimate
FROM {{kpi_rollup_by_grain}}
WHERE grain <> 'hour'
