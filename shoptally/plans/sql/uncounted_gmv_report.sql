SELECT event_time::DATE AS event_date, dimension_channel,
       CASE WHEN NOT is_listed THEN 'source_not_listed'
            WHEN amount IS NOT NULL THEN 'counted'
            WHEN data_amount IS NOT NULL THEN 'nested_amount_only'
            ELSE 'no_amount' END AS outcome,
       count(*) AS order_events, sum(value) AS order_value
FROM {{inputs/current_events}}
WHERE event_type = 'order'
GROUP BY ALL
