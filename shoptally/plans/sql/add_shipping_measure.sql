SELECT time_window, dimension_channel,
       sum(events)::BIGINT AS total_events_count,
       sum(gmv) AS total_gmv_sum,
       sum(CASE WHEN json_type(doc, 'shipping_fee') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> 'shipping_fee')::DOUBLE ELSE 0 END) AS total_shipping_sum
FROM {{inputs/states_with_new_messages}}
GROUP BY ALL
