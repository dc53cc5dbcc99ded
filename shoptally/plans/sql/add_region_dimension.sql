SELECT time_window, event_source, event_type, dimension_channel,
       if(json_exists(doc, 'region'), coalesce(doc ->> 'region', 'None'), 'N/A') AS region,
       sum(events)::BIGINT AS total_events_count,
       sum(gmv) AS total_gmv_sum,
       sum(refund) AS total_refund_sum,
       sum(refund_events)::BIGINT AS total_refunded_order_count
FROM {{inputs/states_with_new_messages}}
GROUP BY ALL
