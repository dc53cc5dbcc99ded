SELECT ingest_time::DATE AS ingest_date, event_source, count(*) AS row_count,
       count(*) FILTER (event_id IS NULL OR event_id = '') AS no_event_id,
       count(*) FILTER (user_id IN ('', 'None')) AS no_user_id,
       count(*) FILTER (order_id IN ('', 'None')) AS no_order_id,
       count(*) FILTER (dimension_channel IN ('Unknown', 'None', '')) AS no_channel,
       count(*) FILTER (dimension_channel NOT IN (
           'Unknown', 'None', '', 'Web', 'Mobile_App', 'Retail_Store', 'Partner_API'
       )) AS odd_channel,
       count(*) FILTER (event_type NOT IN ('order', 'payment', 'payment_refund')) AS odd_type,
       count(*) FILTER (
           (event_type = 'order' AND event_source <> 'order_topic')
           OR (event_type IN ('payment', 'payment_refund') AND event_source <> 'payment_topic')
       ) AS wrong_topic
FROM {{inputs/archive}}
GROUP BY ALL
