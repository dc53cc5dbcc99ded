WITH repaired AS (
    SELECT *,
           coalesce(amount, CASE WHEN regexp_full_match(doc ->> 'amount', '-?[0-9]+(\.[0-9]+)?')
                                 THEN (doc ->> 'amount')::DOUBLE END) AS new_amount,
           event_type = 'order' AND is_listed AS is_gmv,
           event_type = 'payment_refund' AS is_refund,
           doc IS NOT NULL AND NOT (json_exists(doc, 'amount') AND new_amount IS NULL
                                    AND (is_gmv OR is_refund)) AS is_valid
    FROM {{inputs/decoded_messages}}
)
SELECT topic,
       date_trunc('hour', if(is_valid, coalesce(event_time, broker_time), broker_time))
           AS hour_start,
       count(*) FILTER (is_valid) AS archived_rows,
       count(reason) FILTER (is_valid) AS recovered_rows,
       count(*) FILTER (NOT is_valid) AS quarantined_rows,
       count(*) FILTER (is_valid) AS total_events_count,
       sum(if(is_valid AND is_gmv, coalesce(new_amount, 0), 0)) AS total_gmv_sum,
       sum(if(is_valid AND is_refund, coalesce(new_amount, 0), 0)) AS total_refund_sum
FROM repaired
GROUP BY ALL
