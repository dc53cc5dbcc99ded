WITH records AS (
    SELECT user_id, amount,
           make_timestamp(epoch_us(event_time)) AS sent_time,
           coalesce(starts_with(event_type, 'payment'), false) AS is_payment,
           coalesce(event_type = 'order' AND source_tag IN ('LowLoadTest', 'HighLoadTest'), false)
               AS is_gmv,
           coalesce(event_type = 'payment_refund', false) AS is_refund
    FROM producer_records
)
SELECT wave, date_trunc('minute', sent_time) AS time_window,
       count(*) FILTER (NOT is_payment) AS shop_orders_rows,
       count(*) FILTER (is_payment) AS shop_payments_rows,
       count(*) AS total_events_count,
       sum(if(is_gmv, amount, 0)) AS total_gmv_sum,
       sum(if(is_refund, amount, 0)) AS total_refund_sum,
       count(DISTINCT coalesce(user_id::VARCHAR, 'None')) AS unique_users_count
FROM (SELECT *, unnest(if(sent_time < TIMESTAMP '2026-04-06 12:00:30', [1, 2], [2])) AS wave
      FROM records)
WHERE sent_time IS NOT NULL AND (isfinite(amount) OR NOT (is_gmv OR is_refund))
GROUP BY ALL
