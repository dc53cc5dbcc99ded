-- The valid messages with their minute and money.
SELECT *,
       date_trunc('minute', event_time) AS time_window,
       if(event_type = 'order' AND is_listed, coalesce(amount, 0), 0) AS gmv,
       if(event_type = 'payment_refund', coalesce(amount, 0), 0) AS refund
FROM {{inputs/decoded_messages}}
WHERE reason IS NULL
