-- Both topics, with times as plain UTC.
SELECT * REPLACE (make_timestamp(epoch_us(broker_time)) AS broker_time)
FROM (SELECT * FROM order_topic UNION ALL SELECT * FROM payment_topic)
