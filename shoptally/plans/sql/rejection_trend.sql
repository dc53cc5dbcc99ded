SELECT date_trunc('hour', broker_time) AS arrival_hour, topic, count(*) AS message_count,
       count(*) FILTER (reason = 'bad_json') AS bad_json_count,
       count(*) FILTER (reason = 'missing_time') AS missing_time_count,
       count(*) FILTER (reason = 'bad_time') AS bad_time_count,
       count(*) FILTER (reason = 'bad_amount') AS bad_amount_count,
       count(reason) / count(*) AS rejected_share
FROM {{inputs/decoded_messages}}
GROUP BY ALL
