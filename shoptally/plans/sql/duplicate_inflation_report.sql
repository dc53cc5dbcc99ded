SELECT event_time::DATE AS event_date, dimension_channel,
       count(*) AS stored_rows,
       count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (NOT is_current AND payload_json = current_payload) AS redelivered_rows,
       count(*) FILTER (NOT is_current AND payload_json <> current_payload) AS superseded_rows,
       sum(gmv) AS stored_gmv,
       sum(if(is_current, gmv, 0)) AS current_gmv
FROM {{inputs/ranked_archive}}
GROUP BY ALL
