WITH purchases AS (
    SELECT user_id, event_time::DATE AS order_date,
           min(event_time::DATE) OVER (PARTITION BY user_id) AS cohort_date
    FROM {{inputs/current_events}}
    WHERE event_type = 'order' AND user_id NOT IN ('', 'None')
),
cohorts AS (
    SELECT cohort_date, count(DISTINCT user_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_date, (order_date - cohort_date)::INT AS day_number, cohort_size,
       count(DISTINCT user_id) AS active_users, count(*) AS order_events,
       count(DISTINCT user_id) / cohort_size AS retention
FROM purchases JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, order_date, cohort_size
