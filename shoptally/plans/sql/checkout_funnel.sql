SELECT s.ordered_at::DATE AS order_date, dimension_channel,
       count(*) AS placed_orders,
       count(*) FILTER (payment_attempts > 0) AS attempted_orders,
       count(paid_at) AS paid_orders,
       count(*) FILTER (settlement = 'paid') AS kept_orders,
       sum(if(settlement = 'unpaid', s.order_value, 0)) AS unpaid_value,
       avg(date_diff('second', s.ordered_at, paid_at)) FILTER (paid_at >= s.ordered_at)
           AS mean_seconds_to_pay,
       count(*) FILTER (paid_at < s.ordered_at) AS paid_before_ordered,
       count(paid_at) / count(*) AS paid_share
FROM {{order_settlement}} AS s JOIN {{inputs/first_orders}} USING (order_id)
GROUP BY ALL
