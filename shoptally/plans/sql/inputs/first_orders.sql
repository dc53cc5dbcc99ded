-- The order event that stands for each known order id.
SELECT order_id, event_time AS ordered_at, dimension_channel, value AS order_value
FROM {{inputs/current_events}}
WHERE event_type = 'order' AND order_id NOT IN ('', 'None')
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY event_time, value DESC, dimension_channel)
