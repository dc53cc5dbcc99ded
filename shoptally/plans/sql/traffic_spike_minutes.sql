WITH minutes AS (
    SELECT time_window, dimension_channel, sum(events)::BIGINT AS event_count
    FROM {{inputs/states}}
    GROUP BY ALL
),
centred AS (
    SELECT *, median(event_count) OVER (PARTITION BY time_window::DATE, dimension_channel)
                  AS median_count
    FROM minutes
),
spread AS (
    SELECT *, median(abs(event_count - median_count))
                  OVER (PARTITION BY time_window::DATE, dimension_channel) AS median_deviation
    FROM centred
)
SELECT *, (event_count - median_count) / greatest(median_deviation, 1) AS spike_score
FROM spread
WHERE spike_score > 5
