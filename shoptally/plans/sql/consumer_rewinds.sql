WITH ticks AS (
    SELECT group_id, topic, partition_id, make_timestamp(epoch_us(commit_time)) AS commit_time,
           max(next_offset) AS to_offset
    FROM offset_commits
    GROUP BY ALL
),
steps AS (
    SELECT * EXCLUDE (to_offset),
           lag(to_offset) OVER (PARTITION BY group_id, topic, partition_id ORDER BY commit_time)
               AS from_offset,
           to_offset
    FROM ticks
)
SELECT *, from_offset - to_offset AS rewound_offsets FROM steps WHERE to_offset < from_offset
