-- Each group's latest commit per partition.
SELECT group_id, topic, partition_id, next_offset FROM offset_commits
QUALIFY 1 = row_number() OVER (
    PARTITION BY group_id, topic, partition_id ORDER BY commit_time DESC, next_offset DESC)
