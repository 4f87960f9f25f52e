-- The commit in force per group, topic and partition: latest commit_time,
-- ties to the larger offset; commits counts every row of the triple.
SELECT group_id, topic, "partition",
       arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
       epoch_us(max(commit_time)) // 1000 AS commit_ms,
       count(*) AS commits
FROM committed_offsets
GROUP BY group_id, topic, "partition"
