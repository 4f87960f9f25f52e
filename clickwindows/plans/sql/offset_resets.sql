-- Commits that moved a group's offset below the previous commit's.
SELECT group_id, "partition", commit_ms, previous_offset, committed_offset
FROM (
  SELECT group_id, "partition", epoch_us(commit_time) // 1000 AS commit_ms, committed_offset,
         lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY commit_time, committed_offset) AS previous_offset
  FROM committed_offsets
)
WHERE committed_offset < previous_offset
