-- Records at or after the click-counter group's commit in force;
-- partitions without a commit are read from the start.
WITH recs AS (SELECT DISTINCT * FROM click_records),
force AS (
  SELECT topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset
  FROM committed_offsets WHERE group_id = 'click-counter' GROUP BY topic, "partition"
)
SELECT r.topic, r."partition", r."offset", r."key", r."value", epoch_us(r."timestamp") // 1000 AS record_ms
FROM recs r LEFT JOIN force f ON f.topic = r.topic AND f."partition" = r."partition"
WHERE f.committed_offset IS NULL OR r."offset" >= f.committed_offset
