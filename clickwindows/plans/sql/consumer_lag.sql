-- Lag and remaining records per consumer group and click topic partition.
WITH recs AS (SELECT DISTINCT topic, "partition", "offset" FROM click_records),
ends AS (
  SELECT topic, "partition", min("offset") AS start_offset, max("offset") + 1 AS end_offset
  FROM recs GROUP BY topic, "partition"
),
force AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset
  FROM committed_offsets GROUP BY group_id, topic, "partition"
),
groups AS (SELECT DISTINCT group_id, topic FROM committed_offsets),
pos AS (
  SELECT g.group_id, e.topic, e."partition",
         coalesce(f.committed_offset, e.start_offset) AS committed_offset, e.end_offset
  FROM groups g JOIN ends e ON g.topic = e.topic
  LEFT JOIN force f ON f.group_id = g.group_id AND f.topic = e.topic AND f."partition" = e."partition"
)
SELECT p.group_id, p."partition", p.committed_offset, p.end_offset,
       p.end_offset - p.committed_offset AS lag,
       (SELECT count(*) FROM recs r
        WHERE r.topic = p.topic AND r."partition" = p."partition" AND r."offset" >= p.committed_offset) AS remaining
FROM pos p
