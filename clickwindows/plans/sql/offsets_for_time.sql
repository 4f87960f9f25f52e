-- Per partition, the first offset whose record time is at or after
-- 2025-06-02T08:10:00Z (1748851800000 ms); null when there is none.
SELECT "partition",
       min(CASE WHEN epoch_us("timestamp") // 1000 >= 1748851800000 THEN "offset" END) AS "offset"
FROM click_records
GROUP BY "partition"
