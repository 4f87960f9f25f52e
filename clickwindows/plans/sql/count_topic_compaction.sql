-- The last record of each count topic key, unless it is a tombstone.
WITH recs AS (SELECT DISTINCT * FROM count_records),
last AS (
  SELECT decode("key") AS "key",
         arg_max(struct_pack(v := "value", p := "partition", o := "offset",
                             ms := epoch_us("timestamp") // 1000), ("offset", "partition")) AS s
  FROM recs GROUP BY 1
)
SELECT "key", decode(s.v) AS "value", s.p AS "partition", s.o AS "offset", s.ms AS record_ms
FROM last WHERE s.v IS NOT NULL
