-- The click topic, one row per record identity.
SELECT DISTINCT "key", "value", topic, "partition", "offset", "timestamp" FROM click_records
