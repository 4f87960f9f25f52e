"""Schemas and constants of the click-counting application.

The click topic carries JSON click events; the count topic carries the running
count of clicks per seller and 5-second window. Every job in this package
reads or writes one of the layouts below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names and the consumer group of the count job.
CLICK_TOPIC = "click-events"
COUNT_TOPIC = "seller-window-counts"
COUNT_GROUP = "click-counter"

# Tumbling window size and the lateness grace of the count job, in epoch ms.
WINDOW_MS = 5000
NO_GRACE_MS = 0

# The four fields of a click payload, in the order they are written.
CLICK_FIELDS = ("seller_id", "ad_id", "timestamp", "page_url")

# Decode error classes, in the order they are checked.
ERR_NULL_VALUE = "null_value"
ERR_BAD_JSON = "bad_json"
ERR_UNKNOWN_FIELD = "unknown_field"
ERR_BAD_TIME = "bad_time"

# A raw record of a topic, as a Kafka source delivers it.
RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD.fields]

# A click payload.
CLICK = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("page_url", T.StringType()),
    ]
)

# A decoded click record: record identity, record time, key and payload.
DECODED_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "record_ms",
    "key",
    "seller_id",
    "ad_id",
    "timestamp",
    "page_url",
    "error",
]

# One per-seller window count.
COUNTS = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("count", T.LongType()),
    ]
)

# A published count record: the count topic's string key and JSON value.
OUTPUT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
