"""Jobs that bring a topic to the state it should have.

Clicks whose send failed are found by comparing the outbox with the click
topic, and sent again. Counts that a recount gives otherwise replace the
published ones, and keys that it lacks are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwindows.operators.decode import decode_clicks, encode_clicks
from clickwindows.plans.batch import click_count_backfill, count_records
from clickwindows.schemas import CLICK_TOPIC, COUNT_TOPIC
from clickwindows.session import new_work_dir
from clickwindows.sources.numbering import laid_out, with_offsets
from clickwindows.sources.records import read_records
from clickwindows.sources.sinks import TOPIC_PARTITIONS, key_partition, write_table

CLICK_FIELDS = ["seller_id", "ad_id", "_time", "page_url"]


def _append(rows: DataFrame, topic: DataFrame, name: str, folder: str, path: str) -> DataFrame:
    """Write key and value of rows as records that follow all records of a topic.

    Their offsets start above the highest of any partition, so that a key's new
    record stands, in whichever partition the older one is.
    """
    spark = rows.sparkSession
    placed = rows.withColumn("partition", key_partition(F.col("key"), F.col("value")))
    write_table(laid_out(placed, "partition", "key"), f"{folder}/changes")
    last = topic.agg(F.max("offset")).first()[0]
    first = spark.range(TOPIC_PARTITIONS).select(F.col("id").cast("int").alias("partition"), F.lit(0 if last is None else last + 1).alias("next_offset"))
    records = with_offsets(spark.read.parquet(f"{folder}/changes"), first)
    write_table(records.withColumns({"topic": F.lit(name), "timestamp": F.current_timestamp()}), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- clicks that were never sent


def missing_clicks(outbox: DataFrame, records: DataFrame) -> DataFrame:
    """The outbox clicks that no valid record of the topic holds, as click records.

    A click has arrived if a record has the same four fields; a missing
    timestamp is published as 0. Clicks that look alike arrive together, as a
    retry looks the same.
    """
    time = F.coalesce("timestamp", F.lit(0))
    # Above the aggregate, so that the filter is not pushed into the decode.
    arrived = decode_clicks(records).withColumn("_time", time).groupBy(*CLICK_FIELDS).agg(F.bool_or(F.col("error").isNull()).alias("valid")).where("valid")
    sent = arrived.select(*[F.col(c).alias(f"sent_{c}") for c in CLICK_FIELDS])
    same = F.lit(True)
    for c in CLICK_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"sent_{c}"))
    clicks = outbox.dropDuplicates(["click_id"]).withColumn("_time", time)
    return encode_clicks(clicks.join(sent, same, "left_anti")).select("click_id", "key", "value")


def republish_missing(spark: SparkSession, outbox: DataFrame, topic: str) -> DataFrame:
    """Publish the outbox clicks that a topic folder lacks, and return them.

    The new records are added as a further segment of the folder. A second run
    finds them there and publishes nothing.
    """
    records = read_records(spark, topic, topic=CLICK_TOPIC)
    missing = missing_clicks(outbox, records)
    folder = new_work_dir(spark, "republished")
    return _append(missing, records, CLICK_TOPIC, folder, f"{topic}/segment={folder.rsplit('-', 1)[1]}").select(
        "click_id", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


# ---------------------------------------------------------------- counts after a replay


def count_differences(records: DataFrame, recounted: DataFrame) -> DataFrame:
    """What to publish so that a count topic holds exactly the recounted records.

    Per key, the new value where it differs from the standing one, byte by byte,
    or null to delete a key that the recount lacks. ``old_value`` is the standing value.
    """
    last = F.max_by(F.struct("value"), F.struct("offset", "partition"))
    standing = records.groupBy("key").agg(last["value"].alias("old_value"))
    new = recounted.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    return standing.join(new, "key", "full_outer").where(~F.col("value").eqNullSafe(F.col("old_value"))).select("key", "value", "old_value")


def switch_to_replayed_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Recount the click topic beside the live counts, then publish what differs.

    The records go to ``out_dir``, with offsets after those that they replace.
    """
    live = count_records(spark, folder)
    out = out_dir or new_work_dir(spark, "count-switch")
    changes = count_differences(live, click_count_backfill(spark, folder))
    return _append(changes, live, COUNT_TOPIC, new_work_dir(spark, "count-differences"), out).select("key", "value", "old_value")
