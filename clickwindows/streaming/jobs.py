"""Streaming jobs: the count job and its variants, record landing, and the
outbox relay.

Each ``*_job`` function runs a stream over the given table until everything
available is processed (``availableNow``), in a new folder under the
session's checkpoint root, and returns the job's result as a batch DataFrame
read from what the stream wrote. ``start_*`` functions start the same
streams for continuous use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwindows.operators import offset_ranges
from clickwindows.operators.count_topic import compact, decode_counts, split_standing
from clickwindows.operators.decode import decode_clicks, encode_clicks
from clickwindows.schemas import CLICK_TOPIC, COUNT_TOPIC, WINDOW_MS
from clickwindows.session import new_work_dir
from clickwindows.sources.kept import HOUR_MS, hour_of, read_hours, upsert_standing, write_hours
from clickwindows.sources.numbering import by_time, with_offsets
from clickwindows.sources.records import KafkaTopic, _stream_glob, read_records, table_path
from clickwindows.sources.sinks import as_records, key_partition, next_offset, write_batch, write_table
from clickwindows.streaming import storage
from clickwindows.streaming.count_job import OUTCOMES, CountJob

PART = ["topic", "partition"]
HOURLY = "seller_id string, clicks bigint, windows bigint, hour bigint"
LAST_RECORD_MS = 253402300799999  # the end of the year 9999


def new_count_job(spark: SparkSession, name: str = "count-job", sink: str | None = None) -> CountJob:
    root = new_work_dir(spark, name)
    return CountJob(checkpoint=f"{root}/checkpoint", sink=sink or f"{root}/sink")


# ---------------------------------------------------------------- the count job


def click_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the click topic through the count job; the count topic as a
    table (last value per key) when the stream has caught up."""
    job = new_count_job(spark, "click-count")
    job.run(spark, table_path(folder, "click_records"))
    return job.published(spark).select("key", "value")


def strict_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Latest per-seller window counts of the exact streaming rule."""
    job = new_count_job(spark, "strict-counts")
    job.run(spark, table_path(folder, "click_records"))
    return job.published(spark).select("seller_id", "window_start", "window_end", "count")


def count_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every row that the count job read, per topic partition."""
    job = new_count_job(spark, "count-report")
    job.run(spark, table_path(folder, "click_records"))
    return job.report(spark).groupBy("partition").agg(*[F.sum(c).alias(c) for c in OUTCOMES])


def final_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Seller window counts emitted once, when every contributing partition
    has closed the window."""
    job = new_count_job(spark, "final-counts")
    job.run(spark, table_path(folder, "click_records"))
    job.close(spark)
    return job.final_counts(spark).select("seller_id", "window_start", "window_end", "count")


def replay(spark: SparkSession, earlier: CountJob, source: str | KafkaTopic) -> CountJob:
    """Recount from the earliest offsets with a new checkpoint and empty
    state, publishing into the earlier job's sink; the replay's records
    supersede the earlier ones key by key."""
    root = new_work_dir(spark, "replay")
    job = CountJob(checkpoint=f"{root}/checkpoint", sink=earlier.sink, grace_ms=earlier.grace_ms)
    job.run(spark, source)
    return job


# ---------------------------------------------------------------- watermark counts


def watermark_counts(clicks: DataFrame, delay: str = "0 seconds", size_ms: int = WINDOW_MS) -> DataFrame:
    """Per-seller tumbling counts with a query-wide event-time watermark.

    The idiomatic streaming form of the lateness rule: the watermark (largest
    record time seen, minus ``delay``) advances between micro-batches and
    drops clicks whose window has ended by it. Copies of a record are
    dropped within the watermark.
    """
    timed = (
        clicks.withColumn("event_time", F.timestamp_millis("record_ms"))
        .withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
        .where(F.col("error").isNull() & F.col("seller_id").isNotNull())
    )
    w = F.window("event_time", f"{size_ms} milliseconds")
    return (
        timed.groupBy("seller_id", w.alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "seller_id",
            F.unix_millis("w.start").alias("window_start"),
            F.unix_millis("w.end").alias("window_end"),
            "count",
        )
    )


def start_watermark_counts(
    spark: SparkSession, source: str | KafkaTopic, root: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    counts = watermark_counts(decode_clicks(read_records(spark, source, True, max_files_per_trigger)))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, f"{root}/counts", batch_id))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def latest_per_window(root: str, spark: SparkSession) -> DataFrame:
    c = spark.read.parquet(f"{root}/counts")
    last = F.max_by(F.struct("window_end", "count"), "batch_id")
    return c.groupBy("seller_id", "window_start").agg(last.alias("_s")).select(
        "seller_id", "window_start", "_s.window_end", "_s.count"
    )


def watermark_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Latest watermark counts once the stream has caught up."""
    root = new_work_dir(spark, "watermark-counts")
    start_watermark_counts(spark, table_path(folder, "click_records"), root).awaitTermination()
    return latest_per_window(root, spark)


# ---------------------------------------------------------------- record landing


def landed_ranges(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The offset ranges that a landed table holds, after all batches or those before one."""
    folder = f"{root}/ranges"
    ids = [i for i in storage.batch_ids(spark, folder) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], offset_ranges.RANGES)
    return spark.read.schema(offset_ranges.RANGES).parquet(f"{folder}/batch_id={ids[-1]}")


def land_batch(records: DataFrame, batch_id: int, root: str) -> None:
    """Append one micro-batch of records to the landed table, without copies
    inside the batch and records that an earlier batch landed.

    Records are told apart by topic, partition and offset, in whatever order
    they arrive, so one that fills a gap lands. The landed table itself is not
    read, only its offset ranges. Running a batch again replaces its own output.
    """
    spark = records.sparkSession
    ranges = landed_ranges(spark, root, batch_id)
    rows = records.select(*PART, "offset", "key", "value", F.unix_millis("timestamp").alias("record_ms"))
    write_batch(offset_ranges.outside(rows, ranges), f"{root}/landed", batch_id)
    # From what was written, so that both always agree.
    landed = spark.read.parquet(f"{root}/landed/batch_id={batch_id}")
    write_batch(offset_ranges.extended(ranges, landed), f"{root}/ranges", batch_id)


def start_landing(
    spark: SparkSession, source: str | KafkaTopic, root: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    records = read_records(spark, source, True, max_files_per_trigger)
    return (
        records.writeStream.foreachBatch(lambda df, batch_id: land_batch(df, batch_id, root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/landed").drop("batch_id")


def dedupe_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Land the click topic as a stream, each record once."""
    root = new_work_dir(spark, "landing")
    start_landing(spark, table_path(folder, "click_records"), root).awaitTermination()
    return landed_records(spark, root)


def click_topic_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Land the click topic as a stream, then list the offsets missing between its records."""
    root = new_work_dir(spark, "landing")
    start_landing(spark, table_path(folder, "click_records"), root).awaitTermination()
    return offset_ranges.gaps(landed_ranges(spark, root))


# ---------------------------------------------------------------- outbox relay


def start_outbox_relay(
    spark: SparkSession, outbox_path: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Relay new outbox rows to the click topic folder as keyed JSON records.

    The file sink commits each micro-batch once (its metadata log and the
    checkpoint agree), and the source's read position is checkpointed, so a
    restart neither re-reads published rows nor writes them again. Identical
    repeated outbox rows are published once.
    """
    reader = spark.readStream.schema(spark.read.parquet(outbox_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    outbox = reader.parquet(_stream_glob(spark, outbox_path)).dropDuplicates(["click_id"])

    def publish(rows: DataFrame, batch_id: int) -> None:
        start = next_offset(rows.sparkSession, out, before_batch=batch_id) if batch_id else 0
        write_batch(as_records(rows, "key", "value", CLICK_TOPIC, keep=["click_id"], first_offset=start), out, batch_id)

    return (
        encode_clicks(outbox)
        .select("click_id", "key", "value")
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def publish_clicks_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "outbox-relay")
    start_outbox_relay(spark, table_path(folder, "ad_clicks"), f"{root}/topic", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/topic").select(
        "click_id", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


# ---------------------------------------------------------------- outbox to counts


def publish_in_time_order(outbox: DataFrame, out: str) -> str:
    """Publish outbox rows as click records whose times never fall within a partition.

    The record time is the click's own, 0 if it has none. Rows whose time no record
    can have (before 1970 or after the year 9999) go to ``out``/unpublished. Repeated
    rows of a click give one record. Returns the folder of the click topic.
    """
    spark = outbox.sparkSession
    rows = outbox.dropDuplicates(["click_id"]).withColumn("record_ms", F.coalesce("timestamp", F.lit(0)))
    fits = F.col("record_ms").between(0, LAST_RECORD_MS)
    write_table(rows.where(~fits), f"{out}/unpublished")
    key, value = F.col("key").cast("binary"), F.col("value").cast("binary")
    records = encode_clicks(rows.where(fits)).select(
        "click_id",
        key.alias("key"),
        value.alias("value"),
        F.lit(CLICK_TOPIC).alias("topic"),
        key_partition(key, value).alias("partition"),
        F.timestamp_millis("record_ms").alias("timestamp"),
    )
    write_table(by_time(records, "timestamp", "click_id"), f"{out}/ordered")
    write_table(with_offsets(spark.read.parquet(f"{out}/ordered")), f"{out}/clicks")
    return f"{out}/clicks"


def outbox_to_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The whole flow: publish the outbox to a click topic, count that topic, and
    read the standing counts back from the count topic."""
    root = new_work_dir(spark, "outbox-to-counts")
    topic = publish_in_time_order(spark.read.parquet(table_path(folder, "ad_clicks")), root)
    job = new_count_job(spark, "outbox-counts")
    job.run(spark, topic)
    return compact(read_records(spark, job.count_topic, topic=COUNT_TOPIC)).select(
        "key", F.col("value").cast("string").alias("value"), "partition", "offset"
    )


# ---------------------------------------------------------------- hourly totals from the count topic


def add_to_hourly_totals(records: DataFrame, root: str) -> None:
    """Bring the hourly totals of sellers up to date with new count records.

    The standing count of every key is kept by hour. A newer count replaces the
    key's older one, and the hours touched are added up anew, so records that
    come twice change nothing.
    """
    spark = records.sparkSession
    kept = f"{root}/standing"
    decoded = decode_counts(records)
    if not storage.exists(spark, f"{kept}/_SUCCESS"):
        write_hours(decoded.limit(0).withColumn("hour", F.lit(0).cast("bigint")), kept)
    _, after = upsert_standing(kept, decoded)
    totals = split_standing(after)[0].groupBy("seller_id", hour_of(F.col("window_start")).alias("hour")).agg(
        F.sum("count").alias("clicks"), F.count("*").alias("windows")
    )
    write_hours(totals, f"{root}/totals")


def start_hourly_totals(
    spark: SparkSession, count_topic: str | KafkaTopic, root: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep each seller's hourly totals from the count topic alone."""
    records = read_records(spark, count_topic, True, max_files_per_trigger, COUNT_TOPIC)
    return (
        records.writeStream.foreachBatch(lambda df, _: add_to_hourly_totals(df, root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """The kept totals: clicks and windows of each seller and hour."""
    totals = read_hours(spark, f"{root}/totals", HOURLY)
    return totals.select("seller_id", (F.col("hour") * HOUR_MS).alias("hour_start"), "clicks", "windows")


def live_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The count job publishes its running counts; a second job adds them up by hour."""
    job = new_count_job(spark, "live-counts")
    job.run(spark, table_path(folder, "click_records"))
    root = new_work_dir(spark, "hourly-totals")
    start_hourly_totals(spark, job.count_topic, root).awaitTermination()
    return hourly_totals(spark, root)


# ---------------------------------------------------------------- reading stream state


def watermark_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows still held in a watermark count job's state store after
    its last committed batch: per seller and window, the running count.

    Read with Spark's state data source from the job's checkpoint; windows
    the watermark has evicted are gone, so this is the job's open state. The
    window aggregation is the job's first stateful operator (id 0).
    """
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    return state.select(
        F.col("key.seller_id").alias("seller_id"),
        F.unix_millis("key.window.start").alias("window_start"),
        F.unix_millis("key.window.end").alias("window_end"),
        F.col("value.count").alias("count"),
    )


def watermark_open_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Run the watermark count job over the click topic, then read the
    windows its state store still holds."""
    root = new_work_dir(spark, "watermark-state")
    start_watermark_counts(spark, table_path(folder, "click_records"), root).awaitTermination()
    return watermark_state(spark, f"{root}/checkpoint")
