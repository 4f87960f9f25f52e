"""Batch jobs over the topic tables.

Every job takes the Spark session and the folder holding the tables
(``click_records``, ``count_records``, ``committed_offsets``, ``ad_clicks``,
one Parquet table each) and returns a DataFrame; nothing runs until the
caller acts on it, except for jobs whose purpose is to write an output, which
write it and return what they wrote.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwindows.functions.time import floor_to
from clickwindows.operators import count_topic as CT
from clickwindows.operators import lateness as L
from clickwindows.operators import offsets as O
from clickwindows.operators import reports as R
from clickwindows.operators.decode import (
    decode_clicks,
    encode_clicks,
    fail_on_bad,
    key_by,
    land_clicks,
    valid_clicks,
)
from clickwindows.operators.formatting import audit_lines, count_record, format_counts
from clickwindows.operators.windows import (
    assign_windows,
    count_by_window,
    gap_free_series,
    hopping_counts,
    session_counts,
    sliding_counts,
)
from clickwindows.schemas import CLICK_TOPIC, COUNT_GROUP, COUNT_TOPIC
from clickwindows.session import checkpoint_root, new_work_dir
from clickwindows.sources.kept import hour_of, hour_of_key, read_hours, seller_windows, upsert_standing, write_hours
from clickwindows.sources.records import distinct_records, read_records, table_path
from clickwindows.sources.sinks import as_records, next_offset, write_records, write_table

SELLER_WINDOW = ["seller_id", "window_start", "window_end", "count"]
REPLAY_FROM_MS = 1748851800000  # 2025-06-02T08:10:00Z


# ---------------------------------------------------------------- inputs


def click_records(spark: SparkSession, folder: str) -> DataFrame:
    """The click topic's records."""
    return read_records(spark, table_path(folder, "click_records"), topic=CLICK_TOPIC)


def count_records(spark: SparkSession, folder: str) -> DataFrame:
    """The count topic's records."""
    return read_records(spark, table_path(folder, "count_records"), topic=COUNT_TOPIC)


def committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "committed_offsets"))


def ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "ad_clicks"))


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks, one row per record (the same click at two offsets is two clicks)."""
    return valid_clicks(land_clicks(click_records(spark, folder)))


LATENESS_COLUMNS = ["topic", "partition", "offset", "record_ms", "seller_id", "error"]


def decoded_for_lateness(records: DataFrame) -> DataFrame:
    """The decoded columns the lateness rule needs, checkpointed.

    The rule reads its input twice (the block table and the clicks); cutting
    the lineage here parses each record once. The checkpoint lands in the
    session's checkpoint folder and survives the loss of executors.
    """
    checkpoint_root(records.sparkSession)
    return decode_clicks(records).select(*LATENESS_COLUMNS).checkpoint(eager=True)


def marked_clicks(spark: SparkSession, folder: str, grace_ms: int = 0) -> DataFrame:
    """Candidate clicks with window, stream time and lateness; copies of a
    record appear once."""
    return L.mark_late(decoded_for_lateness(click_records(spark, folder)), grace_ms=grace_ms)


# ---------------------------------------------------------------- ingestion


def read_click_records(spark: SparkSession, folder: str) -> DataFrame:
    """The click topic from the earliest offset, one row per record."""
    return distinct_records(click_records(spark, folder))


def decode_clicks_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every record decoded, bad ones marked with their error."""
    return land_clicks(click_records(spark, folder))


def decode_clicks_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Every record decoded; the job fails on the first bad record."""
    return fail_on_bad(land_clicks(click_records(spark, folder))).drop("error")


def land_valid_clicks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land the click topic as a typed click table and a quarantine table.

    One decode and one write job: the landed rows are written partitioned by
    their table (``table=clicks`` with the decoded fields, ``table=quarantine``
    with the raw value and the error). The output is replaced on every run,
    so a re-run on the same input leaves both tables unchanged. Returns the
    typed click table as written.
    """
    out = out_dir or new_work_dir(spark, "landed-clicks")
    landed = land_clicks(click_records(spark, folder).withColumn("raw_value", F.col("value")))
    bad = F.col("error").isNotNull()
    rows = landed.select(
        "topic",
        "partition",
        "offset",
        "record_ms",
        "key",
        "seller_id",
        "ad_id",
        "timestamp",
        "page_url",
        F.when(bad, F.col("raw_value")).alias("value"),
        "error",
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("clicks")).alias("table"),
    )
    write_table(rows, out, partition_by=["table"])
    return landed_table(spark, out, "clicks").select(
        "partition", "offset", "record_ms", "key", "seller_id", "ad_id", "timestamp", "page_url"
    )


LANDED = (
    "topic string, partition int, offset long, record_ms long, key string, seller_id string, "
    "ad_id string, timestamp long, page_url string, value binary, error string"
)


def landed_table(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One of the landed tables: ``clicks`` or ``quarantine``."""
    schema = f"{LANDED}, table string"
    return spark.read.schema(schema).parquet(out).where(F.col("table") == table).drop("table")


def encode_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks re-encoded as canonical JSON keyed by seller."""
    return encode_clicks(clicks(spark, folder)).select("partition", "offset", "key", "value")


def key_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks re-keyed by payload seller; null sellers dropped."""
    return key_by(clicks(spark, folder)).select(
        "partition", "offset", "key", "seller_id", "ad_id", "timestamp", "page_url", "record_ms"
    )


def publish_clicks(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Export the click outbox as click records keyed by seller.

    Identical repeated outbox rows give one record. The records are written
    to ``sink`` (a Kafka topic or folder) in the record layout; the returned
    rows are what was written.
    """
    outbox = ad_clicks(spark, folder).dropDuplicates(["click_id"])
    published = encode_clicks(outbox).select("click_id", "key", "value")
    target = sink or new_work_dir(spark, "click-topic")
    write_records(as_records(published, "key", "value", CLICK_TOPIC, keep=["click_id"]), target)
    return spark.read.parquet(target).select(
        "click_id", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


# ---------------------------------------------------------------- windows and counts


def assign_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    c = clicks(spark, folder).where(F.col("seller_id").isNotNull())
    return assign_windows(c).select("partition", "offset", "seller_id", "record_ms", "window_start", "window_end")


def window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per seller and 5-second window, every click counted however late."""
    return count_by_window(clicks(spark, folder)).select(*SELLER_WINDOW)


def format_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return format_counts(window_counts(spark, folder))


def drop_late_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per seller and 5-second window after the no-grace rule."""
    return L.windowed_counts(L.counted(marked_clicks(spark, folder))).select(*SELLER_WINDOW)


def grace_window_counts(spark: SparkSession, folder: str, grace_ms: int = 10_000) -> DataFrame:
    """As drop_late_counts, accepting clicks up to ``grace_ms`` after their window."""
    return L.windowed_counts(L.counted(marked_clicks(spark, folder, grace_ms))).select(*SELLER_WINDOW)


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every click the no-grace rule drops, with its stream time and lateness."""
    return L.late_rows(marked_clicks(spark, folder))


def late_clicks_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Which sellers lose clicks to the no-grace rule, and how late they were."""
    return L.late_by_seller(marked_clicks(spark, folder))


def lateness_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.disorder_summary(marked_clicks(spark, folder))


def lateness_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lateness per partition
    (rank error at most 1/accuracy), with the exact number of late clicks."""
    q = F.percentile_approx("lateness_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        late_events(spark, folder)
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("late"), q.alias("_q"))
        .select("partition", "late", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def open_windows(spark: SparkSession, folder: str) -> DataFrame:
    decoded = decoded_for_lateness(click_records(spark, folder))
    marked = L.mark_late(decoded)
    return L.open_window_counts(marked, L.final_stream_times(decoded)).select(
        "partition", "seller_id", "window_start", "window_end", "count"
    )


def count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """One running-count update per counted click."""
    return L.running_counts(L.counted(marked_clicks(spark, folder)))


def ad_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return count_by_window(clicks(spark, folder), key="ad_id").select("ad_id", "window_start", "window_end", "count")


def seller_ad_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    c = clicks(spark, folder).where(F.col("seller_id").isNotNull())
    return c.groupBy("seller_id", "ad_id", floor_to(F.col("record_ms"), R.MINUTE_MS).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("count")
    )


def seller_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    c = clicks(spark, folder).where(F.col("seller_id").isNotNull())
    return c.groupBy("seller_id", floor_to(F.col("record_ms"), R.HOUR_MS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("ad_id").alias("distinct_ads"),
        F.count_distinct("page_url").alias("distinct_pages"),
    )


def seller_totals(spark: SparkSession, folder: str) -> DataFrame:
    return R.seller_totals(clicks(spark, folder))


def dedup_payload_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts where a click resent by a producer retry (same payload) counts once."""
    c = assign_windows(clicks(spark, folder).where(F.col("seller_id").isNotNull()))
    same_click = ["seller_id", "window_start", "window_end", "ad_id", "timestamp", "page_url"]
    return c.select(*same_click).dropDuplicates(same_click).groupBy("seller_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("count")
    )


def distinct_ads_per_window(spark: SparkSession, folder: str) -> DataFrame:
    c = clicks(spark, folder).where(F.col("seller_id").isNotNull() & F.col("ad_id").isNotNull())
    return c.groupBy("seller_id", floor_to(F.col("record_ms"), R.MINUTE_MS).alias("minute_start")).agg(
        F.count_distinct("ad_id").alias("distinct_ads")
    )


def approx_distinct_ads_per_window(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ads per seller and minute.

    The sketches hold few values as they are, so a quiet minute takes some
    bytes and not a whole table of registers. They skip empty texts, so ads
    are counted by a hash.
    """
    c = clicks(spark, folder).where(F.col("seller_id").isNotNull() & F.col("ad_id").isNotNull())
    return c.groupBy("seller_id", floor_to(F.col("record_ms"), R.MINUTE_MS).alias("minute_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("ad_id"), ceil(2 * log2(1.04 / rsd)))).alias("distinct_ads")
    )


def hopping_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hopping_counts(clicks(spark, folder), size_ms=60_000, slide_ms=10_000).select(*SELLER_WINDOW)


def sliding_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = sliding_counts(clicks(spark, folder), range_ms=5000)
    return s.select("partition", "offset", "seller_id", "record_ms", "count")


def session_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return session_counts(clicks(spark, folder), gap_ms=30_000).select(
        "seller_id", "session_start", "session_end", "count"
    )


def seller_minute_series(spark: SparkSession, folder: str) -> DataFrame:
    c = clicks(spark, folder).where(F.col("seller_id").isNotNull())
    per_minute = c.groupBy("seller_id", floor_to(F.col("record_ms"), R.MINUTE_MS).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("clicks")
    )
    return gap_free_series(per_minute, "seller_id", "minute_start", R.MINUTE_MS, "clicks")


# ---------------------------------------------------------------- rankings and shares


def top_sellers_per_window(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return R.top_ranked(drop_late_counts(spark, folder), "window_start", "count", k).select(
        "window_start", "seller_id", "count", "rank"
    )


def top_ads_per_seller(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    c = clicks(spark, folder).where(F.col("seller_id").isNotNull() & F.col("ad_id").isNotNull())
    per_ad = c.groupBy("seller_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return R.top_ranked(per_ad, "seller_id", "clicks", k).select("seller_id", "ad_id", "clicks", "rank")


def per_seller_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per seller, checkpointed: one row per seller, read twice (the
    total and the shares) without decoding the topic twice."""
    checkpoint_root(spark)
    return R.clicks_per_seller(clicks(spark, folder)).checkpoint(eager=True)


def seller_click_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.click_share(per_seller_clicks(spark, folder))


def approx_heavy_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return R.heavy_sellers(per_seller_clicks(spark, folder))


def click_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return R.spike_alerts(drop_late_counts(spark, folder))


# ---------------------------------------------------------------- topic health


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    records = R.with_value_bytes(click_records(spark, folder))
    checkpoint_root(spark)
    per_partition = R.partition_load(distinct_records(decode_clicks(records))).checkpoint(eager=True)
    return R.with_record_share(per_partition)


def ingest_throughput(spark: SparkSession, folder: str) -> DataFrame:
    records = R.with_value_bytes(click_records(spark, folder))
    return R.per_minute_ingest(distinct_records(decode_clicks(records)))


def bad_record_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.bad_summary(land_clicks(click_records(spark, folder)))


def schema_drift_fields(spark: SparkSession, folder: str) -> DataFrame:
    decoded = distinct_records(decode_clicks(click_records(spark, folder), keep_keys=True))
    return R.unknown_fields(decoded)


def key_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.key_mismatch(clicks(spark, folder))


def payload_time_skew(spark: SparkSession, folder: str) -> DataFrame:
    return R.payload_skew(clicks(spark, folder))


def outbox_validation(spark: SparkSession, folder: str) -> DataFrame:
    return R.outbox_issues(ad_clicks(spark, folder))


# ---------------------------------------------------------------- count topic


def decoded_count_records(spark: SparkSession, folder: str) -> DataFrame:
    """Count records decoded, one row per record identity. Decoding before
    the de-duplication puts later filters above its aggregate, so they are
    not pushed into the decode and the JSON is parsed once."""
    return distinct_records(CT.decode_counts(count_records(spark, folder)))


def materialize_count_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the count changelog into the standing count per key.

    The table and the quarantine of undecodable standing values are written
    (replacing earlier output); the table is returned as written.
    """
    table, quarantine = CT.materialize(decoded_count_records(spark, folder))
    out = out_dir or new_work_dir(spark, "count-table")
    write_table(table, f"{out}/counts")
    write_table(quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/counts")


def refresh_count_table(
    spark: SparkSession, folder: str, out_dir: str | None = None, t_ms: int = REPLAY_FROM_MS
) -> DataFrame:
    """Load the count topic up to a time, then bring the kept table up to date
    from the later records only. Returns the rows that the refresh changed.
    Keys whose standing value does not decode are written to a quarantine.

    The kept state holds the standing record of every key, so a deleted key
    does not return with an older record.
    """
    out = out_dir or new_work_dir(spark, "kept-counts")
    records = count_records(spark, folder)
    # One start per topic partition, as a filter that reaches the scan.
    starts = O.offsets_for_time(records, t_ms).where("offset IS NOT NULL").collect()
    later = F.lit(False)
    for s in starts:
        later = later | ((F.col("partition") == s["partition"]) & (F.col("offset") >= s["offset"]))
    later = F.coalesce(later, F.lit(False))
    kept = f"{out}/standing"
    load_count_table(records.where(~later), kept)
    before, after = upsert_standing(kept, CT.decode_counts(records.where(later)))
    write_table(CT.split_standing(read_hours(spark, kept, after.schema))[1], f"{out}/quarantine")
    return CT.table_changes(CT.split_standing(before)[0], CT.split_standing(after)[0])


def load_count_table(records: DataFrame, path: str) -> DataFrame:
    """Writes the standing record of every key of some count records as a new kept table."""
    standing = CT.standing_records(CT.decode_counts(records)).withColumn("hour", hour_of_key(F.col("key")))
    write_hours(standing, path)
    return read_hours(records.sparkSession, path, standing.schema)


def current_seller_counts(spark: SparkSession, folder: str, kept: str | None = None) -> DataFrame:
    """Every seller's newest window count, read from the kept count table.

    `kept` is the folder of such a table; without one it is loaded first.
    """
    standing = read_hours(spark, kept) if kept else load_count_table(count_records(spark, folder), new_work_dir(spark, "kept-counts"))
    table = CT.split_standing(standing)[0]
    return CT.newest_windows(table).select("key", "seller_id", "count", "window_start", "window_end")


def published_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The standing count table, without writing it."""
    return CT.materialize(decoded_count_records(spark, folder))[0]


def count_topic_compaction(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Compact the count topic and write it in the record layout."""
    compacted = CT.compact(count_records(spark, folder))
    out = out_dir or new_work_dir(spark, "count-topic-compacted")
    write_table(
        compacted.select(
            F.col("key").cast("binary").alias("key"),
            "value",
            "topic",
            "partition",
            "offset",
            F.timestamp_millis("record_ms").alias("timestamp"),
        ),
        out,
    )
    return spark.read.parquet(out).select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition",
        "offset",
        F.unix_millis("timestamp").alias("record_ms"),
    )


def count_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return CT.regressions(decoded_count_records(spark, folder))


def changelog_update_stats(spark: SparkSession, folder: str) -> DataFrame:
    return CT.update_stats(decoded_count_records(spark, folder))


def count_topic_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per count-topic key, the delay from its window's end to its standing update."""
    return CT.publish_delay(decoded_count_records(spark, folder))


def validate_count_records(spark: SparkSession, folder: str) -> DataFrame:
    return CT.validate(decoded_count_records(spark, folder))


def rollup_published_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = published_counts(spark, folder)
    return t.groupBy("seller_id", floor_to(F.col("window_start"), R.HOUR_MS).alias("hour_start")).agg(
        F.sum("count").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("windows")
    )


def reconcile_published_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts recomputed from the click topic against the published ones;
    every seller window where they differ or one side is missing."""
    computed = drop_late_counts(spark, folder).select(
        "seller_id", "window_start", F.col("count").alias("computed")
    )
    published = published_counts(spark, folder).select(
        "seller_id", "window_start", F.col("count").alias("published")
    )
    both = computed.join(published, ["seller_id", "window_start"], "full_outer")
    return both.where(~F.col("computed").eqNullSafe(F.col("published")))


# ---------------------------------------------------------------- offsets


def latest_committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return O.latest_commits(committed_offsets(spark, folder))


def offset_resets(spark: SparkSession, folder: str) -> DataFrame:
    return O.offset_resets(committed_offsets(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return O.consumer_lag(click_records(spark, folder), committed_offsets(spark, folder))


def group_commits(spark: SparkSession, folder: str, group: str = COUNT_GROUP) -> DataFrame:
    commits = committed_offsets(spark, folder).where(F.col("group_id") == group)
    return O.latest_commits(commits)


def resume_from_committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Records the count job's group has not processed yet."""
    records = distinct_records(click_records(spark, folder))
    return O.unread_records(records, group_commits(spark, folder)).select(
        "topic", "partition", "offset", "key", "value", F.unix_millis("timestamp").alias("record_ms")
    )


def offsets_for_time(spark: SparkSession, folder: str, t_ms: int = REPLAY_FROM_MS) -> DataFrame:
    return O.offsets_for_time(click_records(spark, folder), t_ms).select("partition", "offset")


def replay_from_time_counts(spark: SparkSession, folder: str, t_ms: int = REPLAY_FROM_MS) -> DataFrame:
    """drop_late_counts over a replay that starts at the offsets for ``t_ms``."""
    records = click_records(spark, folder)
    starts = O.offsets_for_time(records, t_ms)
    replayed = O.records_from(records, starts)
    marked = L.mark_late(decoded_for_lateness(replayed))
    return L.windowed_counts(L.counted(marked)).select(*SELLER_WINDOW)


# ---------------------------------------------------------------- the count job in batch


def click_count_backfill(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Recount the whole click topic and write the final count records.

    The topic is decoded once (checkpointed); bad records go to a quarantine
    table with their error, and the counts to the count records. Both outputs
    are replaced on a re-run. Returns the count records as written.
    """
    out = out_dir or new_work_dir(spark, "backfill")
    decoded = decoded_for_lateness(click_records(spark, folder))
    write_table(
        distinct_records(decoded.where(F.col("error").isNotNull())).select("topic", "partition", "offset", "error"),
        f"{out}/quarantine",
    )
    counts = L.windowed_counts(L.counted(L.mark_late(decoded)))
    write_records(as_records(format_counts(counts), "key", "value", COUNT_TOPIC), f"{out}/counts")
    return spark.read.parquet(f"{out}/counts").select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def late_count_corrections(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Replace the published counts of windows that lost late clicks.

    The counts go to the count topic first, then a record with the full count
    for every window with a late click. Returns these with both counts.
    """
    out = out_dir or new_work_dir(spark, "corrections")
    counts = marked_clicks(spark, folder).groupBy("seller_id", "window_start").agg(
        F.max("window_end").alias("window_end"),
        F.count(F.lit(1)).alias("full"),
        F.count(F.when(~F.col("late"), 1)).alias("in_time"),
    )
    write_table(counts, f"{out}/window_counts")
    stored = spark.read.parquet(f"{out}/window_counts")
    published = format_counts(stored.where("in_time > 0").withColumn("count", F.col("in_time")))
    write_records(as_records(published, "key", "value", COUNT_TOPIC), f"{out}/counts")
    late = stored.where("full > in_time").withColumn("count", F.col("full"))
    corrections = late.select(
        *count_record(),
        F.when(F.col("in_time") > 0, F.col("in_time")).alias("old_count"),
        F.col("full").alias("new_count"),
    )
    start = next_offset(spark, f"{out}/counts")
    write_records(as_records(corrections, "key", "value", COUNT_TOPIC, first_offset=start), f"{out}/counts", "append")
    return corrections


def click_count_audit_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The count job with its audit branch.

    The counts are computed once and written; the count records and the audit
    lines are both derived from that written table, so the audit never
    recomputes the counts. Returns the audit lines as written.
    """
    out = out_dir or new_work_dir(spark, "audit")
    counts = L.windowed_counts(L.counted(marked_clicks(spark, folder)))
    write_table(counts, f"{out}/window_counts")
    stored = spark.read.parquet(f"{out}/window_counts")
    write_records(as_records(format_counts(stored), "key", "value", COUNT_TOPIC), f"{out}/counts")
    write_table(audit_lines(stored), f"{out}/audit")
    return spark.read.parquet(f"{out}/audit")


def seller_window_lookup(
    spark: SparkSession,
    folder: str,
    seller: str = "Quillmora Outlet",
    start_ms: int = 1748851200000,
    end_ms: int = 1748851800000,
    kept: str | None = None,
) -> DataFrame:
    """One seller's counted windows with start in [start_ms, end_ms), from kept counts.

    `kept` is a folder that `keep_window_counts` wrote; without one the clicks
    are counted and kept first. The lookup itself reads no clicks.
    """
    counts = read_hours(spark, kept) if kept else keep_window_counts(spark, folder, new_work_dir(spark, "window-counts"))
    return seller_windows(counts, seller, start_ms, end_ms).select("window_start", "window_end", "count")


def keep_window_counts(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Counts all clicks by the no-grace rule and keeps the counts for lookups."""
    counts = drop_late_counts(spark, folder).withColumn("hour", hour_of(F.col("window_start")))
    write_hours(counts, path)
    return read_hours(spark, path, counts.schema)
