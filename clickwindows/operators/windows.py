"""Window assignment and windowed counts over record time.

Windows are epoch-aligned and half-open: a tumbling window of size s holding
time t starts at floor(t / s) * s and ends s later. All window bounds are
epoch ms (bigint), computed by integer arithmetic, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwindows.functions.time import floor_to
from clickwindows.schemas import WINDOW_MS


def assign_windows(df: DataFrame, size_ms: int = WINDOW_MS, time_col: str = "record_ms") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding
    ``time_col`` (record time by default; the payload time plays no part)."""
    start = floor_to(F.col(time_col), size_ms)
    return df.withColumn("window_start", start).withColumn("window_end", start + F.lit(size_ms))


def count_by_window(
    df: DataFrame,
    key: str = "seller_id",
    size_ms: int = WINDOW_MS,
    time_col: str = "record_ms",
) -> DataFrame:
    """Count rows per key and tumbling window; rows with a null key are dropped.

    Partial counts are combined before the shuffle, so a hot key costs one
    row per map task and window, not one per click.
    """
    start = floor_to(F.col(time_col), size_ms)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key, start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
    )


def hopping_counts(
    df: DataFrame,
    size_ms: int,
    slide_ms: int,
    key: str = "seller_id",
    time_col: str = "record_ms",
) -> DataFrame:
    """Counts in windows [k*slide, k*slide + size) for every integer k.

    Rows are first counted per slide. A window is then made at the first
    slide with rows in it, from the few slides that follow, so the size/slide
    windows that hold a row are never grouped or sorted.
    """
    if size_ms % slide_ms:
        raise ValueError("the window size must be a multiple of the slide")
    reach = size_ms - slide_ms
    slides = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, floor_to(F.col(time_col), slide_ms).alias("_slide"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    order = Window.partitionBy(key).orderBy("_slide")
    first = F.greatest(F.col("_slide") - F.lit(reach), F.lag("_slide").over(order) + F.lit(slide_ms))
    ahead = F.collect_list(F.struct("_slide", "_n")).over(order.rangeBetween(0, reach))
    windows = F.transform(
        F.sequence("_first", "_slide", F.lit(slide_ms)),
        lambda w: F.struct(
            w.alias("start"),
            F.aggregate(
                F.filter("_ahead", lambda s: s["_slide"] <= w + F.lit(reach)), F.lit(0).cast("bigint"), lambda n, s: n + s["_n"]
            ).alias("count"),
        ),
    )
    return (
        slides.withColumns({"_first": first, "_ahead": ahead})
        .select(key, F.explode(windows).alias("_w"))
        .select(key, F.col("_w.start").alias("window_start"), (F.col("_w.start") + F.lit(size_ms)).alias("window_end"), "_w.count")
    )


def sliding_counts(
    df: DataFrame,
    range_ms: int,
    key: str = "seller_id",
    time_col: str = "record_ms",
    bucket_ms: int = 60_000,
) -> DataFrame:
    """For every row, the rows of its key with time in [t - range_ms, t].

    Equal times are included. Instead of one window partition per key (a hot
    seller would land in one task), rows are partitioned by key and time
    bucket; rows in the last ``range_ms`` of a bucket are copied into the next
    bucket as count-only rows, so every frame is complete inside its bucket.
    """
    if bucket_ms < range_ms:
        raise ValueError("bucket_ms must be at least range_ms")
    t = F.col(time_col)
    rows = df.where(F.col(key).isNotNull()).withColumn("_bucket", F.floor(t / F.lit(bucket_ms)).cast("bigint"))
    probes = rows.withColumn("_probe", F.lit(True))
    carried = (
        rows.where(t >= (F.col("_bucket") + 1) * F.lit(bucket_ms) - F.lit(range_ms))
        .withColumn("_bucket", F.col("_bucket") + 1)
        .withColumn("_probe", F.lit(False))
    )
    w = Window.partitionBy(key, "_bucket").orderBy(t).rangeBetween(-range_ms, 0)
    return (
        probes.unionByName(carried)
        .withColumn("count", F.count(F.lit(1)).over(w))
        .where(F.col("_probe"))
        .drop("_bucket", "_probe")
    )


def session_counts(
    df: DataFrame,
    gap_ms: int,
    key: str = "seller_id",
    time_col: str = "record_ms",
    split_ms: int = 300_000,
) -> DataFrame:
    """Sessions per key: a new session starts when a row comes more than
    ``gap_ms`` after the previous one (exactly ``gap_ms`` stays in).

    Sessions are built per key and stretch of ``split_ms``, so a busy key's
    rows spread over many tasks. Then the parts, of which a key has few, are
    joined where the next one starts within the gap. Spark merges session
    windows that touch, so a click exactly ``gap_ms`` after the previous one
    joins its session.
    """
    ts = F.timestamp_millis(F.col(time_col))
    parts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, floor_to(F.col(time_col), split_ms).alias("_part"), F.session_window(ts, f"{gap_ms} milliseconds").alias("_s"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            F.count(F.lit(1)).alias("count"),
        )
    )
    order = Window.partitionBy(key).orderBy("session_start")
    joins = F.col("session_start") - F.lag("session_end").over(order) <= gap_ms
    return (
        parts.withColumn("_first", F.when(joins, 0).otherwise(1))
        .withColumn("_nth", F.sum("_first").over(order))
        .groupBy(key, "_nth")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("count").alias("count"),
        )
        .drop("_nth")
    )


def gap_free_series(counts: DataFrame, key: str, time_col: str, step_ms: int, value_col: str) -> DataFrame:
    """Fill every step between a key's first and last time with zeros.

    ``counts`` has one row per key and time with ``value_col``; the result
    has one row for every step from the key's first to last time. Each row
    emits itself and the empty steps up to the key's next row, in one pass
    with no join; a window partition holds one key's steps.
    """
    t = F.col(time_col)
    nxt = F.col("_next")
    gap = F.when(
        nxt - t > F.lit(step_ms),
        F.transform(
            F.sequence(t + F.lit(step_ms), nxt - F.lit(step_ms), F.lit(step_ms)),
            lambda m: F.struct(m.alias("_t"), F.lit(0).cast("bigint").alias("_v")),
        ),
    ).otherwise(F.array().cast(f"array<struct<_t:bigint,_v:bigint>>"))
    own = F.array(F.struct(t.cast("bigint").alias("_t"), F.col(value_col).cast("bigint").alias("_v")))
    return (
        counts.withColumn("_next", F.lead(time_col).over(Window.partitionBy(key).orderBy(time_col)))
        .select(key, F.explode(F.concat(own, gap.alias("_gap"))).alias("_s"))
        .select(key, F.col("_s._t").alias(time_col), F.col("_s._v").alias(value_col))
    )
