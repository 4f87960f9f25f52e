"""The no-grace lateness rule, exactly, in batch.

Stream time of a click is the largest record time among the clicks of its
topic partition at or before its offset. A click is late, and not counted,
when its window has ended by its stream time: ``window_end + grace <=
stream_time``. Disorder inside the open window is kept, and one seller can
close a window for another.

A running maximum per topic partition would sort a whole partition in one
task. Instead offsets are cut into blocks: the maximum per block is a small
table (a map-side partial maximum) whose prefix maximum gives each block the
stream time before it, and each block finishes its own running maximum. One
shuffle, on (partition, block), carries the clicks; every task sorts at most
one block per key. The input is read twice (once for the block table), so
callers pass a cheap input: a checkpointed decode in batch, a persisted
micro-batch in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwindows.operators.windows import assign_windows
from clickwindows.schemas import NO_GRACE_MS, WINDOW_MS

PARTITION = ["topic", "partition"]
DEFAULT_BLOCK = 1 << 20


def with_stream_time(
    clicks: DataFrame,
    time_col: str = "record_ms",
    block_size: int = DEFAULT_BLOCK,
    initial: DataFrame | None = None,
    drop_copies: bool = True,
    where: Column | None = None,
) -> DataFrame:
    """Add ``stream_time``: the running maximum of ``time_col`` per topic
    partition in offset order, the row itself included.

    ``initial`` (topic, partition, stream_time) carries the stream time of
    earlier input, as a micro-batch does; it holds one row per topic
    partition. With ``drop_copies`` repeated rows of one record (same topic,
    partition and offset) are kept once, using the same sort.

    ``where`` selects the rows that take part (the others neither move the
    stream time nor appear in the result). It is applied after the sort, so
    the optimizer cannot push it down to the scan and evaluate the expressions
    it depends on (such as the JSON decoding) a second time.
    """
    block = F.floor(F.col("offset") / F.lit(block_size)).cast("bigint")
    taking_part = F.lit(True) if where is None else where
    rows = clicks.withColumn("_block", block).withColumn("_in", taking_part)
    t = F.when(F.col("_in"), F.col(time_col))

    # The block table: one row per block, from a map-side partial maximum.
    before = Window.partitionBy(*PARTITION).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        rows.groupBy(*PARTITION, "_block")
        .agg(F.max(t).alias("_bmax"))
        .select(*PARTITION, "_block", F.max("_bmax").over(before).alias("_before"))
    )
    if initial is not None:
        blocks = blocks.join(initial.withColumnRenamed("stream_time", "_initial"), PARTITION, "left").select(
            *PARTITION, "_block", F.greatest("_before", "_initial").alias("_before")
        )

    order = Window.partitionBy(*PARTITION, "_block").orderBy("offset")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.withColumn("_run", F.max(t).over(running))
    keep = F.col("_in")
    if drop_copies:
        prev = F.lag("offset").over(order)
        out = out.withColumn("_copy", F.coalesce(prev == F.col("offset"), F.lit(False)))
        keep = keep & ~F.col("_copy")
    # An equi-join on the keys the clicks are already partitioned and sorted
    # by: when the block table is too large to broadcast, only it is shuffled.
    return (
        out.where(keep)
        .join(blocks, [*PARTITION, "_block"], "left")
        .withColumn("stream_time", F.greatest("_run", "_before"))
        .drop("_block", "_run", "_before", "_copy", "_in")
    )


def mark_late(
    decoded: DataFrame,
    grace_ms: int = NO_GRACE_MS,
    size_ms: int = WINDOW_MS,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add window bounds, ``stream_time`` and ``late`` to the candidates
    among decoded clicks.

    Candidates are the clicks the count considers: no decode error and a
    non-null seller. Other rows are dropped; copies of a record are kept once.
    """
    timed = with_stream_time(decoded, initial=initial, where=is_candidate())
    windowed = assign_windows(timed, size_ms)
    late = (F.col("window_end") + F.lit(grace_ms)) <= F.col("stream_time")
    return windowed.withColumn("late", late)


def is_candidate() -> Column:
    """A decoded click the count considers: valid, with a seller."""
    return F.col("error").isNull() & F.col("seller_id").isNotNull()


def counted(marked: DataFrame) -> DataFrame:
    return marked.where(~F.col("late"))


def late_rows(marked: DataFrame) -> DataFrame:
    """Late clicks with their stream time and lateness (stream time - record time)."""
    return marked.where(F.col("late")).select(
        "partition",
        "offset",
        "seller_id",
        "record_ms",
        "window_start",
        F.col("stream_time").alias("stream_time_ms"),
        (F.col("stream_time") - F.col("record_ms")).alias("lateness_ms"),
    )


def windowed_counts(rows: DataFrame, key: str = "seller_id") -> DataFrame:
    """Count rows per key and window (rows carry window bounds already).

    Grouped by (key, window_start) alone, the end following from the start,
    so joins on seller and window start reuse the aggregate's partitioning.
    """
    return rows.groupBy(key, "window_start").agg(
        F.max("window_end").alias("window_end"), F.count(F.lit(1)).alias("count")
    )


def disorder_summary(marked: DataFrame) -> DataFrame:
    """Per topic partition: candidates, out-of-order clicks kept, late clicks,
    and the largest lateness (0 if none).

    A click is out of order when its record time is below the stream time of
    the clicks before it, which is the case exactly when it is below its own
    stream time.
    """
    lateness = F.col("stream_time") - F.col("record_ms")
    return marked.groupBy("partition").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(~F.col("late") & (F.col("record_ms") < F.col("stream_time")), 1)).alias("out_of_order"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.coalesce(F.max(F.when(F.col("late"), lateness)), F.lit(0)).cast("bigint").alias("max_lateness_ms"),
    )


def final_stream_times(decoded: DataFrame) -> DataFrame:
    """Per topic partition, its stream time at the end of input: the largest
    record time of its candidates (one row per partition)."""
    return decoded.where(is_candidate()).groupBy("partition").agg(F.max("record_ms").alias("_final"))


def open_window_counts(marked: DataFrame, final: DataFrame) -> DataFrame:
    """Counting state left at the end of input, per topic partition: counted
    windows ending after the partition's final stream time (``final``, from
    ``final_stream_times``, one row per partition and so broadcast)."""
    opened = (
        counted(marked)
        .groupBy("partition", "seller_id", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return (
        opened.join(F.broadcast(final), "partition")
        .where(F.col("window_end") > F.col("_final"))
        .drop("_final")
    )


def running_counts(counted_rows: DataFrame) -> DataFrame:
    """The unmerged changelog: for every counted click, the count of its
    seller and window so far, in order of (record_ms, partition, offset).

    A window partition holds one seller's clicks in one window, which the
    window size bounds.
    """
    w = Window.partitionBy("seller_id", "window_start").orderBy("record_ms", "partition", "offset")
    return counted_rows.select(
        "partition",
        "offset",
        "seller_id",
        "window_start",
        "window_end",
        F.row_number().over(w).cast("bigint").alias("count"),
    )


def late_by_seller(marked: DataFrame) -> DataFrame:
    """Per seller with a late click: late clicks, distinct windows they were
    meant for, and the largest and mean lateness."""
    lateness = F.col("stream_time") - F.col("record_ms")
    return (
        marked.where(F.col("late"))
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("late"),
            F.count_distinct("window_start").alias("windows"),
            F.max(lateness).alias("max_lateness_ms"),
            F.avg(lateness).alias("avg_lateness_ms"),
        )
    )
