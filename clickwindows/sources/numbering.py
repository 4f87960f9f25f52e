"""Offsets for the records of a topic that is written by many tasks.

Offsets rise by one within each partition of the topic, although no task sees
a whole partition: every task keeps its records of a partition together, the
records per task and partition are counted, and a running total of these counts
gives each task its first offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Spark numbers the rows of a task from its index times 2^33 on.
_TASK_BITS = 33


def laid_out(df: DataFrame, *order: str) -> DataFrame:
    """Adds ``_at``, a row's place in its task when sorted by ``order``.

    The result must be stored before ``with_offsets`` reads it, as the places of
    a second run could differ.
    """
    return df.sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())


def by_time(df: DataFrame, *order: str) -> DataFrame:
    """``laid_out`` in the order of time over the whole topic: tasks hold
    successive ranges of (partition, *order)."""
    return laid_out(df.repartitionByRange("partition", *order), "partition", *order)


def with_offsets(stored: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Adds ``offset`` to stored rows with partition and ``_at``.

    Within a task the rows of one partition must be next to each other.
    ``first`` (partition, next_offset) says where partitions go on; others start at 0.
    """
    task = F.shiftright("_at", _TASK_BITS)
    pieces = stored.groupBy("partition", task.alias("_task")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if first is not None:
        starts = starts.join(F.broadcast(first), "partition", "left").withColumn("_start", F.col("_start") + F.coalesce("next_offset", F.lit(0)))
    # One row per task and partition of the topic: a bounded broadcast.
    starts = F.broadcast(starts.select("partition", "_task", "_first", "_start"))
    return (
        stored.withColumn("_task", task)
        .join(starts, ["partition", "_task"])
        .withColumn("offset", F.col("_start") + F.col("_at") - F.col("_first"))
        .drop("_task", "_at", "_first", "_start")
    )


def next_offsets(records: DataFrame) -> DataFrame:
    """The first offset above the records of each partition: partition, next_offset."""
    return records.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
