"""Offset ranges: what a table has landed of a topic, in place of one row per record.

A range is a run of consecutive offsets of one topic partition. Ranges end at
the borders of offset blocks, so that records meet them block by block: a busy
partition spreads over many tasks, and no task sorts more than a block. A
topic without gaps has one range for each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwindows.operators.lateness import DEFAULT_BLOCK

RANGES = "topic string, partition int, block bigint, first_offset bigint, last_offset bigint, first_ms bigint, last_ms bigint"
BLOCK = ["topic", "partition", "block"]


def _block(size: int) -> Column:
    return F.floor(F.col("offset") / F.lit(size)).cast("bigint")


def outside(records: DataFrame, ranges: DataFrame, size: int = DEFAULT_BLOCK) -> DataFrame:
    """The records whose offset no range holds, each once, in any order of arrival.

    One sort per block puts the ranges between the records; a record is known
    if a range or record before it reaches its offset.
    """
    known = ranges.select(*BLOCK, F.col("first_offset").alias("offset"), F.col("last_offset").alias("_reach"))
    both = records.withColumns({"block": _block(size), "_reach": F.lit(None).cast("bigint")}).unionByName(known, allowMissingColumns=True)
    # At one offset the range comes first.
    before = Window.partitionBy(*BLOCK).orderBy("offset", F.col("_reach").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.coalesce("_reach", "offset")).over(before)
    fresh = F.col("_reach").isNull() & (reached.isNull() | (reached < F.col("offset")))
    return both.withColumn("_fresh", fresh).where("_fresh").select(*records.columns)


def extended(ranges: DataFrame, landed: DataFrame, size: int = DEFAULT_BLOCK) -> DataFrame:
    """The ranges with landed records (topic, partition, offset, record_ms) added.

    Ranges that touch or overlap within a block become one.
    """
    single = landed.select(
        "topic", "partition", _block(size).alias("block"),
        F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"),
        F.col("record_ms").alias("first_ms"), F.col("record_ms").alias("last_ms"),
    )
    order = Window.partitionBy(*BLOCK).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first_offset") <= reached + 1, 0).otherwise(1)
    return (
        ranges.unionByName(single)
        .withColumn("_starts", starts)
        .withColumn("_run", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*BLOCK, "_run")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.min_by("first_ms", "first_offset").alias("first_ms"),
            F.max_by("last_ms", "last_offset").alias("last_ms"),
        )
        .drop("_run")
    )


def gaps(ranges: DataFrame) -> DataFrame:
    """The longest runs of offsets missing between the ranges of a topic partition.

    With the record times just before and after each. Gaps inside a block are
    found block by block; those between blocks from one row per block.
    """
    columns = "first_offset", "last_offset", "first_ms", "last_ms"
    ends = ranges.groupBy(*BLOCK).agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min_by("first_ms", "first_offset").alias("first_ms"),
        F.max_by("last_ms", "last_offset").alias("last_ms"),
    )
    inside = _between(ranges.select(*BLOCK, *columns), BLOCK)
    return inside.unionByName(_between(ends, BLOCK[:2]))


def _between(ranges: DataFrame, group: list[str]) -> DataFrame:
    order = Window.partitionBy(*group).orderBy("first_offset")
    return (
        ranges.withColumns({"_last": F.lag("last_offset").over(order), "before_ms": F.lag("last_ms").over(order)})
        .where(F.col("first_offset") > F.col("_last") + 1)
        .select(
            "topic",
            "partition",
            (F.col("_last") + 1).alias("first_missing"),
            (F.col("first_offset") - 1).alias("last_missing"),
            (F.col("first_offset") - F.col("_last") - 1).alias("missing"),
            "before_ms",
            F.col("first_ms").alias("after_ms"),
        )
    )
