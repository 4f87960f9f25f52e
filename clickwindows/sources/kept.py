"""Count tables that are kept in storage and read by seller and window.

A table lies in one folder per hour of its windows, so an update rewrites only
the hours it touches. Within an hour the rows are sorted by seller, and each
file has a Bloom filter of its sellers: a lookup opens only the hours it asks
for and skips row groups without the seller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwindows.operators.count_topic import standing_records
from clickwindows.session import checkpoint_root

HOUR_MS = 3_600_000


def hour_of(window_start: Column) -> Column:
    """The hour since 1970 that a window starts in; 0 for null."""
    return F.coalesce(F.floor(window_start / HOUR_MS), F.lit(0)).cast("long")


def hour_of_key(key: Column) -> Column:
    """The hour of a count record's window, as its key tells it; 0 where it tells none.

    Records of one key always share it, whatever their values hold.
    """
    start = F.regexp_extract(key, r"@(-?\d{1,15})$", 1)
    return hour_of(F.when(start != "", start).cast("long"))


def write_hours(rows: DataFrame, path: str) -> None:
    """Writes rows that have `hour` and `seller_id`, in place of the hours they belong to."""
    (
        rows.repartitionByRange("hour", "seller_id")
        .sortWithinPartitions("hour", "seller_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("parquet.bloom.filter.enabled#seller_id", "true")
        .partitionBy("hour")
        .parquet(path)
    )


def read_hours(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A kept table. An empty one has no files and needs its schema."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def upsert_standing(path: str, decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Brings a kept table of standing records up to date with new count records.

    Reads and rewrites only the hours that the new records belong to, and
    returns their rows before and after. Doing it again, also after a stop
    halfway, changes nothing more.
    """
    checkpoint_root(decoded.sparkSession)
    new = standing_records(decoded).withColumn("hour", hour_of_key(F.col("key"))).checkpoint()
    # One number per touched hour, which then prunes the folders to read.
    hours = [r["hour"] for r in new.select("hour").distinct().collect()]
    before = read_hours(decoded.sparkSession, path, new.schema).where(F.col("hour").isin(hours)).checkpoint()
    after = standing_records(before.unionByName(new)).checkpoint()
    write_hours(after, path)
    return before, after


def seller_windows(counts: DataFrame, seller: str, start_ms: int, end_ms: int) -> DataFrame:
    """The rows of one seller, by exact text, whose window starts in [start_ms, end_ms)."""
    hours = F.col("hour").between(start_ms // HOUR_MS, (end_ms - 1) // HOUR_MS)
    windows = (F.col("window_start") >= start_ms) & (F.col("window_start") < end_ms)
    return counts.where(hours & (F.col("seller_id") == seller) & windows)
