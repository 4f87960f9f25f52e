"""Writing topics and tables.

Batch outputs are written with ``overwrite`` so that a re-run replaces
rather than adds. Streaming outputs go through ``foreachBatch`` and overwrite
the folder of their batch id, so a retried micro-batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwindows.sources.records import KafkaTopic


TOPIC_PARTITIONS = 3


def key_partition(key: Column, value: Column) -> Column:
    """The partition of a record: records with the same key share one, those
    without a key are spread by their value."""
    return F.pmod(F.xxhash64(F.coalesce(key.cast("binary"), value.cast("binary"))), F.lit(TOPIC_PARTITIONS)).cast("int")


def as_records(
    df: DataFrame,
    key: Column | str,
    value: Column | str,
    topic: str,
    keep: list[str] | None = None,
    first_offset: int = 0,
) -> DataFrame:
    """String key/value rows in the record layout (binary key and value).

    Records with the same key share a partition; those without one are spread
    by their value. Offsets are unique from ``first_offset`` on and rise within
    a task, with gaps between tasks, so no rows are gathered to number them.
    ``keep`` names columns of ``df`` to carry along (a folder sink keeps
    them; Kafka ignores them)."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(
        k.cast("binary").alias("key"),
        v.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        key_partition(k, v).alias("partition"),
        (F.monotonically_increasing_id() + F.lit(first_offset)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        *(keep or []),
    )


def next_offset(spark: SparkSession, folder: str, before_batch: int | None = None) -> int:
    """The first offset above all records of a folder topic, or of its batches
    before ``before_batch``."""
    stored = spark.read.parquet(folder)
    if before_batch is not None:
        stored = stored.where(F.col("batch_id") < before_batch)
    last = stored.agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def write_records(df: DataFrame, sink: str | KafkaTopic, mode: str = "overwrite") -> None:
    """Write key/value records to a Kafka topic or a Parquet folder.

    ``df`` has string or binary ``key`` and ``value`` columns (other columns
    are kept in a folder sink and ignored by Kafka).
    """
    if isinstance(sink, KafkaTopic):
        df.select(F.col("key").cast("binary"), F.col("value").cast("binary")).write.format(
            "kafka"
        ).options(**sink.writer_options()).save()
        return
    df.write.mode(mode).parquet(sink)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet table; re-running on the same input leaves it unchanged."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output so that a retry of the batch replaces it.

    Rows land in ``<path>/batch_id=<n>``, which is overwritten as a whole.
    """
    write_table(df, f"{path.rstrip('/')}/batch_id={batch_id}", partition_by)
