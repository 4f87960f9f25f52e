"""Reading topics: the record source for Kafka or for files in the record layout.

A topic is either a Kafka topic or a Parquet table/folder whose rows have the
Kafka source's columns (key, value, topic, partition, offset, timestamp).
Reads are declarative, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwindows.schemas import RECORD, RECORD_COLUMNS

RECORD_ID = ["topic", "partition", "offset"]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic to subscribe to (or publish to)."""

    bootstrap_servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        # A new consumer starts from the earliest offset; a restarted stream
        # continues from the offsets saved in its checkpoint instead.
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
        }
        opts.update(self.options)
        return opts

    def writer_options(self) -> dict[str, str]:
        # Acknowledged by all in-sync replicas, with retries; a retried record
        # may be written twice, which a changelog of running counts tolerates.
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.retries": "3",
        }
        opts.update(self.options)
        return opts


def table_path(folder: str, name: str) -> str:
    """The Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _stream_glob(spark: SparkSession, path: str) -> str:
    """A file stream reads folders; a single file is read through a glob."""
    if any(c in path for c in "*?[{") or _is_dir(spark, path):
        return path
    head, name = path.rsplit("/", 1)
    return f"{head}/{name[:-1]}[{name[-1]}]"


def read_records(
    spark: SparkSession,
    source: str | KafkaTopic,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Read a topic's records with the fixed record schema, earliest first.

    ``source`` is a Kafka topic or a Parquet file/folder in the record layout.
    Extra columns of the files (such as ``timestamp_type``) are not read. For
    a folder, ``topic`` subscribes to one topic's records (a filter the
    Parquet scan applies).
    """
    if isinstance(source, KafkaTopic):
        # The subscription names the topic; ``topic`` applies to folders.
        reader = spark.readStream if streaming else spark.read
        df = reader.format("kafka").options(**source.reader_options()).load()
        return df.select(*RECORD_COLUMNS)
    if streaming:
        reader = spark.readStream.schema(RECORD)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return _subscribe(reader.parquet(_stream_glob(spark, source)).select(*RECORD_COLUMNS), topic)
    return _subscribe(spark.read.schema(RECORD).parquet(source).select(*RECORD_COLUMNS), topic)


def _subscribe(df: DataFrame, topic: str | None) -> DataFrame:
    return df if topic is None else df.where(F.col("topic") == topic)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    Decoding is CPU-bound per record; a small or unsplittable input (one
    Parquet row group, one compressed file) would run in one task. Large
    inputs already split into many tasks and are returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def distinct_records(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """One row per record identity; landed copies of a record are identical.

    One shuffle on the record identity, which spreads evenly whatever the key
    or seller skew.
    """
    return df.dropDuplicates(id_cols or RECORD_ID)


def record_ms(df: DataFrame) -> DataFrame:
    """Add the record time as epoch ms."""
    return df.withColumn("record_ms", F.unix_millis("timestamp"))
