"""Landed clicks with a quarantine that is tried again when the payload gains fields.

The typed clicks and the quarantine live in one folder of versions. A version
is one write: the clicks that it adds, and the whole quarantine after it. It
counts once its success marker is there, so both tables always change together,
and a run that stops halfway changes neither. Clicks of earlier versions stay
where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwindows.operators.decode import decode_clicks
from clickwindows.plans.batch import click_records
from clickwindows.session import new_work_dir
from clickwindows.sources.records import distinct_records
from clickwindows.sources.sinks import write_batch
from clickwindows.streaming import storage

CAMPAIGN = ("campaign_id",)
CLICK = "topic string, partition int, offset bigint, record_ms bigint, key string, seller_id string, ad_id string, timestamp bigint, page_url string"
RAW = "raw_key binary, raw_value binary, raw_time timestamp, error string"


def _write_version(records: DataFrame, out: str, version: int, more_fields: tuple[str, ...]) -> None:
    raw = {"raw_key": F.col("key"), "raw_value": F.col("value"), "raw_time": F.col("timestamp")}
    decoded = distinct_records(decode_clicks(records.withColumns(raw), more_fields=more_fields))
    bad = F.col("error").isNotNull()
    kept = {c: F.when(bad, F.col(c)) for c in raw}  # the raw record is needed only to try again
    table = F.when(bad, "quarantine").otherwise("clicks")
    write_batch(decoded.withColumns(kept).withColumn("table", table), out, version, partition_by=["table"])


def _read(spark: SparkSession, out: str, versions: list[int], table: str, schema: str) -> DataFrame:
    paths = [f"{out}/batch_id={v}" for v in versions]
    rows = spark.read.schema(f"{schema}, table string")
    # Each version is a table of its own, found by its path.
    parts = [rows.option("basePath", p).parquet(p) for p in paths]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole.where(F.col("table") == table).drop("table")


def land(records: DataFrame, out: str) -> None:
    """Land a click topic: valid clicks and the quarantine, as the first version."""
    _write_version(records, out, 0, ())


def landed_clicks(spark: SparkSession, out: str, more_fields: tuple[str, ...] = CAMPAIGN) -> DataFrame:
    """All landed clicks; fields that a click was landed without are null."""
    more = "".join(f", {f} string" for f in more_fields)
    return _read(spark, out, storage.batch_ids(spark, out), "clicks", CLICK + more)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """The records that are in quarantine now, with the error that applies and the raw record."""
    return _read(spark, out, storage.batch_ids(spark, out)[-1:], "quarantine", f"topic string, partition int, offset bigint, record_ms bigint, {RAW}")


def recover(spark: SparkSession, out: str, more_fields: tuple[str, ...] = CAMPAIGN) -> DataFrame:
    """Decode the quarantine anew with more fields allowed, and land what is valid now.

    Returns the clicks recovered by this run. The others stay in quarantine, with
    the error that now applies.
    """
    version = storage.batch_ids(spark, out)[-1] + 1
    records = quarantined(spark, out).select(
        F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "topic", "partition", "offset", F.col("raw_time").alias("timestamp")
    )
    _write_version(records, out, version, more_fields)
    return _read(spark, out, [version], "clicks", CLICK + "".join(f", {f} string" for f in more_fields))


def recover_quarantined_clicks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land the click topic, then recover the clicks that carry a campaign."""
    out = out_dir or new_work_dir(spark, "landed-versions")
    land(click_records(spark, folder), out)
    return recover(spark, out)
