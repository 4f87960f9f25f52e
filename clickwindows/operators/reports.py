"""Reports over clicks, records and the click outbox.

All of them are grouped aggregates with map-side partial aggregation; totals
that every row needs (such as the number of all clicks) are scalar
subqueries, computed once as a single value rather than by moving rows to one
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwindows.functions.time import floor_to
from clickwindows.schemas import CLICK_FIELDS, ERR_BAD_JSON, ERR_NULL_VALUE

MINUTE_MS = 60_000
HOUR_MS = 3_600_000


def seller_totals(clicks: DataFrame) -> DataFrame:
    """Whole-history clicks, first and last record time and distinct ads per seller."""
    return (
        clicks.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.min("record_ms").alias("first_ms"),
            F.max("record_ms").alias("last_ms"),
            F.count_distinct("ad_id").alias("distinct_ads"),
        )
    )


def clicks_per_seller(clicks: DataFrame) -> DataFrame:
    """Clicks per non-null seller."""
    return clicks.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(F.count(F.lit(1)).alias("clicks"))


def click_share(per_seller: DataFrame, hot_share: float = 0.05) -> DataFrame:
    """Each seller's share of all clicks, flagging sellers at or above
    ``hot_share``. ``per_seller`` is ``clicks_per_seller``; the total is a
    scalar subquery over it, so pass a materialized table (the subquery
    plans its input again)."""
    total = per_seller.agg(F.sum("clicks")).scalar()
    share = F.col("clicks") / total
    return per_seller.select("seller_id", "clicks", share.alias("share"), (share >= F.lit(hot_share)).alias("hot"))


def heavy_sellers(per_seller: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all clicks, with their clicks.

    Counts per seller are exact: with partial aggregation the shuffle carries
    one row per seller and map task, as small as a sketch of the same error
    bound would be.
    """
    shares = click_share(per_seller)
    return shares.where(F.col("share") >= F.lit(min_share)).select(
        "seller_id", F.col("clicks").alias("est_clicks")
    )


def top_ranked(counts: DataFrame, group: str, order: str, k: int) -> DataFrame:
    """Rows ranked within ``group`` by ``order`` descending (ties share a
    rank: 1 + the number of larger values); ranks up to ``k`` are kept."""
    w = Window.partitionBy(group).orderBy(F.col(order).desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def spike_alerts(counts: DataFrame, min_count: int = 10, factor: float = 4.0) -> DataFrame:
    """Seller windows whose count is at least ``min_count`` and ``factor``
    times the seller's mean window count.

    The mean is a window average over the seller's rows, so the counts are
    computed once; a window partition holds one seller's windows, which the
    time span bounds.
    """
    mean = F.avg("count").over(Window.partitionBy("seller_id"))
    return (
        counts.withColumn("mean_count", mean)
        .where((F.col("count") >= min_count) & (F.col("count") >= F.lit(factor) * F.col("mean_count")))
        .select("seller_id", "window_start", "count", "mean_count")
    )


def partition_load(decoded: DataFrame) -> DataFrame:
    """Per partition: records, valid clicks, value bytes and distinct sellers.
    ``decoded`` carries ``value_bytes`` per record."""
    return decoded.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("error").isNull(), 1)).alias("valid"),
        F.coalesce(F.sum("value_bytes"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count_distinct(F.when(F.col("error").isNull(), F.col("seller_id"))).alias("sellers"),
    )


def with_record_share(per_partition: DataFrame) -> DataFrame:
    """Add each partition's share of all records (a scalar subquery over a
    materialized ``partition_load``)."""
    total = per_partition.agg(F.sum("records")).scalar()
    return per_partition.withColumn("share", F.col("records") / total)


def per_minute_ingest(decoded: DataFrame) -> DataFrame:
    """Records, value bytes and bad records per minute of record time (>= 0)."""
    return (
        decoded.where(F.col("record_ms") >= 0)
        .groupBy(floor_to(F.col("record_ms"), MINUTE_MS).alias("minute_start"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("value_bytes"), F.lit(0)).cast("bigint").alias("value_bytes"),
            F.count(F.when(F.col("error").isNotNull(), 1)).alias("bad"),
        )
    )


def bad_summary(decoded: DataFrame) -> DataFrame:
    """Bad records per partition and error class, with their offset range."""
    return (
        decoded.where(F.col("error").isNotNull())
        .groupBy("partition", "error")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )


def unknown_fields(decoded_with_keys: DataFrame, known: tuple[str, ...] = CLICK_FIELDS) -> DataFrame:
    """Top-level fields outside the click schema: records holding each and
    the first record time among them. Only values that parse as one JSON
    object are looked at (errors other than null_value and bad_json)."""
    parsed = decoded_with_keys.where(~F.coalesce(F.col("error").isin(ERR_NULL_VALUE, ERR_BAD_JSON), F.lit(False)))
    allowed = F.array(*[F.lit(k) for k in known])
    fields = F.array_except(F.array_distinct(F.col("keys")), allowed)
    return (
        parsed.select(F.explode(fields).alias("field"), "record_ms")
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("records"), F.min("record_ms").alias("first_ms"))
    )


def key_mismatch(clicks: DataFrame) -> DataFrame:
    """Per seller: clicks whose record key is null, and clicks whose key is
    not exactly the payload seller."""
    return (
        clicks.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.when(F.col("key").isNull(), 1)).alias("null_key"),
            F.count(F.when(F.col("key").isNotNull() & (F.col("key") != F.col("seller_id")), 1)).alias("other_key"),
        )
    )


def payload_skew(clicks: DataFrame, far_ms: int = 60_000) -> DataFrame:
    """Per seller: record time minus payload time, for clicks with a payload
    time (0 means none). A difference too large for a bigint counts as the
    largest bigint."""
    has_ts = F.col("timestamp") != 0
    # Record times are not negative, so a difference can only be too large.
    skew = F.when(has_ts, F.coalesce(F.try_subtract("record_ms", "timestamp"), F.lit((1 << 63) - 1)))
    return (
        clicks.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count(F.when(~has_ts, 1)).alias("zero_ts"),
            F.min(skew).alias("min_skew"),
            F.max(skew).alias("max_skew"),
            F.avg(skew).alias("avg_skew"),
            F.count(F.when((skew > far_ms) | (skew < -far_ms), 1)).alias("far"),
        )
    )


def outbox_issues(outbox: DataFrame) -> DataFrame:
    """Distinct outbox rows that would publish an incomplete click, with the
    first issue and the number of identical copies of the row."""
    cols = outbox.columns
    distinct_rows = outbox.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    issue = (
        F.when(F.col("seller_id").isNull(), F.lit("null_seller"))
        .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
        .when(F.col("timestamp") == 0, F.lit("zero_timestamp"))
        .when(F.col("ad_id").isNull(), F.lit("null_ad"))
        .when(F.col("page_url").isNull(), F.lit("null_page"))
    )
    return distinct_rows.select("click_id", issue.alias("issue"), "copies").where(F.col("issue").isNotNull())


def with_value_bytes(records: DataFrame) -> DataFrame:
    """Add the byte length of each record's value (null for a null value)."""
    return records.withColumn("value_bytes", F.octet_length("value"))
