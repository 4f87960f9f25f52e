"""Click ingestion: raw click records to typed clicks, and back.

Decoding follows the click codec's rules exactly:

* the value must be valid UTF-8 holding one JSON object (text after it is
  ignored; a repeated key keeps its last value);
* only the fields seller_id, ad_id, timestamp and page_url may appear;
* text fields take a string, or a number or boolean as its JSON text, or null;
* ``timestamp`` takes an integer, a string of an integer or a number truncated
  toward zero, and is 0 when missing or null;
* the record time must not be negative.

The first rule broken names the record's ``error``: ``null_value``,
``bad_json``, ``unknown_field`` or ``bad_time``. Everything is a Column
expression: no Python runs per record, and it works on batch and streaming
DataFrames alike.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwindows.functions import json_codec as J
from clickwindows.schemas import (
    CLICK_FIELDS,
    DECODED_COLUMNS,
    ERR_BAD_JSON,
    ERR_BAD_TIME,
    ERR_NULL_VALUE,
    ERR_UNKNOWN_FIELD,
    RECORD_COLUMNS,
)
from clickwindows.sources.records import distinct_records, spread


def decode_clicks(
    records: DataFrame, on_error: str = "quarantine", keep_keys: bool = False, more_fields: tuple[str, ...] = ()
) -> DataFrame:
    """Decode click records into typed columns and an ``error`` column.

    Returns topic, partition, offset, record_ms, key, seller_id, ad_id,
    timestamp, page_url and error, one row per input row (copies included;
    see ``land_clicks`` for one row per record). Decoded fields are null when
    ``error`` is set.

    Columns of ``records`` beyond the record layout are carried through;
    ``keep_keys`` adds ``keys``, the value's top-level JSON keys. ``more_fields``
    names further text fields that the payload may have; each becomes a column.

    ``on_error="quarantine"`` keeps bad records with their error;
    ``on_error="fail"`` makes the job fail on the first bad record with an
    error naming its partition and offset, before anything is written.
    """
    text = F.col("value").cast("string")
    fields = (*CLICK_FIELDS, *more_fields)
    extra = [c for c in records.columns if c not in RECORD_COLUMNS]
    # Stacked projections: match the text, parse once, read each field's JSON
    # type and text once, then derive the error and the typed fields from those
    # columns. The optimizer keeps the stages apart because the parse and
    # the type reads are referenced many times, so no record is parsed twice
    # even when a filter on ``error`` is pushed down. Plain clicks, which are
    # most of a topic, skip the parser: it sees null in their place.
    matched = spread(records).withColumns({"_text": text, "_plain": F.coalesce(J.is_plain_click(text), F.lit(False))})
    to_parse = F.when(~F.col("_plain"), F.col("_text"))
    parsed = matched.select(
        *extra,
        "topic",
        "partition",
        "offset",
        F.unix_millis("timestamp").alias("record_ms"),
        F.col("key").cast("string").alias("key"),
        F.col("value").isNull().alias("_null"),
        "_text",
        F.is_valid_utf8("_text").alias("_utf8"),
        "_plain",
        J.parse_object(to_parse, fields).alias("_p"),
        J.object_keys(to_parse).alias("_keys"),
    )
    p = F.col("_p")
    typed = parsed.select(
        *extra,
        "topic",
        "partition",
        "offset",
        "record_ms",
        "key",
        "_null",
        "_text",
        "_keys",
        (F.col("_utf8") & F.col("_plain")).alias("_plain"),
        (F.col("_utf8") & J.is_object(p)).alias("_object"),
        *[J.json_type(p[f]).alias(f"_t_{f}") for f in fields],
        *[p[f].cast("string").alias(f"_s_{f}") for f in fields],
        p["timestamp"].try_cast("bigint").alias("_n_timestamp"),
    )

    def t(f):
        return F.col(f"_t_{f}")

    def nested(f):
        return t(f).startswith("OBJECT") | t(f).startswith("ARRAY")

    def text_of(f):
        # Parsed fractions and very large numbers lose their spelling.
        written = F.coalesce(J.number_text(F.col("_text"), f), F.col(f"_s_{f}"))
        return (
            F.when(F.col("_plain") & F.lit(f in CLICK_FIELDS), J.plain_field(F.col("_text"), f))
            .when(t(f) == "VOID", F.lit(None))
            .when(t(f).startswith("DECIMAL") | (t(f) == "DOUBLE"), written)
            .otherwise(F.col(f"_s_{f}"))
        )

    tt = t("timestamp")
    ts = (
        F.when(tt.isNull() | (tt == "VOID"), F.lit(0).cast("bigint"))
        .when(tt.isin(*J.INTEGER_TYPES) | tt.startswith("DECIMAL") | (tt == "DOUBLE"), F.col("_n_timestamp"))
        .when((tt == "STRING") & F.col("_s_timestamp").rlike(r"^-?[0-9]+\z"), F.col("_s_timestamp").try_cast("bigint"))
    )
    error = (
        F.when(F.col("_plain"), F.when(F.col("record_ms") < 0, F.lit(ERR_BAD_TIME)))
        .when(F.col("_null"), F.lit(ERR_NULL_VALUE))
        .when(
            ~F.col("_object") | reduce(or_, (nested(f) for f in fields if f != "timestamp")) | ts.isNull(),
            F.lit(ERR_BAD_JSON),
        )
        .when(~J.only_known_keys(F.col("_keys"), fields), F.lit(ERR_UNKNOWN_FIELD))
        .when(F.col("record_ms") < 0, F.lit(ERR_BAD_TIME))
    )
    plain_ts = J.plain_field(F.col("_text"), "timestamp").try_cast("bigint")
    with_error = typed.withColumn("error", error).withColumn("_ts", F.when(F.col("_plain"), plain_ts).otherwise(ts))
    ok = F.col("error").isNull()
    out = with_error.select(
        "topic",
        "partition",
        "offset",
        "record_ms",
        "key",
        F.when(ok, text_of("seller_id")).alias("seller_id"),
        F.when(ok, text_of("ad_id")).alias("ad_id"),
        F.when(ok, F.col("_ts")).alias("timestamp"),
        F.when(ok, text_of("page_url")).alias("page_url"),
        *[F.when(ok, text_of(f)).alias(f) for f in more_fields],
        "error",
        *extra,
        *([F.when(F.col("_plain"), F.array(*map(F.lit, CLICK_FIELDS))).otherwise(F.col("_keys")).alias("keys")] if keep_keys else []),
    )
    if on_error == "fail":
        return fail_on_bad(out).drop("error")
    if on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return out


def fail_on_bad(decoded: DataFrame) -> DataFrame:
    """Fail the job at the first record whose ``error`` is set.

    The check sits in a filter, which the optimizer cannot prune, so any
    action or write on the result fails before a file is committed.
    """
    message = F.format_string(
        "bad click record at topic %s partition %d offset %d: %s",
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("error"),
    )
    guard = F.when(F.col("error").isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    return decoded.where(guard.cast("boolean"))


def land_clicks(records: DataFrame) -> DataFrame:
    """Decoded records, one row per record identity (copies removed)."""
    return distinct_records(decode_clicks(records))


def valid_clicks(decoded: DataFrame) -> DataFrame:
    """Decoded rows without an error."""
    return decoded.where(F.col("error").isNull())


def bad_records(decoded: DataFrame) -> DataFrame:
    """Decoded rows with an error."""
    return decoded.where(F.col("error").isNotNull())


def key_by(clicks: DataFrame, col: str = "seller_id") -> DataFrame:
    """Re-key clicks by a payload field; clicks where it is null are dropped.

    The record key (null, stale or different) is replaced.
    """
    return clicks.where(F.col(col).isNotNull()).withColumn("key", F.col(col))


def encode_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks as canonical JSON keyed by seller: key = seller_id (null when
    null), value = {"seller_id", "ad_id", "timestamp", "page_url"}; a null
    timestamp is written as 0."""
    value = J.click_json(
        F.col("seller_id"),
        F.col("ad_id"),
        F.coalesce(F.col("timestamp"), F.lit(0)),
        F.col("page_url"),
    )
    return clicks.withColumn("key", F.col("seller_id")).withColumn("value", value)


__all__ = [
    "DECODED_COLUMNS",
    "bad_records",
    "decode_clicks",
    "encode_clicks",
    "fail_on_bad",
    "key_by",
    "land_clicks",
    "valid_clicks",
]
