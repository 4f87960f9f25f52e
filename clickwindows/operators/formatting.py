"""Result formatting: count records and audit log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwindows.functions import json_codec as J
from clickwindows.functions.time import iso_instant


def format_counts(counts: DataFrame) -> DataFrame:
    """Per-seller window counts as count topic records.

    key = ``<seller_id>@<window_start>``; value = {"seller_id", "count",
    "window_start", "window_end"} as compact JSON with the seller escaped.
    """
    return counts.select(*count_record())


def count_record() -> list[Column]:
    """The key and value columns of a count record."""
    return [
        J.count_key(F.col("seller_id"), F.col("window_start")).alias("key"),
        J.count_json(F.col("seller_id"), F.col("count"), F.col("window_start"), F.col("window_end")).alias("value"),
    ]


def audit_line(seller_id, count, window_start, window_end):
    """``[AGGREGATION] Seller: <s> | Count: <n> | Window: <start> to <end>``
    with the bounds as UTC instants; the seller is inserted as is."""
    return F.concat(
        F.lit("[AGGREGATION] Seller: "),
        seller_id,
        F.lit(" | Count: "),
        count.cast("string"),
        F.lit(" | Window: "),
        iso_instant(window_start),
        F.lit(" to "),
        iso_instant(window_end),
    )


def audit_lines(counts: DataFrame) -> DataFrame:
    """One audit line per count; the counts themselves are left unchanged."""
    return counts.select(
        "seller_id",
        "window_start",
        audit_line(F.col("seller_id"), F.col("count"), F.col("window_start"), F.col("window_end")).alias("line"),
    )
