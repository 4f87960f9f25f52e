"""Kept count tables: updates touch only their hours, lookups read only what they ask for."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F
from clickwindows.plans import batch as B
from clickwindows.session import new_work_dir
from clickwindows.sources import kept

HOUR = kept.HOUR_MS


def records(spark, rows):
    """Count records made up for the test: (seller, window_start, count or None, offset)."""
    value = lambda s, w, n: None if n is None else f'{{"seller_id":"{s}","count":{n},"window_start":{w},"window_end":{w + 5000}}}'
    data = [(f"{s}@{w}".encode(), v.encode() if (v := value(s, w, n)) else None, "seller-window-counts", 0, at) for s, w, n, at in rows]
    table = spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset long")
    return table.withColumns({"timestamp": F.timestamp_millis(F.lit(0)), "timestamp_type": F.lit(0)})


def files(path):
    root = Path(path.removeprefix("file:"))
    return {str(f.relative_to(root)): f.stat().st_mtime_ns for f in root.glob("hour=*/*.parquet")}


def test_lookup_reads_kept_counts(spark, folder, capsys):
    path = new_work_dir(spark, "lookup-test")
    counts = B.keep_window_counts(spark, folder, path)
    rows = counts.collect()
    assert len(rows) == B.drop_late_counts(spark, folder).count()
    seller = max(r["seller_id"] for r in rows)
    own = sorted(r["window_start"] for r in rows if r["seller_id"] == seller)
    start, end = own[0], own[-1] + 1
    found = B.seller_window_lookup(spark, folder, seller, start, end, kept=path)
    assert sorted(map(tuple, found.collect())) == sorted(
        (r["window_start"], r["window_end"], r["count"]) for r in rows if r["seller_id"] == seller
    )
    assert B.seller_window_lookup(spark, folder, seller, start, start, kept=path).count() == 0
    found.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(seller_id," in plan and "PartitionFilters: [isnotnull(hour" in plan and "json" not in plan.lower()
