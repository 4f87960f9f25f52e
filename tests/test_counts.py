"""Windowed counts and the lateness rule against the brute-force model."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import model
import pytest

from clickwindows.operators import lateness as L
from clickwindows.operators.decode import decode_clicks, valid_clicks
from clickwindows.operators.formatting import audit_lines, format_counts
from clickwindows.plans import batch as B
from clickwindows.schemas import RECORD

UTC = dt.timezone.utc


def _rows(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_window_counts(spark, folder, model_records):
    got = _rows(B.window_counts(spark, folder), "seller_id", "window_start", "count")
    exp = Counter({(s, w, n): 1 for (s, w), n in model.window_counts(model_records).items()})
    assert got == exp
    ends = B.window_counts(spark, folder).where("window_end != window_start + 5000").count()
    assert ends == 0


def test_drop_late_counts(spark, folder, model_records):
    got = _rows(B.drop_late_counts(spark, folder), "seller_id", "window_start", "count")
    exp = Counter({(s, w, n): 1 for (s, w), n in model.drop_late_counts(model_records).items()})
    assert got == exp


def test_grace_counts_between_bounds(spark, folder, model_records):
    got = {(r["seller_id"], r["window_start"]): r["count"] for r in B.grace_window_counts(spark, folder).collect()}
    exp = model.drop_late_counts(model_records, grace=10_000)
    assert got == dict(exp)
    strict, plain = model.drop_late_counts(model_records), model.window_counts(model_records)
    assert all(strict.get(k, 0) <= n <= plain[k] for k, n in got.items())


def test_late_events_and_law(spark, folder, model_records):
    marked = model.lateness(model_records)
    exp = {(r["partition"], r["offset"]): r["stream_time"] - r["record_ms"] for r in marked if r["late"]}
    got = {(r["partition"], r["offset"]): r["lateness_ms"] for r in B.late_events(spark, folder).collect()}
    assert got == exp
    assert all(v > 0 for v in got.values())


def test_lateness_summary(spark, folder, model_records):
    marked = model.lateness(model_records)
    exp = {}
    by_p = defaultdict(list)
    for r in marked:
        by_p[r["partition"]].append(r)
    for p, rows in by_p.items():
        rows.sort(key=lambda r: r["offset"])
        prev, ooo = None, 0
        for r in rows:
            if prev is not None and r["record_ms"] < prev and not r["late"]:
                ooo += 1
            prev = r["stream_time"]
        late = [r["stream_time"] - r["record_ms"] for r in rows if r["late"]]
        exp[p] = (len(rows), ooo, len(late), max(late, default=0))
    got = {
        r["partition"]: (r["candidates"], r["out_of_order"], r["late"], r["max_lateness_ms"])
        for r in B.lateness_summary(spark, folder).collect()
    }
    assert got == exp


def test_open_windows(spark, folder, model_records):
    marked = model.lateness(model_records)
    final = defaultdict(int)
    for r in marked:
        final[r["partition"]] = max(final.get(r["partition"], r["record_ms"]), r["record_ms"])
    exp = Counter(
        (r["partition"], r["seller_id"], r["window_start"])
        for r in marked
        if not r["late"] and r["window_start"] + 5000 > final[r["partition"]]
    )
    got = {(r["partition"], r["seller_id"], r["window_start"]): r["count"] for r in B.open_windows(spark, folder).collect()}
    assert got == dict(exp)


def test_count_changelog(spark, folder, model_records):
    accepted = [r for r in model.lateness(model_records) if not r["late"]]
    accepted.sort(key=lambda r: (r["record_ms"], r["partition"], r["offset"]))
    running = Counter()
    exp = {}
    for r in accepted:
        running[(r["seller_id"], r["window_start"])] += 1
        exp[(r["partition"], r["offset"])] = running[(r["seller_id"], r["window_start"])]
    got = {(r["partition"], r["offset"]): r["count"] for r in B.count_changelog(spark, folder).collect()}
    assert got == exp


def test_format_and_audit(spark, folder, model_records):
    got = {r["key"]: r["value"] for r in B.format_counts_job(spark, folder).collect()}
    exp = model.window_counts(model_records)
    assert len(got) == len(exp)
    for (s, w), n in exp.items():
        assert json.loads(got[f"{s}@{w}"]) == json.loads(model.count_value(s, n, w))
    lines = B.click_count_audit_log(spark, folder)
    assert lines.count() == B.drop_late_counts(spark, folder).count()


def test_documented_output(spark):
    t0 = 1732639275000
    clicks = [("SellerA", t0 + i * 200) for i in range(5)] + [("SellerB", t0 + 1000 + i * 300) for i in range(3)]
    rows = [
        (b"x", json.dumps({"seller_id": s, "ad_id": "ad-1", "timestamp": 1, "page_url": "/p"}).encode(), "t", 0, i,
         dt.datetime.fromtimestamp(ms / 1000, UTC))
        for i, (s, ms) in enumerate(clicks)
    ]
    df = spark.createDataFrame(rows, RECORD)
    counts = L.windowed_counts(L.counted(L.mark_late(valid_clicks(decode_clicks(df)))))
    out = {r["key"]: r["value"] for r in format_counts(counts).collect()}
    assert out == {
        "SellerA@1732639275000": '{"seller_id":"SellerA","count":5,"window_start":1732639275000,"window_end":1732639280000}',
        "SellerB@1732639275000": '{"seller_id":"SellerB","count":3,"window_start":1732639275000,"window_end":1732639280000}',
    }
    lines = {r["line"] for r in audit_lines(counts).collect()}
    assert "[AGGREGATION] Seller: SellerA | Count: 5 | Window: 2024-11-26T16:41:15Z to 2024-11-26T16:41:20Z" in lines


def test_audit_fraction_and_empty_seller(spark):
    df = spark.createDataFrame([("", 2, 1500, 6500)], "seller_id string, count bigint, window_start bigint, window_end bigint")
    line = audit_lines(df).collect()[0]["line"]
    assert line == "[AGGREGATION] Seller:  | Count: 2 | Window: 1970-01-01T00:00:01.500Z to 1970-01-01T00:00:06.500Z"
    assert format_counts(df).collect()[0]["key"] == "@1500"


# One partition, lateness by the no-grace rule (record times in ms).
LATENESS_CASE = [(0, "A", 1000), (1, "A", 4999), (2, "A", 5000), (3, "A", 2000), (4, "A", 3000),
                 (5, "A", 4000), (6, "A", 4001), (7, "B", 6000)]


def lateness_records(spark, rows, partition=0):
    return spark.createDataFrame(
        [
            (s.encode(), json.dumps({"seller_id": s}).encode(), "click-events", partition, off,
             dt.datetime.fromtimestamp(ms / 1000, UTC))
            for off, s, ms in rows
        ],
        RECORD,
    )


def test_no_grace_rule_small_case(spark):
    decoded = decode_clicks(lateness_records(spark, LATENESS_CASE))
    marked = L.mark_late(decoded)
    counts = {(r["seller_id"], r["window_start"]): r["count"] for r in L.windowed_counts(L.counted(marked)).collect()}
    assert counts == {("A", 0): 2, ("A", 5000): 1, ("B", 5000): 1}
    open_rows = L.open_window_counts(marked, L.final_stream_times(decoded)).collect()
    assert {(r["seller_id"], r["window_start"]) for r in open_rows} == {("A", 5000), ("B", 5000)}


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 20])
def test_stream_time_blocks(spark, block):
    rows = [(i, "A", ms) for i, ms in enumerate([5, 3, 9, 1, 12, 7, 7, 20, 2, 15])]
    df = valid_clicks(decode_clicks(lateness_records(spark, rows)))
    got = [r["stream_time"] for r in L.with_stream_time(df, block_size=block).orderBy("offset").collect()]
    assert got == [5, 5, 9, 9, 12, 12, 12, 20, 20, 20]


def test_initial_stream_time_and_copies(spark):
    rows = [(10, "A", 100), (11, "A", 50), (11, "A", 50), (12, "A", 70)]
    df = valid_clicks(decode_clicks(lateness_records(spark, rows)))
    initial = spark.createDataFrame([("click-events", 0, 80)], "topic string, partition int, stream_time bigint")
    got = [(r["offset"], r["stream_time"]) for r in L.with_stream_time(df, initial=initial).orderBy("offset").collect()]
    assert got == [(10, 100), (11, 100), (12, 100)]
