"""Jobs that keep topics whole: gaps, reports of runs, totals from counts, repairs."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

import model
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from test_streaming import Topic, new_job, record

from clickwindows.operators import offset_ranges as R
from clickwindows.plans import batch as B
from clickwindows.plans import repair
from clickwindows.session import new_work_dir
from clickwindows.sources.records import read_records
from clickwindows.streaming import jobs as S


def missing_runs(times):
    """Gaps of one partition by walking its offsets: times maps offset to record time."""
    offsets = sorted(times)
    return {(a + 1, b - 1, b - a - 1, times[a], times[b]) for a, b in zip(offsets, offsets[1:]) if b > a + 1}


@pytest.mark.parametrize("size", [4, 64, 1 << 20])
def test_ranges_in_any_order_of_arrival(spark, size):
    rng = random.Random(size)
    times = {o: rng.randrange(10**6) for o in rng.sample(range(-20, 300), 200)}
    order = rng.sample(sorted(times), len(times))
    ranges, landed = spark.createDataFrame([], R.RANGES), []
    for start in range(0, 200, 70):
        batch = order[start : start + 70] + order[: start // 2] + order[start : start + 5]
        rows = spark.createDataFrame([("t", 1, o, times[o]) for o in batch], "topic string, partition int, offset bigint, record_ms bigint")
        fresh = R.outside(rows, ranges, size)
        landed += [r.offset for r in fresh.collect()]
        ranges = spark.createDataFrame(R.extended(ranges, fresh, size).collect(), R.RANGES)
    assert sorted(landed) == sorted(times)
    assert {tuple(r)[2:] for r in R.gaps(ranges).collect()} == missing_runs(times)


def test_click_topic_gaps(spark, folder, model_records):
    times = defaultdict(dict)
    for m in model_records:
        times[m["partition"]][m["offset"]] = m["record_ms"]
    expected = {(p, *gap) for p, t in times.items() for gap in missing_runs(t)}
    assert {tuple(r)[1:] for r in S.click_topic_gaps(spark, folder).collect()} == expected


def test_count_run_report(spark, folder, model_records):
    rows = Counter(r["partition"] for r in pq.read_table(f"{folder}/click_records.parquet", columns=["partition"]).to_pylist())
    bad = Counter(m["partition"] for m in model_records if m["error"])
    distinct = Counter(m["partition"] for m in model_records)
    late = Counter(r["partition"] for r in B.late_events(spark, folder).select("partition").collect())
    report = {r["partition"]: r for r in S.count_run_report(spark, folder).collect()}
    assert set(report) == set(rows)
    for p, r in report.items():
        assert (r["rows_read"], r["repeated"], r["bad"], r["late"]) == (rows[p], rows[p] - distinct[p], bad[p], late[p])
        assert r["rows_read"] == sum(r[c] for c in ("repeated", "bad", "no_seller", "late", "counted"))
    assert sum(r["counted"] for r in report.values()) == B.drop_late_counts(spark, folder).agg(F.sum("count")).first()[0]


def test_reports_and_changes_of_batches(spark):
    topic, job = Topic(spark), new_job()
    topic.deliver([record(0, 0, "A", 1000), record(0, 0, "A", 1000), record(0, 1, None, 1000), record(0, 2, "A", 1000, value=b"{")])
    job.run(spark, topic.path)
    first = job.last_batch(spark)
    topic.deliver([record(0, 0, "A", 1000), record(0, 3, "A", 2000), record(0, 4, "B", 9000), record(0, 5, "A", 3000)])
    topic.deliver([record(1, 0, "A", 1500)])
    job.run(spark, topic.path, max_files_per_trigger=1)
    columns = "rows_read", "repeated", "bad", "no_seller", "late", "counted"
    report = {(r["partition"], r["batch_id"] > first): tuple(r[c] for c in columns) for r in job.report(spark).collect()}
    assert report == {(0, False): (4, 1, 1, 1, 0, 1), (0, True): (4, 1, 0, 0, 1, 2), (1, True): (1, 0, 0, 0, 0, 1)}
    changed = lambda a, b: {(r["seller_id"], r["window_start"], r["old_count"], r["new_count"]) for r in job.changes(spark, a, b).collect()}
    assert changed(-1, first) == {("A", 0, None, 1)}
    assert changed(first, job.last_batch(spark)) == {("A", 0, 1, 3), ("B", 5000, None, 1)}


def hourly(counts):
    clicks, windows = Counter(), Counter()
    for (seller, start), n in counts.items():
        clicks[seller, start // 3_600_000 * 3_600_000] += n
        windows[seller, start // 3_600_000 * 3_600_000] += 1
    return {(*k, clicks[k], windows[k]) for k in clicks}


def test_hourly_totals_follow_the_count_topic(spark, folder):
    counts = {(r["seller_id"], r["window_start"]): r["count"] for r in B.drop_late_counts(spark, folder).collect()}
    assert {tuple(r) for r in S.live_hourly_totals(spark, folder).collect()} == hourly(counts)


def test_hourly_totals_across_restarts(spark):
    topic, job, root = Topic(spark), new_job(), new_work_dir(spark, "hourly-test")
    expected = Counter()
    for n in range(3):
        clicks = [(i, "ab@"[i % 3], 3_599_000 + 1000 * n + i) for i in range(4 * n, 4 * n + 4)]
        expected.update((s, ms // 5000 * 5000) for _, s, ms in clicks)
        topic.deliver([record(0, o, s, ms) for o, s, ms in clicks])
        job.run(spark, topic.path)
        S.start_hourly_totals(spark, job.count_topic, root).awaitTermination()
        assert {tuple(r) for r in S.hourly_totals(spark, root).collect()} == hourly(expected)
    S.add_to_hourly_totals(read_records(spark, job.count_topic), root)  # all of them once more
    assert {tuple(r) for r in S.hourly_totals(spark, root).collect()} == hourly(expected)


def test_missing_clicks_are_published_once(spark):
    schema = "click_id bigint, seller_id string, ad_id string, timestamp bigint, page_url string"
    rows = [(1, "A", "x", 5, "/"), (2, "a", "x", 5, "/"), (3, "A", "x", None, None), (4, "A", "x", None, ""), (5, None, None, None, None), (6, "A", "x", 5, "/")]
    outbox = spark.createDataFrame([*rows, rows[1]], schema)
    topic = Topic(spark)
    sent = ['{"seller_id":"A","ad_id":"x","timestamp":5,"page_url":"/"}', '{"seller_id":"A","ad_id":"x","timestamp":0}', '{"seller_id":"a","ad_id":"x","timestamp":5,"page_url":"/","more":1}']
    topic.deliver([record(0, 7 + i, "A", 1000, value=v.encode()) for i, v in enumerate(sent)])
    published = repair.republish_missing(spark, outbox, topic.path).collect()
    assert sorted(r["click_id"] for r in published) == [2, 4, 5]
    assert {r["click_id"]: json.loads(r["value"])["page_url"] for r in published} == {2: "/", 4: "", 5: None}
    added = read_records(spark, topic.path).where("offset > 9").collect()
    assert len(added) == 3 == len({(r["partition"], r["offset"]) for r in added})
    assert repair.republish_missing(spark, outbox, topic.path).count() == 0


def test_switch_to_replayed_counts(spark, folder, tmp_path):
    out = str(tmp_path / "switch")
    changes = repair.switch_to_replayed_counts(spark, folder, out).collect()
    backfill = B.click_count_backfill(spark, folder)
    wanted = {r["key"].encode(): r["value"].encode() for r in backfill.collect()}
    standing = {}
    for r in sorted(pq.read_table(f"{folder}/count_records.parquet").to_pylist(), key=lambda r: (r["offset"], r["partition"])):
        standing[r["key"]] = r["value"]
    expected = {(k, wanted.get(k), standing.get(k)) for k in {*wanted, *standing} if wanted.get(k) != standing.get(k)}
    plain = lambda v: None if v is None else bytes(v)
    assert {(bytes(r["key"]), plain(r["value"]), plain(r["old_value"])) for r in changes} == expected and len(changes) == len(expected)
    live = B.count_records(spark, folder).unionByName(read_records(spark, out))
    assert repair.count_differences(live, backfill).count() == 0
