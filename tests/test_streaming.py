"""Streaming jobs over small made-up topics written as files, one folder per
delivery, so that each run of a stream sees the topic grow."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile
from collections import Counter
from dataclasses import replace

import model
import pytest
from pyspark.sql import functions as F
from clickwindows.operators import lateness as L
from clickwindows.operators.decode import decode_clicks, valid_clicks
from clickwindows.schemas import RECORD
from clickwindows.sources.records import read_records
from clickwindows.streaming import jobs as S
from clickwindows.streaming.count_job import CountJob

UTC = dt.timezone.utc


def record(partition, offset, seller, ms, key=None, value=None):
    v = value if value is not None else json.dumps({"seller_id": seller, "ad_id": "ad-1", "timestamp": ms}).encode()
    k = (key if key is not None else seller).encode() if seller is not None else None
    return (k, v, "click-events", partition, offset, dt.datetime.fromtimestamp(ms / 1000, UTC))


class Topic:
    """A folder topic that grows by one segment per delivery."""

    def __init__(self, spark):
        self.spark = spark
        self.path = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
        self.n = 0

    def deliver(self, rows):
        self.spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(f"{self.path}/segment={self.n}")
        self.n += 1


def new_job():
    root = tempfile.mkdtemp(prefix="job-", dir="/tmp")
    return CountJob(checkpoint=f"{root}/checkpoint", sink=f"{root}/sink")


def counts(job, spark):
    return {(r["seller_id"], r["window_start"]): r["count"] for r in job.published(spark).collect()}


# One partition, three deliveries; record times in ms.
BATCHES = [
    [(0, "A", 1000), (1, "A", 4999), (2, "A", 5000), (3, "A", 2000)],
    [(4, "A", 3000)],
    [(5, "A", 4000), (6, "A", 4001), (7, "B", 6000)],
]


def test_exact_rule_across_batches_and_resume(spark):
    topic, job = Topic(spark), new_job()
    for b in BATCHES:
        topic.deliver([record(0, o, s, ms) for o, s, ms in b])
        job.run(spark, topic.path)
    assert counts(job, spark) == {("A", 0): 2, ("A", 5000): 1, ("B", 5000): 1}
    assert {(r["seller_id"], r["window_start"]) for r in job.open_state(spark).collect()} == {("A", 5000), ("B", 5000)}
    before = job.changelog(spark).count()
    topic.deliver([record(0, 8, "A", 7000)])
    job.run(spark, topic.path)
    log = job.changelog(spark)
    new = log.orderBy(F.desc("batch_id")).limit(log.count() - before).collect()
    assert [(r["key"], r["count"]) for r in new] == [("A@5000", 2)]
    job.close(spark)
    final = {(r["seller_id"], r["window_start"]): r["count"] for r in job.final_counts(spark).collect()}
    assert final == {("A", 0): 2}


def test_retried_batch_writes_nothing_twice(spark):
    topic, job = Topic(spark), new_job()
    topic.deliver([record(0, i, "A", 1000 + i) for i in range(3)])
    job.run(spark, topic.path)
    seg = f"{topic.path}/segment=0"
    job.process_batch(read_records(spark, seg), 0)
    job.process_batch(read_records(spark, seg), 0)
    topic.deliver([record(0, 3 + i, "A", 2000 + i) for i in range(2)])
    job.run(spark, topic.path)
    log = [(r["key"], r["count"]) for r in job.changelog(spark).collect()]
    assert len(log) == len(set(log))
    assert sorted(log) == [("A@0", 3), ("A@0", 5)]


def test_redelivered_records_count_once(spark):
    topic, job = Topic(spark), new_job()
    first = [record(0, i, "A", 1000 + i) for i in range(3)]
    topic.deliver(first + [first[1]])
    topic.deliver([first[2], record(0, 3, "A", 1003)])
    job.run(spark, topic.path)
    assert counts(job, spark) == {("A", 0): 4}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_any_batching_gives_the_batch_counts(spark, seed):
    rng = random.Random(seed)
    rows = []
    for p in range(3):
        t = 10_000
        for o in range(60):
            t += rng.choice([0, 300, 800, 1500, -2000, -6000, 9000])
            seller = rng.choice(["A", "B", "C", "", "a b"])
            rows.append(record(p, 100 + o, seller, max(t, 0)))
    topic, job = Topic(spark), new_job()
    cuts = sorted(rng.sample(range(1, 60), 3))
    for lo, hi in zip([0, *cuts], [*cuts, 60]):
        topic.deliver([r for r in rows if lo <= r[4] - 100 < hi])
        job.run(spark, topic.path)
    df = spark.createDataFrame(rows, RECORD)
    exp = {
        (r["seller_id"], r["window_start"]): r["count"]
        for r in L.windowed_counts(L.counted(L.mark_late(valid_clicks(decode_clicks(df))))).collect()
    }
    got = counts(job, spark)
    assert got == exp
    log = job.changelog(spark).collect()
    by_key = {}
    for r in sorted(log, key=lambda r: r["batch_id"]):
        assert r["count"] > by_key.get(r["key"], 0)
        by_key[r["key"]] = r["count"]


@pytest.mark.parametrize(("files", "recent_ms"), [(1, 0), (None, 600_000)])
def test_partitions_that_arrive_one_after_another(spark, files, recent_ms):
    rng = random.Random(7)
    rows = [record(p, o, rng.choice("AB"), o * 900 + rng.choice([0, 50, 400])) for p in range(2) for o in range(40)]
    topic, job = Topic(spark), replace(new_job(), recent_ms=recent_ms)
    for p in (1, 0):
        for part in range(2):  # a partition that is behind takes several batches
            topic.deliver([r for r in rows if r[3] == p and r[4] // 20 == part])
        job.run(spark, topic.path, max_files_per_trigger=files)
    marked = L.mark_late(valid_clicks(decode_clicks(spark.createDataFrame(rows, RECORD))))
    exp = {(r["seller_id"], r["window_start"]): r["count"] for r in L.windowed_counts(L.counted(marked)).collect()}
    assert counts(job, spark) == exp
    log, seen = job.changelog(spark).collect(), {}
    for r in sorted(log, key=lambda r: r["offset"]):
        assert r["count"] > seen.get(r["key"], 0)
        seen[r["key"]] = r["count"]
    # The stops in between wrote no final counts.
    job.close(spark)
    job.close(spark)
    final = job.final_counts(spark).collect()
    ends = [max(r[5] for r in rows if r[3] == p).timestamp() * 1000 for p in range(2)]
    assert len(final) == len({(r["seller_id"], r["window_start"]) for r in final}) > 0
    assert all(exp[r["seller_id"], r["window_start"]] == r["count"] and r["window_end"] <= max(ends) for r in final)
    assert {k for k in exp if k[1] + 5000 <= min(ends)} <= {(r["seller_id"], r["window_start"]) for r in final}


def test_a_silent_partition_does_not_hold_the_state(spark):
    topic, job = Topic(spark), replace(new_job(), recent_ms=20_000)
    topic.deliver([record(1, 0, "A", 1000)])
    for i in range(3):
        topic.deliver([record(0, o, "A", 5000 * o) for o in range(20 * i, 20 * i + 20)])
    job.run(spark, topic.path, max_files_per_trigger=1)
    state = spark.read.parquet(f"{job.state}/counts/batch_id=3").where("kept").collect()
    assert len(state) <= 6 and ("A", 0) in {(r["seller_id"], r["window_start"]) for r in state}
    topic.deliver([record(1, 1, "A", 1500), record(1, 2, "A", 52_000)])
    job.run(spark, topic.path)
    assert counts(job, spark) == {("A", 5000 * o): 1 + (o in (0, 10)) + (o == 0) for o in range(60)}


def test_landing_takes_records_in_any_order(spark):
    topic = Topic(spark)
    for offsets in ([5, 9], [1, 5, 7], [0, 9]):
        topic.deliver([record(0, o, "A", 1000) for o in offsets])
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    S.start_landing(spark, topic.path, root, max_files_per_trigger=1).awaitTermination()
    assert sorted(r["offset"] for r in S.landed_records(spark, root).collect()) == [0, 1, 5, 7, 9]


def test_bad_records_quarantined_not_counted(spark):
    topic, job = Topic(spark), new_job()
    topic.deliver([
        record(0, 0, "A", 1000),
        record(0, 1, "A", 1001, value=b"{bad"),
        record(0, 2, "A", 1002, value=b'{"seller_id":"A","x":1}'),
        (None, None, "click-events", 0, 3, dt.datetime.fromtimestamp(1, UTC)),
    ])
    job.run(spark, topic.path)
    assert counts(job, spark) == {("A", 0): 1}
    errors = sorted(r["error"] for r in job.quarantine(spark).collect())
    assert errors == ["bad_json", "null_value", "unknown_field"]
    lines = [r["line"] for r in job.audit(spark).collect()]
    assert lines == ["[AGGREGATION] Seller: A | Count: 1 | Window: 1970-01-01T00:00:00Z to 1970-01-01T00:00:05Z"]


def test_empty_topic_gives_no_rows(spark):
    topic, job = Topic(spark), new_job()
    topic.deliver([])
    job.run(spark, topic.path)
    assert job.published(spark).count() == 0


def test_replay_supersedes(spark):
    topic, job = Topic(spark), new_job()
    topic.deliver([record(0, i, "A", 1000 + i) for i in range(2)])
    job.run(spark, topic.path)
    topic.deliver([record(0, 2, "A", 1500)])
    again = S.replay(spark, job, topic.path)
    assert counts(again, spark) == {("A", 0): 3}


def test_landing_stream_lands_each_record_once(spark):
    import os

    topic = Topic(spark)
    rows = [record(0, i, "A", 1000 + i) for i in range(3)]
    topic.deliver(rows + [rows[0]])
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    S.start_landing(spark, topic.path, root).awaitTermination()
    topic.deliver([rows[2], record(0, 3, "A", 1003), record(1, 3, "B", 1003)])
    S.start_landing(spark, topic.path, root).awaitTermination()
    got = Counter((r["partition"], r["offset"]) for r in S.landed_records(spark, root).collect())
    assert got == Counter({(0, 0): 1, (0, 1): 1, (0, 2): 1, (0, 3): 1, (1, 3): 1})
    assert os.path.isdir(f"{root}/checkpoint")


def test_outbox_relay_restart_publishes_nothing_twice(spark):
    outbox = tempfile.mkdtemp(prefix="outbox-", dir="/tmp")
    schema = "click_id bigint, seller_id string, ad_id string, timestamp bigint, page_url string"
    spark.createDataFrame([(1, "A", "ad-1", 5, "/p"), (1, "A", "ad-1", 5, "/p"), (2, None, None, None, None)], schema) \
        .coalesce(1).write.parquet(f"{outbox}/part=0")
    root = tempfile.mkdtemp(prefix="relay-", dir="/tmp")
    S.start_outbox_relay(spark, outbox, f"{root}/topic", f"{root}/ckpt").awaitTermination()
    spark.createDataFrame([(3, "B", "ad-2", 6, "/q")], schema).coalesce(1).write.parquet(f"{outbox}/part=1")
    S.start_outbox_relay(spark, outbox, f"{root}/topic", f"{root}/ckpt").awaitTermination()
    got = {r["click_id"]: (r["key"], r["value"]) for r in spark.read.parquet(f"{root}/topic")
           .selectExpr("click_id", "cast(key as string) key", "cast(value as string) value").collect()}
    assert spark.read.parquet(f"{root}/topic").count() == 3
    assert got[1] == ("A", '{"seller_id":"A","ad_id":"ad-1","timestamp":5,"page_url":"/p"}')
    assert got[2] == (None, '{"seller_id":null,"ad_id":null,"timestamp":0,"page_url":null}')
    back, err = model.decode(got[3][1].encode(), 0)
    assert err is None and back == {"seller_id": "B", "ad_id": "ad-2", "timestamp": 6, "page_url": "/q"}


def test_watermark_drops_by_query_clock(spark):
    topic = Topic(spark)
    # The watermark reaches a batch from the batches two before it.
    topic.deliver([record(0, 0, "A", 1000), record(0, 1, "A", 12000)])
    topic.deliver([record(0, 2, "A", 13000)])
    topic.deliver([record(1, 0, "A", 2000)])
    root = tempfile.mkdtemp(prefix="wm-", dir="/tmp")
    S.start_watermark_counts(spark, topic.path, root, max_files_per_trigger=1).awaitTermination()
    got = {(r["seller_id"], r["window_start"]): r["count"] for r in S.latest_per_window(root, spark).collect()}
    assert got == {("A", 0): 1, ("A", 10000): 2}


def test_watermark_state_holds_open_windows(spark):
    topic = Topic(spark)
    topic.deliver([record(0, 0, "A", 1000), record(0, 1, "B", 7000)])
    topic.deliver([record(0, 2, "A", 12000)])
    topic.deliver([record(0, 3, "C", 13000)])
    root = tempfile.mkdtemp(prefix="wm-state-", dir="/tmp")
    S.start_watermark_counts(spark, topic.path, root, max_files_per_trigger=1).awaitTermination()
    state = {(r["seller_id"], r["window_start"]): r["count"] for r in S.watermark_state(spark, f"{root}/checkpoint").collect()}
    latest = {(r["seller_id"], r["window_start"]): r["count"] for r in S.latest_per_window(root, spark).collect()}
    assert state and all(latest[k] == v for k, v in state.items())
    assert ("A", 0) not in state
    assert ("C", 10000) in state


def test_old_state_snapshots_are_retired(spark):
    import os

    topic = Topic(spark)
    root = tempfile.mkdtemp(prefix="job-", dir="/tmp")
    job = CountJob(checkpoint=f"{root}/checkpoint", sink=f"{root}/sink", retain_batches=2)
    for i in range(5):
        topic.deliver([record(0, i, "A", 1000 * i)])
    job.run(spark, topic.path, max_files_per_trigger=1)
    assert counts(job, spark) == {("A", 0): 5}
    kept = sorted(os.listdir(f"{root}/checkpoint/state/counts"))
    assert kept == ["batch_id=3", "batch_id=4"]
