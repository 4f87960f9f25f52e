"""Count topic jobs against a brute-force reading of the count records,
and the offset jobs against their reference SQL."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import model
import pyarrow.parquet as pq
import pytest
from clickwindows.plans import batch as B
from clickwindows.plans.sql import names, reference_sql


def count_records(folder):
    rows = pq.read_table(f"{folder}/count_records.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    out = []
    for r in seen.values():
        dec = None
        if r["value"] is not None:
            obj = model.parse_first_object(r["value"])
            if obj is not None:
                d = dict(obj)
                s = d.get("seller_id")
                nums = [d.get(f) for f in ("count", "window_start", "window_end")]
                if isinstance(s, str) and all(isinstance(n, model._Num) and n.integral for n in nums):
                    ints = [int(n.text) for n in nums]
                    if all(model.LONG_MIN <= i <= model.LONG_MAX for i in ints):
                        dec = (s, *ints)
        out.append(dict(r, key=r["key"].decode("utf-8", errors="replace"), decoded=dec))
    return out


def standing(recs):
    last = {}
    for r in recs:
        k = r["key"]
        if k not in last or (r["offset"], r["partition"]) > (last[k]["offset"], last[k]["partition"]):
            last[k] = r
    return last


def test_materialize_and_rollup(spark, folder):
    recs = count_records(folder)
    exp = {
        k: (*r["decoded"], r["partition"], r["offset"])
        for k, r in standing(recs).items()
        if r["value"] is not None and r["decoded"] is not None
    }
    got = {
        r["key"]: (r["seller_id"], r["count"], r["window_start"], r["window_end"], r["partition"], r["offset"])
        for r in B.materialize_count_table(spark, folder).collect()
    }
    assert got == exp
    hours = defaultdict(lambda: [0, 0])
    for s, c, ws, _, _, _ in exp.values():
        h = hours[(s, ws // 3_600_000 * 3_600_000)]
        h[0] += c
        h[1] += 1
    got_h = {(r["seller_id"], r["hour_start"]): [r["clicks"], r["windows"]] for r in B.rollup_published_counts(spark, folder).collect()}
    assert got_h == dict(hours)


def test_compaction_is_idempotent(spark, folder):
    recs = count_records(folder)
    exp = {k: r["offset"] for k, r in standing(recs).items() if r["value"] is not None}
    out = B.count_topic_compaction(spark, folder)
    got = {r["key"]: r["offset"] for r in out.collect()}
    assert got == exp


def test_regressions_and_stats(spark, folder):
    recs = count_records(folder)
    by_key = defaultdict(list)
    for r in recs:
        by_key[r["key"]].append(r)
    exp_reg, exp_stats = {}, {}
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r["offset"], r["partition"]))
        prev = None
        for r in rs:
            if r["decoded"] is None:
                continue
            c = r["decoded"][1]
            if prev is not None and c < prev:
                exp_reg[(r["partition"], r["offset"])] = (k, prev, c)
            prev = c
        counts = [r["decoded"][1] for r in rs if r["decoded"] is not None]
        exp_stats[k] = (
            sum(r["value"] is not None for r in rs), len(set(counts)), max(counts, default=None),
            rs[0]["offset"], rs[-1]["offset"], rs[-1]["value"] is None,
        )
    got_reg = {(r["partition"], r["offset"]): (r["key"], r["previous_count"], r["count"]) for r in B.count_regressions(spark, folder).collect()}
    assert got_reg == exp_reg
    got_stats = {
        r["key"]: (r["updates"], r["distinct_counts"], r["max_count"], r["first_offset"], r["last_offset"], r["deleted"])
        for r in B.changelog_update_stats(spark, folder).collect()
    }
    assert got_stats == exp_stats


def test_validation(spark, folder):
    exp = {}
    for r in count_records(folder):
        d = r["decoded"]
        if r["value"] is None:
            issue = "tombstone"
        elif d is None:
            issue = "bad_json"
        elif r["key"] != f"{d[0]}@{d[2]}":
            issue = "key_mismatch"
        elif d[2] % 5000 or d[3] != d[2] + 5000:
            issue = "bad_window"
        elif d[1] < 1:
            issue = "bad_count"
        else:
            continue
        exp[(r["partition"], r["offset"])] = issue
    got = {(r["partition"], r["offset"]): r["issue"] for r in B.validate_count_records(spark, folder).collect()}
    assert got == exp


def test_reconcile(spark, folder, model_records):
    computed = model.drop_late_counts(model_records)
    recs = count_records(folder)
    published = {}
    for r in standing(recs).values():
        if r["value"] is not None and r["decoded"] is not None:
            published[(r["decoded"][0], r["decoded"][2])] = r["decoded"][1]
    keys = set(computed) | set(published)
    exp = {k: (computed.get(k), published.get(k)) for k in keys if computed.get(k) != published.get(k)}
    got = {(r["seller_id"], r["window_start"]): (r["computed"], r["published"]) for r in B.reconcile_published_counts(spark, folder).collect()}
    assert got == exp


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and hasattr(v, "timestamp"):
        return model.epoch_ms(v)
    return v


JOBS = {
    "latest_committed_offsets": B.latest_committed_offsets,
    "offset_resets": B.offset_resets,
    "offsets_for_time": B.offsets_for_time,
    "consumer_lag": B.consumer_lag,
    "resume_from_committed_offsets": B.resume_from_committed_offsets,
    "outbox_validation": B.outbox_validation,
    "read_click_records": B.read_click_records,
    "count_topic_compaction": B.count_topic_compaction,
}


@pytest.mark.parametrize("name", names())
def test_against_reference_sql(spark, folder, name):
    con = duckdb.connect()
    for t in ("click_records", "count_records", "committed_offsets", "ad_clicks"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    res = con.execute(reference_sql(name))
    cols = [d[0] for d in res.description]
    exp = Counter(tuple(_norm(v) for v in row) for row in res.fetchall())
    df = JOBS[name](spark, folder).select(*cols)
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    assert got == exp


def test_count_topic_lag(spark, folder):
    recs = count_records(folder)
    updates = Counter(r["key"] for r in recs if r["value"] is not None)
    exp = {
        k: (model.epoch_ms(r["timestamp"]) - r["decoded"][3], updates[k])
        for k, r in standing(recs).items()
        if r["value"] is not None and r["decoded"] is not None
    }
    got = {r["key"]: (r["delay_ms"], r["updates"]) for r in B.count_topic_lag(spark, folder).collect()}
    assert got == exp


def test_refresh_reports_the_changed_rows(spark, folder):
    recs = count_records(folder)
    cut = {}
    for r in recs:
        if r["timestamp"].timestamp() * 1000 >= B.REPLAY_FROM_MS:
            cut[r["partition"]] = min(r["offset"], cut.get(r["partition"], r["offset"]))
    early = [r for r in recs if r["offset"] < cut.get(r["partition"], float("inf"))]
    table = lambda rows: {k: r["decoded"] for k, r in standing(rows).items() if r["value"] is not None and r["decoded"]}
    old, new = table(early), table(recs)
    exp = {
        k: ("insert" if k not in old else "delete" if k not in new else "update", old.get(k, (0, None))[1], new.get(k, (0, None))[1])
        for k in old.keys() | new.keys()
        if old.get(k) != new.get(k)
    }
    got = B.refresh_count_table(spark, folder).collect()
    assert {r["key"]: (r["change"], r["old_count"], r["new_count"]) for r in got} == exp
    assert len(got) == len(exp)


def test_current_seller_counts(spark, folder):
    rows = [(k, *r["decoded"]) for k, r in standing(count_records(folder)).items() if r["value"] is not None and r["decoded"]]
    newest = defaultdict(lambda: model.LONG_MIN)
    for _, seller, _, start, _ in rows:
        newest[seller] = max(newest[seller], start)
    got = sorted(tuple(r) for r in B.current_seller_counts(spark, folder).collect())
    assert got == sorted(r for r in rows if r[3] == newest[r[1]])
