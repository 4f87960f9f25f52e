"""Reports over clicks against brute-force versions built from the model."""

from __future__ import annotations

from collections import Counter, defaultdict

import model
import pytest

from clickwindows.plans import batch as B


def valid(records):
    return [r for r in records if r["error"] is None and r["seller_id"] is not None]


def as_dict(df, key, val):
    return {tuple(r[k] for k in key): tuple(r[v] for v in val) for r in df.collect()}


def test_seller_totals_and_share(spark, folder, model_records):
    clicks = valid(model_records)
    by = defaultdict(list)
    for r in clicks:
        by[r["seller_id"]].append(r)
    exp = {
        (s,): (len(rs), min(r["record_ms"] for r in rs), max(r["record_ms"] for r in rs),
               len({r["ad_id"] for r in rs if r["ad_id"] is not None}))
        for s, rs in by.items()
    }
    assert as_dict(B.seller_totals(spark, folder), ["seller_id"], ["clicks", "first_ms", "last_ms", "distinct_ads"]) == exp
    share = as_dict(B.seller_click_share(spark, folder), ["seller_id"], ["clicks", "share", "hot"])
    n = len(clicks)
    assert abs(sum(v[1] for v in share.values()) - 1) < 1e-9
    assert all(v[2] == (v[0] / n >= 0.05) for v in share.values())
    heavy = as_dict(B.approx_heavy_sellers(spark, folder), ["seller_id"], ["est_clicks"])
    assert {k for k, v in share.items() if v[0] >= 0.01 * n} == set(heavy)


def test_minute_and_hour_counts(spark, folder, model_records):
    clicks = valid(model_records)
    exp = Counter((r["seller_id"], r["ad_id"], r["record_ms"] // 60000 * 60000) for r in clicks)
    got = as_dict(B.seller_ad_minute_counts(spark, folder), ["seller_id", "ad_id", "minute_start"], ["count"])
    assert got == {k: (v,) for k, v in exp.items()}
    hours = defaultdict(list)
    for r in clicks:
        hours[(r["seller_id"], r["record_ms"] // 3_600_000 * 3_600_000)].append(r)
    exp_h = {
        k: (len(v), len({r["ad_id"] for r in v} - {None}), len({r["page_url"] for r in v} - {None}))
        for k, v in hours.items()
    }
    got_h = as_dict(B.seller_hourly_counts(spark, folder), ["seller_id", "hour_start"], ["clicks", "distinct_ads", "distinct_pages"])
    assert got_h == exp_h


def test_distinct_ads_exact_and_approx(spark, folder, model_records):
    ads = defaultdict(set)
    for r in valid(model_records):
        if r["ad_id"] is not None:
            ads[(r["seller_id"], r["record_ms"] // 60000 * 60000)].add(r["ad_id"])
    exact = as_dict(B.distinct_ads_per_window(spark, folder), ["seller_id", "minute_start"], ["distinct_ads"])
    assert exact == {k: (len(v),) for k, v in ads.items()}
    approx = as_dict(B.approx_distinct_ads_per_window(spark, folder), ["seller_id", "minute_start"], ["distinct_ads"])
    assert set(approx) == set(exact)
    close = 0
    for k, (e,) in exact.items():
        a = approx[k][0]
        assert a >= 1 and abs(a - e) <= max(1, 0.1 * e)
        close += abs(a - e) <= 0.04 * e
    assert close >= 0.95 * len(exact)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_approximate_ads_keep_no_register_table_for_each_minute(spark, folder):
    plan = plan_of(B.approx_distinct_ads_per_window(spark, folder))
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_hopping_windows_are_not_grouped_once_they_are_made(spark, folder):
    plan = plan_of(B.hopping_window_counts(spark, folder))
    assert "Aggregate" not in plan[: plan.index("Generate")]


def test_hopping_sliding_sessions(spark, folder, model_records):
    clicks = valid(model_records)
    hop = Counter()
    for r in clicks:
        last = r["record_ms"] // 10000 * 10000
        for k in range(6):
            hop[(r["seller_id"], last - k * 10000)] += 1
    got = as_dict(B.hopping_window_counts(spark, folder), ["seller_id", "window_start"], ["count"])
    assert got == {k: (v,) for k, v in hop.items()}

    by = defaultdict(list)
    for r in clicks:
        by[r["seller_id"]].append(r["record_ms"])
    slide = {}
    for r in clicks:
        ts = by[r["seller_id"]]
        slide[(r["partition"], r["offset"])] = (sum(1 for t in ts if r["record_ms"] - 5000 <= t <= r["record_ms"]),)
    assert as_dict(B.sliding_window_counts(spark, folder), ["partition", "offset"], ["count"]) == slide

    sessions = {}
    for s, ts in by.items():
        ts = sorted(ts)
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > 30000:
                sessions[(s, start)] = (prev, n)
                start, n = t, 0
            n += 1
            prev = t
        sessions[(s, start)] = (prev, n)
    got = as_dict(B.session_window_counts(spark, folder), ["seller_id", "session_start"], ["session_end", "count"])
    assert got == sessions


def test_minute_series_is_gap_free(spark, folder, model_records):
    per = Counter((r["seller_id"], r["record_ms"] // 60000 * 60000) for r in valid(model_records))
    got = as_dict(B.seller_minute_series(spark, folder), ["seller_id", "minute_start"], ["clicks"])
    spans = defaultdict(list)
    for (s, m) in per:
        spans[s].append(m)
    exp = {}
    for s, ms in spans.items():
        for m in range(min(ms), max(ms) + 1, 60000):
            exp[(s, m)] = (per.get((s, m), 0),)
    assert got == exp


def test_top_k_with_ties(spark, folder, model_records):
    counts = model.drop_late_counts(model_records)
    by_w = defaultdict(list)
    for (s, w), n in counts.items():
        by_w[w].append((s, n))
    exp = {}
    for w, rows in by_w.items():
        for s, n in rows:
            rank = 1 + sum(1 for _, m in rows if m > n)
            if rank <= 3:
                exp[(w, s)] = (n, rank)
    assert as_dict(B.top_sellers_per_window(spark, folder), ["window_start", "seller_id"], ["count", "rank"]) == exp

    per_ad = Counter((r["seller_id"], r["ad_id"]) for r in valid(model_records) if r["ad_id"] is not None)
    by_s = defaultdict(list)
    for (s, a), n in per_ad.items():
        by_s[s].append((a, n))
    exp_a = {}
    for s, rows in by_s.items():
        for a, n in rows:
            rank = 1 + sum(1 for _, m in rows if m > n)
            if rank <= 5:
                exp_a[(s, a)] = (n, rank)
    assert as_dict(B.top_ads_per_seller(spark, folder), ["seller_id", "ad_id"], ["clicks", "rank"]) == exp_a


def test_spike_alerts(spark, folder, model_records):
    counts = model.drop_late_counts(model_records)
    by_s = defaultdict(list)
    for (s, w), n in counts.items():
        by_s[s].append(n)
    exp = {
        (s, w): n
        for (s, w), n in counts.items()
        if n >= 10 and n >= 4 * (sum(by_s[s]) / len(by_s[s]))
    }
    got = {(r["seller_id"], r["window_start"]): r["count"] for r in B.click_spike_alerts(spark, folder).collect()}
    assert got == exp


def test_payload_skew_and_key_mismatch(spark, folder, model_records):
    by = defaultdict(list)
    for r in valid(model_records):
        by[r["seller_id"]].append(r)
    exp_k = {
        (s,): (sum(r["key"] is None for r in rs), sum(r["key"] is not None and r["key"] != s for r in rs))
        for s, rs in by.items()
    }
    assert as_dict(B.key_mismatch_report(spark, folder), ["seller_id"], ["null_key", "other_key"]) == exp_k
    got = as_dict(B.payload_time_skew(spark, folder), ["seller_id"], ["clicks", "zero_ts", "min_skew", "max_skew", "far"])
    for s, rs in by.items():
        skews = [r["record_ms"] - r["timestamp"] for r in rs if r["timestamp"] != 0]
        assert got[(s,)] == (
            len(rs), sum(r["timestamp"] == 0 for r in rs), min(skews, default=None), max(skews, default=None),
            sum(abs(k) > 60000 for k in skews),
        )


def test_topic_health(spark, folder, model_records):
    per_p = defaultdict(list)
    for r in model_records:
        per_p[r["partition"]].append(r)
    n = len(model_records)
    got = as_dict(B.partition_skew(spark, folder), ["partition"], ["records", "valid", "value_bytes", "sellers", "share"])
    for p, rs in per_p.items():
        ok = [r for r in rs if r["error"] is None]
        assert got[(p,)][:4] == (
            len(rs), len(ok), sum(len(r["value"]) for r in rs if r["value"] is not None),
            len({r["seller_id"] for r in ok} - {None}),
        )
        assert got[(p,)][4] == pytest.approx(len(rs) / n)
    bad = Counter((r["partition"], r["error"]) for r in model_records if r["error"])
    got_b = as_dict(B.bad_record_summary(spark, folder), ["partition", "error"], ["records"])
    assert got_b == {k: (v,) for k, v in bad.items()}
    minutes = Counter(r["record_ms"] // 60000 * 60000 for r in model_records if r["record_ms"] >= 0)
    got_m = as_dict(B.ingest_throughput(spark, folder), ["minute_start"], ["records"])
    assert got_m == {(k,): (v,) for k, v in minutes.items()}


def test_schema_drift(spark, folder, model_records):
    exp = Counter()
    for r in model_records:
        if r["value"] is None:
            continue
        fields, err = model.decode(r["value"], r["record_ms"])
        if err in ("null_value", "bad_json"):
            continue
        obj = model.parse_first_object(r["value"])
        for k in {k for k, _ in obj} - set(model.FIELDS):
            exp[k] += 1
    got = as_dict(B.schema_drift_fields(spark, folder), ["field"], ["records"])
    assert got == {(k,): (v,) for k, v in exp.items()}


def test_dedup_payload_counts(spark, folder, model_records):
    seen = defaultdict(set)
    for r in valid(model_records):
        w = r["record_ms"] // 5000 * 5000
        seen[(r["seller_id"], w)].add((r["ad_id"], r["timestamp"], r["page_url"]))
    got = as_dict(B.dedup_payload_window_counts(spark, folder), ["seller_id", "window_start"], ["count"])
    assert got == {k: (len(v),) for k, v in seen.items()}


def test_replay_from_time(spark, folder, model_records):
    t = 1748851800000
    firsts = {}
    for r in model_records:
        if r["record_ms"] >= t:
            p = r["partition"]
            firsts[p] = min(firsts.get(p, r["offset"]), r["offset"])
    got_o = as_dict(B.offsets_for_time(spark, folder), ["partition"], ["offset"])
    parts = {r["partition"] for r in model_records}
    assert got_o == {(p,): (firsts.get(p),) for p in parts}
    replayed = [r for r in model_records if r["partition"] in firsts and r["offset"] >= firsts[r["partition"]]]
    exp = model.drop_late_counts(replayed)
    got = as_dict(B.replay_from_time_counts(spark, folder), ["seller_id", "window_start"], ["count"])
    assert got == {k: (v,) for k, v in exp.items()}


def test_session_gap_edges(spark):
    from clickwindows.operators.windows import session_counts

    rows = [("A", 0), ("A", 30000), ("A", 60001), ("A", 60001), ("B", 5)]
    df = spark.createDataFrame(rows, "seller_id string, record_ms bigint")
    got = {(r["seller_id"], r["session_start"]): (r["session_end"], r["count"]) for r in session_counts(df, 30000).collect()}
    assert got == {("A", 0): (30000, 2), ("A", 60001): (60001, 2), ("B", 5): (5, 1)}


def test_ad_counts_rekeying_and_windows(spark, folder, model_records):
    ok = [r for r in model_records if r["error"] is None]
    exp = Counter((r["ad_id"], r["record_ms"] // 5000 * 5000) for r in ok if r["ad_id"] is not None)
    got = as_dict(B.ad_window_counts(spark, folder), ["ad_id", "window_start"], ["count"])
    assert got == {k: (v,) for k, v in exp.items()}
    keyed = as_dict(B.key_by_seller(spark, folder), ["partition", "offset"], ["key", "seller_id"])
    assert keyed == {(r["partition"], r["offset"]): (r["seller_id"], r["seller_id"]) for r in valid(model_records)}
    win = as_dict(B.assign_windows_job(spark, folder), ["partition", "offset"], ["window_start", "window_end"])
    assert win == {
        (r["partition"], r["offset"]): (r["record_ms"] // 5000 * 5000, r["record_ms"] // 5000 * 5000 + 5000)
        for r in valid(model_records)
    }


def test_lateness_quantiles_rank_error(spark, folder, model_records):
    late = defaultdict(list)
    for r in model.lateness(model_records):
        if r["late"]:
            late[r["partition"]].append(r["stream_time"] - r["record_ms"])
    got = {r["partition"]: r for r in B.lateness_quantiles(spark, folder).collect()}
    assert set(got) == set(late)
    for p, values in late.items():
        values.sort()
        n = len(values)
        assert got[p]["late"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[p][col]
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_late_clicks_by_seller(spark, folder, model_records):
    by = defaultdict(list)
    for r in model.lateness(model_records):
        if r["late"]:
            by[r["seller_id"]].append(r)
    got = as_dict(B.late_clicks_by_seller(spark, folder), ["seller_id"], ["late", "windows", "max_lateness_ms"])
    assert got == {
        (s,): (len(rs), len({r["window_start"] for r in rs}), max(r["stream_time"] - r["record_ms"] for r in rs))
        for s, rs in by.items()
    }


def test_sessions_across_stretches(spark):
    from clickwindows.operators.windows import session_counts

    # One click each 30 s for over two hours is one session; 30.001 s later comes another.
    times = [i * 30_000 for i in range(250)]
    rows = [("A", t) for t in [*times, times[-1] + 30_001]]
    got = session_counts(spark.createDataFrame(rows, "seller_id string, record_ms bigint"), 30_000)
    expected = {(0, times[-1], 250), (times[-1] + 30_001, times[-1] + 30_001, 1)}
    assert {(r["session_start"], r["session_end"], r["count"]) for r in got.collect()} == expected


def test_payload_skew_of_extreme_times(spark):
    from clickwindows.operators.reports import payload_skew

    rows = [("A", 10, -(1 << 63)), ("B", 10, (1 << 63) - 1)]
    got = payload_skew(spark.createDataFrame(rows, "seller_id string, record_ms long, timestamp long")).collect()
    assert {r["seller_id"]: (r["max_skew"], r["far"]) for r in got} == {"A": ((1 << 63) - 1, 1), "B": (11 - (1 << 63), 1)}
