"""The registered stream jobs over the real tables against the model."""

from __future__ import annotations

from collections import defaultdict

import model
import pyarrow.parquet as pq

from clickwindows.plans import batch as B
from clickwindows.sources.records import KafkaTopic
from clickwindows.streaming import jobs as S


def test_strict_and_final_counts(spark, folder, model_records):
    marked = model.lateness(model_records)
    counts = model.drop_late_counts(model_records)
    strict = {(r["seller_id"], r["window_start"]): r["count"] for r in S.strict_counts_stream(spark, folder).collect()}
    assert strict == dict(counts)

    final_st, parts = {}, defaultdict(set)
    for r in marked:
        final_st[r["partition"]] = max(final_st.get(r["partition"], r["record_ms"]), r["record_ms"])
        if not r["late"]:
            parts[(r["seller_id"], r["window_start"])].add(r["partition"])
    exp = {k: n for k, n in counts.items() if all(k[1] + 5000 <= final_st[p] for p in parts[k])}
    got = {(r["seller_id"], r["window_start"]): r["count"] for r in S.final_counts_stream(spark, folder).collect()}
    assert got == exp


def test_landing_stream_and_outbox_export(spark, folder, model_records):
    landed = {(r["partition"], r["offset"]): r["value"] for r in S.dedupe_records_stream(spark, folder).collect()}
    assert landed == {(m["partition"], m["offset"]): m["value"] for m in model_records}

    outbox = pq.read_table(f"{folder}/ad_clicks.parquet").to_pylist()
    rows = {r["click_id"]: r for r in outbox}
    published = B.publish_clicks(spark, folder).collect()
    assert len(published) == len(rows)
    for p in published:
        fields, err = model.decode(p["value"].encode("utf-8"), 0)
        r = rows[p["click_id"]]
        assert err is None and p["key"] == r["seller_id"]
        assert fields == {**{k: r[k] for k in model.FIELDS}, "timestamp": r["timestamp"] or 0}


def test_kafka_options():
    t = KafkaTopic("broker:9092", "click-events")
    assert t.reader_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "click-events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    w = KafkaTopic("broker:9092", "seller-window-counts").writer_options()
    assert w["topic"] == "seller-window-counts" and w["kafka.acks"] == "all" and w["kafka.retries"] == "3"
