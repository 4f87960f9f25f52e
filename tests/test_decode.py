"""Click decoding against hand-written cases and the brute-force model."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import model
import pytest
from pyspark.sql import functions as F

from clickwindows.functions import json_codec as J
from clickwindows.operators.decode import decode_clicks, encode_clicks, land_clicks
from clickwindows.schemas import RECORD
from clickwindows.plans import batch as B
from clickwindows.sources.records import read_records
from clickwindows.streaming.jobs import start_outbox_relay

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 11, 26, 16, 41, 15, tzinfo=UTC)

# Made-up click values, one per decoding rule.
CASES = [
    (b'{"seller_id":"A","ad_id":"a","timestamp":1,"page_url":"/p"}', None, ("A", "a", 1, "/p")),
    (b'{"seller_id":"A"}', None, ("A", None, 0, None)),
    (b'{"seller_id":7}', None, ("7", None, 0, None)),
    (b'{"seller_id":true}', None, ("true", None, 0, None)),
    (b'{"seller_id":7.50,"ad_id":1e3,"page_url":1.0}', None, ("7.50", "1e3", 0, "1.0")),
    (b'{"seller_id":' + b"12345" * 10 + b"}", None, ("12345" * 10, None, 0, None)),
    (b'{"page_url":"} \\"seller_id\\":9.10","seller_id":1.10,"seller_id": 2.20} {"seller_id":3.30}', None, ("2.20", None, 0, '} "seller_id":9.10')),
    (b'{"seller_id":"A","timestamp":"12"}', None, ("A", None, 12, None)),
    (b'{"seller_id":"A","timestamp":1.9}', None, ("A", None, 1, None)),
    (b'{"seller_id":"A","timestamp":-1.9}', None, ("A", None, -1, None)),
    (b'{"seller_id":"A","timestamp":null}', None, ("A", None, 0, None)),
    (b'{"seller_id":"A","seller_id":"B"}', None, ("B", None, 0, None)),
    (b'{"seller_id":"A"} x', None, ("A", None, 0, None)),
    (b' \n{ "seller_id" : "A\\u00e9\\"q" ,\n "ad_id":null}', None, ('Aé"q', None, 0, None)),
    (b"{}", None, (None, None, 0, None)),
    (b'{"seller_id":"A","x":1}', "unknown_field", None),
    (b'{"seller_id":"A","campaign_id":"c"}', "unknown_field", None),
    (b'{"seller_id":{"a":1}}', "bad_json", None),
    (b'{"seller_id":"A","ad_id":[1]}', "bad_json", None),
    (b'{"seller_id":"A","timestamp":"1.5"}', "bad_json", None),
    (b'{"seller_id":"A","timestamp":true}', "bad_json", None),
    (b'{"seller_id":{"a":1},"x":1}', "bad_json", None),
    (b"{'seller_id':'A'}", "bad_json", None),
    (b'[{"seller_id":"A"}]', "bad_json", None),
    (b"{bad", "bad_json", None),
    (b'{"seller_id":"A"', "bad_json", None),
    (b"", "bad_json", None),
    (b"   ", "bad_json", None),
    (b"null", "bad_json", None),
    (b'{"seller_id":"\xff\xfe-broken"}', "bad_json", None),
    (None, "null_value", None),
]


def _records(spark, values, ms=None):
    rows = []
    for i, v in enumerate(values):
        t = T0 + dt.timedelta(milliseconds=i) if ms is None else dt.datetime.fromtimestamp(ms[i] / 1000, UTC)
        rows.append((b"k", v, "click-events", 0, i, t))
    return spark.createDataFrame(rows, RECORD)


def test_decoding_rules(spark):
    got = {r["offset"]: r for r in decode_clicks(_records(spark, [c[0] for c in CASES])).collect()}
    for i, (value, error, fields) in enumerate(CASES):
        r = got[i]
        assert r["error"] == error, (value, r)
        if fields is None:
            assert (r["seller_id"], r["ad_id"], r["timestamp"], r["page_url"]) == (None, None, None, None)
        else:
            assert (r["seller_id"], r["ad_id"], r["timestamp"], r["page_url"]) == fields, value


def test_plain_clicks_are_not_parsed(spark):
    # Made-up values: names of fields as text, and texts next to the plain form.
    plain = [
        ('{"seller_id":"ad_id","ad_id":"","timestamp":-5,"page_url":"timestamp:1,}é"}', ("ad_id", "", -5, "timestamp:1,}é")),
        ('{"seller_id":"page_url","ad_id":":","timestamp":0,"page_url":"/p"}', ("page_url", ":", 0, "/p")),
    ]
    parsed = [
        ('{"seller_id":"a\\u0041","ad_id":"b","timestamp":1,"page_url":"/p"}', ("aA", "b", 1, "/p")),
        ('{"seller_id":"a","ad_id":"b","timestamp":1,"page_url":"/p"} x', ("a", "b", 1, "/p")),
        ('{"seller_id":"a","ad_id":"b","timestamp":1,"page_url":"/p","seller_id":"c"}', ("c", "b", 1, "/p")),
    ]
    values = [v.encode() for v, _ in plain + parsed]
    rows = decode_clicks(_records(spark, values)).orderBy("offset").collect()
    assert [(r.seller_id, r.ad_id, r.timestamp, r.page_url) for r in rows] == [f for _, f in plain + parsed]
    texts = spark.createDataFrame([(v, i < len(plain)) for i, (v, _) in enumerate(plain + parsed)], "v string, plain boolean")
    assert texts.where(J.is_plain_click(F.col("v")) != F.col("plain")).count() == 0


def test_negative_record_time_is_bad(spark):
    df = _records(spark, [b'{"seller_id":"A"}', b'{"seller_id":"A"}'], ms=[-1, 0])
    errors = [r["error"] for r in decode_clicks(df).orderBy("offset").collect()]
    assert errors == ["bad_time", None]


def test_strict_decoding_fails_on_bad_record(spark):
    df = decode_clicks(_records(spark, [b'{"seller_id":"A"}', b"{bad"]), on_error="fail")
    with pytest.raises(Exception, match="partition 0 offset 1"):
        df.collect()
    ok = decode_clicks(_records(spark, [b'{"seller_id":"A"}']), on_error="fail")
    assert [r["seller_id"] for r in ok.collect()] == ["A"]


def test_strict_job_fails_on_real_topic(spark, folder):
    with pytest.raises(Exception, match="bad click record"):
        B.decode_clicks_strict(spark, folder).collect()


def test_decode_matches_model(spark, folder, model_records):
    got = {
        (r["partition"], r["offset"]): r
        for r in land_clicks(B.click_records(spark, folder)).collect()
    }
    assert len(got) == len(model_records)
    cols = ("record_ms", "key", "seller_id", "ad_id", "timestamp", "page_url", "error")
    mismatches = [
        (m["partition"], m["offset"])
        for m in model_records
        if tuple(got[(m["partition"], m["offset"])][c] for c in cols[2:]) != tuple(m[c] for c in cols[2:])
        or got[(m["partition"], m["offset"])]["record_ms"] != m["record_ms"]
    ]
    assert mismatches == []


def test_encode_round_trip(spark, folder):
    clicks = B.clicks(spark, folder)
    enc = encode_clicks(clicks).select("partition", "offset", "key", "value", "seller_id", "ad_id", "timestamp", "page_url")
    for r in enc.collect():
        assert r["key"] == r["seller_id"]
        assert list(json.loads(r["value"]).keys()) == ["seller_id", "ad_id", "timestamp", "page_url"]
        back, err = model.decode(r["value"].encode("utf-8"), 0)
        assert err is None
        assert back == {k: r[k] for k in model.FIELDS}
        assert ", " not in r["value"][:2] and '": ' not in r["value"]


def test_encoding_escapes_and_nulls(spark):
    rows = [("a\"b\\c\té/", None, 5, "/pé")]
    df = spark.createDataFrame(rows, "seller_id string, ad_id string, timestamp bigint, page_url string")
    v = encode_clicks(df).collect()[0]["value"]
    assert v == '{"seller_id":"a\\"b\\\\c\\té/","ad_id":null,"timestamp":5,"page_url":"/pé"}'


def test_quarantine_has_one_row_per_record(spark, folder):
    df = B.decode_clicks_quarantine(spark, folder)
    n = df.count()
    assert n == df.select("topic", "partition", "offset").distinct().count()
    bad = df.where(F.col("error").isNotNull())
    assert bad.where(F.col("seller_id").isNotNull() | F.col("timestamp").isNotNull()).count() == 0


def test_landing_is_idempotent(spark, folder, model_records, tmp_path):
    out = str(tmp_path / "landed")
    first = sorted(map(tuple, B.land_valid_clicks(spark, folder, out_dir=out).collect()))
    again = sorted(map(tuple, B.land_valid_clicks(spark, folder, out_dir=out).collect()))
    assert first == again
    assert len(first) == sum(1 for m in model_records if m["error"] is None)
    quarantine = B.landed_table(spark, out, "quarantine").collect()
    assert Counter(r["error"] for r in quarantine) == Counter(m["error"] for m in model_records if m["error"])
    raw = {(m["partition"], m["offset"]): m["value"] for m in model_records}
    assert all(r["value"] == raw[(r["partition"], r["offset"])] for r in quarantine)


def test_landing_an_empty_topic(spark, tmp_path):
    spark.createDataFrame([], RECORD).write.parquet(f"{tmp_path}/click_records.parquet")
    assert B.land_valid_clicks(spark, str(tmp_path), f"{tmp_path}/out").count() == 0
    assert B.landed_table(spark, f"{tmp_path}/out", "quarantine").count() == 0


def test_published_clicks_can_be_read_back(spark, folder, tmp_path):
    sent = B.publish_clicks(spark, folder, f"{tmp_path}/topic").count()
    landed = land_clicks(read_records(spark, f"{tmp_path}/topic"))
    assert landed.where("error IS NULL").count() == sent
    assert landed.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("key IS NOT NULL AND n > 1").count() == 0


def test_relayed_clicks_have_their_own_offsets(spark, tmp_path):
    rows = [(i, f"s{i % 3}", "a", i, "/p") for i in range(40)]
    clicks = spark.createDataFrame(rows, "click_id long, seller_id string, ad_id string, timestamp long, page_url string")
    clicks.repartition(4).write.parquet(f"{tmp_path}/outbox")
    relay = start_outbox_relay(spark, f"{tmp_path}/outbox", f"{tmp_path}/topic", f"{tmp_path}/state", max_files_per_trigger=1)
    relay.awaitTermination()
    assert land_clicks(read_records(spark, f"{tmp_path}/topic")).count() == 40
