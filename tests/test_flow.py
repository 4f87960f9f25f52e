"""The outbox published and counted, and the quarantine tried again, against the model."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import model
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickwindows.plans import batch as B
from clickwindows.plans import recovery as R
from clickwindows.session import new_work_dir
from clickwindows.streaming import jobs as S

LAST = 253402300799999


def test_outbox_to_counts(spark, folder):
    clicks = {r["click_id"]: r for r in pq.read_table(f"{folder}/ad_clicks.parquet").to_pylist()}
    expected = Counter()
    for r in clicks.values():
        ms = r["timestamp"] or 0
        if r["seller_id"] is not None and 0 <= ms <= LAST:
            expected[r["seller_id"], ms // 5000 * 5000] += 1
    rows = S.outbox_to_counts(spark, folder).collect()
    got = {(v["seller_id"], v["window_start"]): v["count"] for v in (json.loads(r["value"]) for r in rows)}
    assert got == expected and len(rows) == len(expected)
    assert len({(r["partition"], r["offset"]) for r in rows}) == len(rows)


def test_published_times_rise_with_offsets(spark):
    schema = "click_id bigint, seller_id string, ad_id string, timestamp bigint, page_url string"
    times = [5, None, -1, LAST, LAST + 1, *[(i * 7919) % 5000 for i in range(300)]]
    outbox = spark.createDataFrame([(i, f"s{i % 9}" if i % 5 else None, "a", t, "/p") for i, t in enumerate(times)], schema)
    out = new_work_dir(spark, "publish-test")
    topic = S.publish_in_time_order(outbox.union(outbox.limit(40)).repartition(5), out)
    by_partition = defaultdict(list)
    for r in spark.read.parquet(topic).select("partition", "offset", F.unix_millis("timestamp").alias("ms")).collect():
        by_partition[r["partition"]].append((r["offset"], r["ms"]))
    assert sum(map(len, by_partition.values())) == 303 and len(by_partition) == 3
    for rows in by_partition.values():
        offsets, ms = zip(*sorted(rows), strict=True)
        assert list(offsets) == list(range(len(rows))) and list(ms) == sorted(ms)
    assert spark.read.parquet(f"{out}/unpublished").count() == 2


def test_recovered_clicks(spark, folder, model_records, tmp_path):
    out = str(tmp_path / "landed")
    recovered = R.recover_quarantined_clicks(spark, folder, out).collect()
    expected = {}
    for m in model_records:
        if m["error"] != "unknown_field":
            continue
        value = json.loads(bytes(m["value"]).decode()[: bytes(m["value"]).decode().rindex("}") + 1])
        campaign = value.pop("campaign_id", None)
        _, error = model.decode(json.dumps(value).encode(), m["record_ms"])
        if error is None and not isinstance(campaign, (dict, list)):
            expected[m["partition"], m["offset"]] = campaign
    assert {(r["partition"], r["offset"]): r["campaign_id"] for r in recovered} == expected and expected
    landed = R.landed_clicks(spark, out)
    before = B.land_valid_clicks(spark, folder)
    assert landed.count() == before.count() + len(recovered)
    assert landed.where("campaign_id is not null").count() == sum(c is not None for c in expected.values())
    assert R.quarantined(spark, out).count() + landed.count() == len(model_records)
    assert R.recover(spark, out).count() == 0


def test_a_run_that_stops_halfway_changes_nothing(spark, tmp_path):
    out = str(tmp_path / "landed")
    values = ['{"seller_id":"A"}', '{"seller_id":"B","campaign_id":7}', '{"seller_id":"C","Campaign_id":"x"}', '{"seller_id":"D","campaign_id":{}}']
    records = spark.createDataFrame(
        [(None, v.encode(), "click-events", 0, i) for i, v in enumerate(values)], "key binary, value binary, topic string, partition int, offset bigint"
    ).withColumn("timestamp", F.timestamp_millis(F.lit(1000)))
    R.land(records, out)
    half = tmp_path / "landed" / "batch_id=1" / "table=clicks"
    half.mkdir(parents=True)
    (half / "part-0.parquet").write_bytes(b"unfinished")
    assert R.landed_clicks(spark, out).count() == 1 and R.quarantined(spark, out).count() == 3
    assert [(r["seller_id"], r["campaign_id"]) for r in R.recover(spark, out).collect()] == [("B", "7")]
    assert {r["offset"]: r["error"] for r in R.quarantined(spark, out).collect()} == {2: "unknown_field", 3: "bad_json"}


@pytest.fixture(scope="session", params=["sf0.001"])
def folder(request, data_root):
    return str(data_root / request.param)
