"""The streaming click-count job with the exact no-grace rule.

Each micro-batch of click records is handled by ``CountJob.process_batch``
(through ``foreachBatch``):

1. decode the records; bad ones go to the quarantine output, and so do records
   at or below the partition's offset high-water mark, marked as repeated;
2. give every click its stream time, starting from the partition's stream
   time after the previous batch, and drop late clicks (the batch form of the
   rule, distributed by offset blocks);
3. add the accepted clicks to the counts per seller and window, and publish the
   new total of every touched seller window as a count record, with one audit
   line each.

The counts have two tiers. Windows of the last ``recent_ms`` before the newest
stream time of any partition are in the state. Older totals are the count
records themselves: when a partition that was behind adds to such a window,
its total is read back. So the state stays small when a partition falls
silent, and no total starts again from zero.

State is a pair of snapshots written per batch id inside the checkpoint: the
window counts, and the clock (stream time and highest offset, one row per
partition of the click topic, and of the count topic). Every output of batch n is written to its ``batch_id=n`` folder
with overwrite, and batch n reads only what the batches before it wrote, so a
retried or replayed batch recomputes and replaces exactly its own output: no
count record is written twice and none is lost across a restart. Offsets are
checkpointed by Spark after the batch function returns.

Precondition, as for the rule itself: each topic partition arrives in offset
order (a Kafka topic does).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwindows.functions import json_codec as J
from clickwindows.operators import lateness as L
from clickwindows.operators.decode import decode_clicks
from clickwindows.operators.formatting import audit_line
from clickwindows.schemas import CLICK_TOPIC, COUNT_TOPIC, NO_GRACE_MS, WINDOW_MS
from clickwindows.sources.numbering import laid_out, next_offsets, with_offsets
from clickwindows.sources.records import KafkaTopic, read_records
from clickwindows.sources.sinks import key_partition, write_batch
from clickwindows.streaming import storage

PART = ["topic", "partition"]
WINDOW_KEY = ["seller_id", "window_start", "window_end"]
RECENT_MS = 10 * 60 * 1000
REPEATED = "repeated"
#: The rows read, and what became of them: the first outcome that applies.
OUTCOMES = ["rows_read", "repeated", "bad", "no_seller", "late", "counted"]

CLOCK = "topic string, partition int, stream_time bigint, high_offset bigint"
# One row per seller and window. ``open_in`` names the topic partitions that have a
# counted click in the window and have not closed it; ``partition`` and ``_at``
# place the window's record in the count topic.
COUNTS = (
    "seller_id string, window_start bigint, window_end bigint, count bigint, old_count bigint, touched boolean, kept boolean, "
    "open_in array<string>, partition int, _at bigint"
)


def _name() -> Column:
    return F.concat_ws("/", "topic", "partition")


def _newest(clock: list[Row]) -> int | None:
    """The newest stream time of any partition."""
    return max((r.stream_time for r in clock if r.stream_time is not None), default=None)


REPORT = "topic string, partition int, " + ", ".join(f"{c} bigint" for c in OUTCOMES)


def _rows_read(known: DataFrame) -> DataFrame:
    """One row per topic partition: rows, bad records, records without a seller,
    newest candidate time, highest offset.

    Only records that are not counted are put together here, which are few.
    """
    rows = known.groupBy(*PART).agg(
        F.max(F.when(L.is_candidate(), F.col("record_ms"))).alias("stream_time"),
        F.max("offset").alias("high_offset"),
        F.count("*").alias("rows_read"),
    )
    new = known.where(~L.is_candidate() & (F.coalesce("error", F.lit("")) != REPEATED))
    records = new.groupBy(*PART, "offset").agg(F.max(F.col("error").isNotNull()).alias("failed"))
    uncounted = records.groupBy(*PART).agg(F.count_if("failed").alias("bad"), F.count_if(~F.col("failed")).alias("no_seller"))
    return rows.join(uncounted, PART, "left").fillna(0, ["bad", "no_seller"])


def _outcomes(read: Row, late: int, counted: int) -> tuple:
    repeated = read.rows_read - read.bad - read.no_seller - late - counted
    return (read.topic, read.partition, read.rows_read, repeated, read.bad, read.no_seller, late, counted)


@dataclass(frozen=True)
class CountJob:
    """One deployment of the count job.

    ``checkpoint`` holds Spark's offsets, the run id and the state snapshots;
    ``sink`` holds the outputs (count records, audit lines, final counts,
    quarantine, a report of the rows read), partitioned by run id and batch id. The count records have
    the record layout, with offsets that rise in each partition, so other jobs
    read ``count_topic`` like any topic. A replay uses a new
    checkpoint and the same sink: its later records supersede the earlier run's.
    """

    checkpoint: str
    sink: str
    grace_ms: int = NO_GRACE_MS
    size_ms: int = WINDOW_MS
    kafka_sink: KafkaTopic | None = None
    topic: str = CLICK_TOPIC
    retain_batches: int = 10
    recent_ms: int = RECENT_MS
    _written: list = field(default_factory=list, compare=False, repr=False)

    # ------------------------------------------------------------ layout

    @property
    def state(self) -> str:
        return f"{self.checkpoint}/state"

    def output(self, name: str, run: int) -> str:
        return f"{self.sink}/{name}/run_id={run}"

    @property
    def count_topic(self) -> str:
        """The folder of all published count records, in the record layout."""
        return f"{self.sink}/counts"

    # ------------------------------------------------------------ state

    def _snapshot(self, spark: SparkSession, name: str, schema: str, before: int) -> DataFrame:
        """The state snapshot of the latest batch before ``before``."""
        folder = f"{self.state}/{name}"
        if storage.exists(spark, f"{folder}/batch_id={before - 1}/_SUCCESS"):
            latest = before - 1
        else:
            ids = [i for i in storage.batch_ids(spark, folder) if i < before]
            if not ids:
                return spark.createDataFrame([], schema)
            latest = ids[-1]
        return spark.read.schema(schema).parquet(f"{folder}/batch_id={latest}")

    def _retire(self, spark: SparkSession, batch_id: int) -> None:
        """Delete state snapshots this process wrote that are more than
        ``retain_batches`` batches old; a retried batch only needs the one
        before it."""
        for name, old in list(self._written):
            if old <= batch_id - self.retain_batches:
                storage.delete(spark, f"{self.state}/{name}/batch_id={old}")
                self._written.remove((name, old))

    # ------------------------------------------------------------ one batch

    def process_batch(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        run = storage.run_id(spark, self.checkpoint)
        # The batch is read several times, but never its ads, pages and keys.
        decoded = decode_clicks(records).select(*PART, "offset", "record_ms", "seller_id", "error").persist()
        try:
            self._process(spark, decoded, batch_id, run)
        finally:
            decoded.unpersist()

    def _process(self, spark: SparkSession, decoded: DataFrame, batch_id: int, run: int) -> None:
        # One row per topic partition: bounded, so the driver holds them.
        before = self._snapshot(spark, "clock", CLOCK, batch_id).collect()
        clock = spark.createDataFrame([r for r in before if r.topic != COUNT_TOPIC], CLOCK)
        known = decoded.join(F.broadcast(clock.select(*PART, "high_offset")), PART, "left").withColumn(
            "error", F.when(F.col("offset") <= F.col("high_offset"), REPEATED).otherwise(F.col("error"))
        )
        write_batch(
            known.where(F.col("error").isNotNull()).select(*PART, "offset", "record_ms", "error"),
            self.output("quarantine", run),
            batch_id,
        )
        marked = L.mark_late(
            known.drop("high_offset"),
            grace_ms=self.grace_ms,
            size_ms=self.size_ms,
            initial=clock.select(*PART, "stream_time"),
        )
        clicks = marked.groupBy(*WINDOW_KEY, *PART).agg(F.count_if(~F.col("late")).alias("delta"), F.count_if("late").alias("late")).persist()
        pieces = clicks.where("delta > 0").drop("late")
        read = _rows_read(known).collect()
        now = clock.unionByName(spark.createDataFrame([(r.topic, r.partition, r.stream_time, r.high_offset) for r in read], CLOCK)).groupBy(*PART).agg(
            F.max("stream_time").alias("stream_time"), F.max("high_offset").alias("high_offset")
        ).collect()
        counts = self._counts(spark, pieces, _newest(before), now, batch_id, run)
        published = self._publish(spark, counts, [r for r in before if r.topic == COUNT_TOPIC], batch_id, run)
        ends = published.groupBy("topic", "partition").agg(F.lit(None).cast("bigint"), F.max("offset")).collect()
        written = {r.partition for r in ends}
        kept = [r for r in before if r.topic == COUNT_TOPIC and r.partition not in written]
        self._save(spark.createDataFrame([*now, *ends, *kept], CLOCK).coalesce(1), "clock", CLOCK, batch_id)
        candidates = {(r.topic, r.partition): (r.late, r.delta) for r in clicks.groupBy(*PART).agg(F.sum("late").alias("late"), F.sum("delta").alias("delta")).collect()}
        report = [_outcomes(r, *candidates.get((r.topic, r.partition), (0, 0))) for r in read]
        write_batch(spark.createDataFrame(report, REPORT).coalesce(1), self.output("report", run), batch_id)
        clicks.unpersist()
        write_batch(
            published.select(
                "seller_id",
                "window_start",
                audit_line(F.col("seller_id"), F.col("count"), F.col("window_start"), F.col("window_end")).alias("line"),
            ),
            self.output("audit", run),
            batch_id,
        )
        if self.kafka_sink is not None:
            published.select("key", "value").write.format("kafka").options(**self.kafka_sink.writer_options()).save()
        self._retire(spark, batch_id)

    def _save(self, df: DataFrame, name: str, schema: str, batch_id: int) -> DataFrame:
        """Write a snapshot of the state and read it back."""
        write_batch(df, f"{self.state}/{name}", batch_id)
        self._written.append((name, batch_id))
        return df.sparkSession.read.schema(schema).parquet(f"{self.state}/{name}/batch_id={batch_id}")

    def _counts(
        self, spark: SparkSession, pieces: DataFrame, newest_before: int | None, clock: list[Row], batch_id: int, run: int
    ) -> DataFrame:
        """The window counts after the batch: recent windows, windows that some
        partition has still open, and all that the batch touched.

        Old and new counts are added up as plain numbers. Partition names are
        gathered only for open windows, which are few."""
        stored = self._snapshot(spark, "counts", COUNTS, batch_id).where("kept").select(*WINDOW_KEY, "count", "open_in")
        if newest_before is not None:
            stored = stored.unionByName(self._returning(spark, pieces, stored, newest_before - self.recent_ms, batch_id, run))
        times = F.from_json(F.lit(json.dumps({f"{r.topic}/{r.partition}": r.stream_time for r in clock})), "map<string, bigint>")
        closes = F.col("window_end") + F.lit(self.grace_ms)
        names = stored.select(*WINDOW_KEY, F.explode("open_in").alias("_in")).unionByName(pieces.select(*WINDOW_KEY, _name().alias("_in")))
        still_open = names.where(closes > F.element_at(times, F.col("_in"))).groupBy(*WINDOW_KEY).agg(F.collect_set("_in").alias("open_in"))
        none = F.array().cast("array<string>")
        newest = _newest(clock)
        recent = F.lit(True) if newest is None else closes > newest - self.recent_ms
        key = J.count_key(F.col("seller_id"), F.col("window_start"))
        merged = (
            stored.drop("open_in")
            .unionByName(pieces.select(*WINDOW_KEY, "delta"), allowMissingColumns=True)
            .groupBy(*WINDOW_KEY)
            .agg(F.sum("count").alias("old_count"), F.sum("delta").alias("delta"))
            .join(still_open, WINDOW_KEY, "left")
            .select(
                *WINDOW_KEY,
                (F.coalesce("old_count", F.lit(0)) + F.coalesce("delta", F.lit(0))).alias("count"),
                "old_count",
                F.col("delta").isNotNull().alias("touched"),
                F.coalesce("open_in", none).alias("open_in"),
                key_partition(key, key).alias("partition"),
            )
            .withColumn("kept", recent | (F.size("open_in") > 0))
        )
        return self._save(laid_out(merged, "touched", "partition", "window_start", "seller_id"), "counts", COUNTS, batch_id)

    def _publish(self, spark: SparkSession, counts: DataFrame, ends: list[Row], batch_id: int, run: int) -> DataFrame:
        """Write the count records of the windows that the batch touched, after
        the ``ends`` of the count topic's partitions."""
        first = spark.createDataFrame([(r.partition, r.high_offset + 1) for r in ends], "partition int, next_offset bigint")
        if not ends and storage.exists(spark, self.count_topic):  # the records of a new run follow those of earlier ones
            first = next_offsets(spark.read.parquet(self.count_topic).where(F.col("run_id") != run))
        columns = F.col("seller_id"), F.col("count"), F.col("window_start"), F.col("window_end")
        records = with_offsets(counts.where("touched"), first).select(
            J.count_key(columns[0], columns[2]).cast("binary").alias("key"),
            J.count_json(*columns).cast("binary").alias("value"),
            F.lit(COUNT_TOPIC).alias("topic"),
            "partition",
            "offset",
            F.current_timestamp().alias("timestamp"),
            *WINDOW_KEY,
            "count",
            "old_count",
        )
        write_batch(records, self.output("counts", run), batch_id)
        return spark.read.schema(records.schema).parquet(f"{self.output('counts', run)}/batch_id={batch_id}")

    def _returning(
        self, spark: SparkSession, pieces: DataFrame, stored: DataFrame, before: int, batch_id: int, run: int
    ) -> DataFrame:
        """Totals of windows that had left the state and get clicks again.

        That happens when a partition delivers records after others have moved
        on. A window can have left only if it had closed by ``before``, which
        never falls. The totals are read back from the count records of earlier
        batches, within the time that returns.
        """
        none = stored.limit(0)
        back = pieces.where(F.col("window_end") + F.lit(self.grace_ms) <= before).join(stored, WINDOW_KEY, "left_anti")
        first, last = back.agg(F.min("window_start"), F.max("window_start")).first()
        folder = self.output("counts", run)
        if first is None or not storage.exists(spark, folder):
            return none
        earlier = spark.read.option("basePath", folder).parquet(folder).where(
            (F.col("batch_id") < batch_id) & F.col("window_start").between(first, last)
        )
        totals = earlier.groupBy(*WINDOW_KEY).agg(F.max("count").alias("count"))
        return totals.join(back, WINDOW_KEY, "left_semi").withColumn("open_in", F.lit(None).cast("array<string>"))

    def close(self, spark: SparkSession) -> None:
        """At the end of the input, write the final counts: those of windows
        that every partition with a counted click in them has passed.

        A stop is not the end of the input: call this once, after the last run.
        A second call changes nothing.
        """
        run = storage.run_id(spark, self.checkpoint)
        ids = storage.batch_ids(spark, f"{self.state}/counts")
        if not ids or storage.exists(spark, f"{self.output('final', run)}/_SUCCESS"):
            return
        counts = self.changelog(spark).where(F.col("run_id") == run).groupBy(*WINDOW_KEY).agg(F.max("count").alias("count"))
        counts.join(self.open_state(spark), WINDOW_KEY, "left_anti").write.mode("overwrite").parquet(self.output("final", run))

    # ------------------------------------------------------------ running

    def start(
        self,
        spark: SparkSession,
        source: str | KafkaTopic,
        trigger: str = "availableNow",
        max_files_per_trigger: int | None = None,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Start the job on a topic; ``trigger`` is ``availableNow`` (process
        what is there, then stop) or a processing-time interval such as
        ``"1 second"``, the cadence at which count updates are published."""
        records = read_records(
            spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger, topic=self.topic
        )
        writer = records.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        if query_name:
            writer = writer.queryName(query_name)
        if trigger == "availableNow":
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=trigger)
        return writer.start()

    def run(self, spark: SparkSession, source: str | KafkaTopic, max_files_per_trigger: int | None = None) -> None:
        """Process everything available, then stop cleanly. A later run goes on from there."""
        self.start(spark, source, "availableNow", max_files_per_trigger).awaitTermination()

    # ------------------------------------------------------------ reading the outputs

    def changelog(self, spark: SparkSession) -> DataFrame:
        """Every published count record with key and value as text, its run id and batch id."""
        records = _read_outputs(spark, self.count_topic)
        return records.withColumns({c: F.col(c).cast("string") for c in ("key", "value")})

    def published(self, spark: SparkSession) -> DataFrame:
        """The count topic as a table: the last record per key."""
        c = self.changelog(spark)
        last = F.max_by(F.struct(*WINDOW_KEY, "count", "value", "partition", "offset"), "offset")
        return c.groupBy("key").agg(last.alias("_s")).select("key", "_s.*")

    def last_batch(self, spark: SparkSession) -> int:
        """The id of the last finished batch, -1 before the first."""
        return max(storage.batch_ids(spark, f"{self.state}/clock"), default=-1)

    def changes(self, spark: SparkSession, after: int, until: int) -> DataFrame:
        """The counts that the batches after one and up to another set or raised: the
        count before them (null if there was none) and after them.

        Taken from the stored totals, whose records carry the total they replace.
        """
        batches = (F.col("run_id") == storage.run_id(spark, self.checkpoint)) & (F.col("batch_id") > after) & (F.col("batch_id") <= until)
        return (
            _read_outputs(spark, self.count_topic)
            .where(batches)
            .groupBy(*WINDOW_KEY)
            .agg(F.min_by(F.struct("old_count"), "batch_id")["old_count"].alias("old_count"), F.max("count").alias("new_count"))
        )

    def report(self, spark: SparkSession) -> DataFrame:
        """What became of the rows read, per batch and topic partition."""
        return _read_outputs(spark, f"{self.sink}/report")

    def final_counts(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.sink}/final")

    def audit(self, spark: SparkSession) -> DataFrame:
        return _read_outputs(spark, f"{self.sink}/audit")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return _read_outputs(spark, f"{self.sink}/quarantine")

    def open_state(self, spark: SparkSession) -> DataFrame:
        """The windows that a partition with a counted click in them has not closed, after the last batch."""
        ids = storage.batch_ids(spark, f"{self.state}/counts")
        return self._snapshot(spark, "counts", COUNTS, ids[-1] + 1 if ids else 0).where(F.size("open_in") > 0)


def _read_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Read a run/batch-partitioned output folder (empty when absent)."""
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"no output yet at {folder}")
    return spark.read.option("basePath", folder).parquet(f"{folder}/run_id=*/batch_id=*")
