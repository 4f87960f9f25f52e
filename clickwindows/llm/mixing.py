"""Mixing sources to target weights on a low-discrepancy schedule.

The mix is a row of slots. Slot j stands at the j-th van der Corput point, and
the source whose stretch of the cumulative weights holds that point fills the
slot, so every stretch of the mix comes close to the target weights. Each
source's documents are shuffled, put end to end, repeated as often as needed
and cut into blocks of equal size; its n-th slot takes its n-th block.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickwindows.llm.tables import read
from clickwindows.session import checkpoint_root

WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MOST_REPEATS = 3
#: About how many words a slot takes (half as many at least).
BLOCK_WORDS = 512
#: Documents whose places are worked out together.
BUCKET_ROWS = 2000
LEAST_BUCKETS = 64
POINTS_AT_ONCE = 1 << 16


def word_count(text: str = "text") -> Column:
    """Runs of characters other than space and the control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _source_key() -> Column:
    """The source as a join key that tells a null from every text."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The words each source should give, as many as all have together.

    Sources in code-point order, null last, take the weights in turn. A target
    stops at MOST_REPEATS times the source's words and the rest is shared
    again by weight. That ends at one level for all: target = min(most, level
    x weight), found by filling the sources in the order of most / weight.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    return (
        sized.groupBy("key", "source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("turn", F.row_number().over(in_turn) - 1)
        .withColumns({"weight": weight.cast("double"), "most": F.col("source_size") * MOST_REPEATS})
        .withColumn("level", left / F.sum("weight").over(onwards))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
        .select("key", "source", "turn", "source_size", "target")
    )


def _running(
    rows: DataFrame, bucket: str, order: list[str | Column], sums: dict[str, str], facts: DataFrame | None = None
) -> DataFrame:
    """Adds, per key, the sums over all rows before each row in the order of
    (bucket, order), and the key's `facts`. Buckets are summed apart, so a key
    with many rows is split."""
    totals = rows.groupBy("key", bucket).agg(*(F.sum(v).alias(f"{n}_of") for n, v in sums.items()))
    earlier = Window.partitionBy("key").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("key", bucket, *(F.coalesce(F.sum(f"{n}_of").over(earlier), F.lit(0)).alias(f"{n}_base") for n in sums))
    if facts is not None:
        base = base.join(facts, "key")
    inside = Window.partitionBy("key", bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumns({n: F.coalesce(F.sum(v).over(inside), F.lit(0)) for n, v in sums.items()})
        .join(base, ["key", bucket])
        .withColumns({n: F.col(n) + F.col(f"{n}_base") for n in sums})
        .drop(*(f"{n}_base" for n in sums))
    )


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: slot, key, nth (of its source, from 0) and block_size.

    The number of slots is a power of two, so the points are evenly spaced and
    a source gets its share of slots to within one, at least one if it has a
    target. Point g is reached by slot g with its bits reversed.
    """
    need = F.when(F.col("words") > 0, F.greatest(F.lit(1.0), F.col("words") / block_words)).otherwise(0.0)
    rows = targets.withColumn("words", F.round("target").cast("long")).withColumn("need", need)
    total = rows.agg(F.sum("need")).first()[0] or 0.0
    bits = max(1, ceil(total) - 1).bit_length()
    points = 1 << bits
    so_far = Window.orderBy("turn")
    edge = lambda x: F.least(F.ceil(x * (points / max(total, 1.0))), F.lit(points))
    end = F.sum("need").over(so_far)
    spans = rows.withColumns({"low": edge(end - F.col("need")), "high": edge(end)}).where("high > low")
    pieces = spans.select(
        "key",
        F.ceil(F.col("words") / (F.col("high") - F.col("low"))).alias("block_size"),
        "high",
        F.explode(F.sequence("low", F.col("high") - 1, F.lit(POINTS_AT_ONCE))).alias("from"),
    ).repartition("key", "from")
    slots = pieces.select(
        "key",
        "block_size",
        F.explode(F.sequence("from", F.least(F.col("from") + POINTS_AT_ONCE, "high") - 1)).alias("point"),
    )
    reverse = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    slots = slots.select("key", "block_size", reverse.alias("slot"), F.lit(1).alias("one"))
    slots = slots.withColumn("stretch", F.floor(F.col("slot") / POINTS_AT_ONCE))
    return _running(slots, "stretch", ["slot"], {"nth": "one"}).select("slot", "key", "nth", "block_size")


def _sized(docs: DataFrame, *more: str | Column) -> DataFrame:
    return docs.select(
        "doc_id", "source", _source_key().alias("key"), word_count().alias("size"),
        F.xxhash64("doc_id", "text").alias("place"), F.lit(1).alias("one"), *more,
    )


def _placed(sized: DataFrame, buckets: int, facts: DataFrame | None = None) -> DataFrame:
    """Each document's start in its source's shuffled stream, and its number there."""
    rows = sized.withColumn("bucket", F.pmod(F.xxhash64("place"), F.lit(buckets)))
    return _running(rows, "bucket", ["place", "size", "doc_id"], {"start": "size", "number": "one"}, facts)


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Plans the mix of all documents (doc_id, text, source) without their texts.

    One row for each slot and document in it: slot, doc_id, source, key, bucket,
    number (the document's place in its source), size, source_size, target,
    repeat (0 for the first time round), words taken there. Documents that the
    mix leaves out have one row with a null slot and 0 words. Repeated rows are
    documents of their own; running it again gives the same mix.
    """
    checkpoint_root(docs.sparkSession)
    sized = _sized(docs).checkpoint()
    buckets = max(LEAST_BUCKETS, -(-sized.count() // BUCKET_ROWS))
    targets = source_targets(sized, weights).checkpoint()  # a row for each source
    slots = schedule(targets)
    blocks = slots.groupBy("key").agg(F.max("block_size").alias("block_size"))
    repeats = F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)))
    per_source = targets.drop("source").join(blocks, "key", "left")
    begin = F.col("start") + F.col("repeat") * F.col("source_size")
    rows = (
        _placed(sized, buckets, per_source)
        .withColumn("repeat", repeats)
        .withColumns({"begin": begin, "end": F.least(begin + F.col("size"), F.round("target").cast("long"))})
        .where("end > begin OR repeat = 0")
        .withColumn("nth", F.when(F.col("end") > F.col("begin"), F.sequence(
            F.floor(F.col("begin") / F.col("block_size")), F.floor((F.col("end") - 1) / F.col("block_size")))))
        .withColumn("nth", F.explode_outer("nth"))
    )
    low = F.greatest("begin", F.col("nth") * F.col("block_size"))
    high = F.least("end", (F.col("nth") + 1) * F.col("block_size"))
    return rows.withColumn("words", F.when(F.col("nth").isNotNull(), high - low).otherwise(0)).join(
        slots.select("key", "nth", "slot"), ["key", "nth"], "left"
    ).select("slot", "doc_id", "source", "key", "bucket", "number", "size", "source_size", "target", "repeat", "words")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The documents in the order of the mix, with their own columns only.

    A document comes whole each time the mix takes any of its words, so a
    source passes its target by less than one document. Documents without
    words fill no slot and are left out.
    """
    plan = mix(docs, weights).where("slot IS NOT NULL")
    first = plan.groupBy("key", "bucket", "number", "repeat").agg(F.min("slot").alias("slot")).checkpoint()
    buckets = max(LEAST_BUCKETS, -(-docs.count() // BUCKET_ROWS))
    rows = _placed(_sized(docs, F.struct(*docs.columns).alias("doc")), buckets).select("key", "bucket", "number", "doc")
    return rows.join(first, ["key", "bucket", "number"]).orderBy("slot", "number").select("doc.*")


def taken_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all documents takes from each of them."""
    plan = mix(read(spark, folder, "documents"))
    return (
        plan.groupBy("doc_id", "key", "number", "size", "source_size", "target")
        .agg(F.sum("words").alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )
