"""Joining near-duplicate texts by the Jaccard similarity of their word runs.

Every distinct text gets a MinHash signature. Texts that agree in one band of
it meet in a bucket, and all pairs in a bucket are compared, each pair in the
first band that it shares. A pair's signatures are compared piece by piece. As
soon as the posterior probability that the similarity reaches the threshold
falls below a tolerance, the pair is dropped. The rest is verified on the texts
themselves.

The pairs of small buckets are rows. Large buckets are compared part against
part, and only the number of each text's links and those links that join two
classes leave the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickwindows.llm.components import components
from clickwindows.llm.tables import read
from clickwindows.session import checkpoint_root

RUN_WORDS = 5
THRESHOLD = 0.8
#: 26 bands of 5 values: a pair at the threshold shares none with a probability of 3 in 100,000.
BANDS, BAND_VALUES = 26, 5
VALUES = BANDS * BAND_VALUES
#: Buckets of up to so many texts have their pairs as rows.
SMALL = 8
#: Word runs, and texts, in a part of a large bucket.
BLOCK_RUNS, BLOCK_TEXTS = 1 << 20, 1 << 12
LINKS = "a long, b long, links long"
#: Signature values compared at a time, and the chance at which a pair is dropped.
PIECE = 26
TOLERANCE = 1e-4


def runs(text: str | None) -> np.ndarray:
    """Hashes of the distinct runs of five words; a shorter text is one run, an empty one has none."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or "").split()), dtype=np.uint64)
    if not len(words):
        return words
    n = max(1, len(words) - RUN_WORDS + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(min(RUN_WORDS, len(words))):
        out = (out ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The MinHash values of a set of hashes."""
    seeds = np.random.default_rng(11).integers(1, 1 << 63, size=(2, VALUES, 1), dtype=np.uint64)
    least = np.full(VALUES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(hashes), 4096):
        mixed = (hashes[at : at + 4096] ^ seeds[0]) * (seeds[1] | np.uint64(1))
        np.minimum(least, (mixed >> np.uint64(32)).astype(np.uint32).min(axis=1), out=least)
    return least


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """How many values must match after each piece for a pair to stay.

    After m matches in n values the similarity has a Beta(m + 1, n - m + 1)
    posterior, from a uniform prior.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(PIECE, VALUES + 1, PIECE):
        for m in range(n + 1):
            weight = m * np.log(x) + (n - m) * np.log1p(-x)
            weight = np.exp(weight - weight.max())
            if weight[x >= threshold].sum() / weight.sum() >= tolerance:
                out.append(m)
                break
    return out


def _may_reach(a: np.ndarray, b: np.ndarray, least: list[int]) -> np.ndarray:
    """Which pairs of signatures (rows of a and b) are not pruned."""
    open_, matches = np.arange(len(a)), np.zeros(len(a), dtype=int)
    for piece, needed in enumerate(least):
        part = slice(piece * PIECE, (piece + 1) * PIECE)
        matches[open_] += (a[open_, part] == b[open_, part]).sum(axis=1)
        open_ = open_[matches[open_] >= needed]
    out = np.zeros(len(a), dtype=bool)
    out[open_] = True
    return out


def _band_keys(signatures: Iterable[bytes]) -> np.ndarray:
    """A hash of every band's number and values, one row a signature."""
    values = np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, BANDS, BAND_VALUES)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93), (len(values), 1))
    for i in range(BAND_VALUES):
        keys = (keys ^ values[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys


def _shared_buckets(signatures: DataFrame) -> DataFrame:
    """The members of buckets with several texts: bucket, band, node, and n and size of the whole bucket."""

    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = _band_keys(batch.signature).view(np.int64)
            for band in range(BANDS):
                yield pd.DataFrame({"bucket": keys[:, band], "band": band, "node": batch.node, "size": batch["size"]})

    members = signatures.mapInPandas(bands, "bucket long, band int, node long, size long")
    bucket = Window.partitionBy("bucket")
    counted = members.withColumns({"n": F.count("*").over(bucket), "size": F.sum("size").over(bucket)})
    return counted.where("n > 1").checkpoint()


def _pairs(shared: DataFrame) -> DataFrame:
    """All pairs of texts in the small buckets: a, b, and the first band in which they met there."""
    buckets = shared.where(F.col("n") <= SMALL).groupBy("bucket", "band").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    later = lambda i: F.slice("nodes", i + 2, F.lit(SMALL))
    pairs = F.flatten(F.transform("nodes", lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return buckets.select("band", F.explode(pairs).alias("pair")).groupBy("pair.a", "pair.b").agg(F.min("band").alias("band"))


def _compared(rows: pd.DataFrame, threshold: float, least: list[int], every: bool) -> pd.DataFrame:
    """Compares the texts of two parts of a bucket, or those of one part with each other.

    A pair counts in the first band that it shares, so in one bucket only. Gives
    the links of each text as (node, node, links), and as (a, b, 0) those that
    join texts not joined by then. Without `every`, pairs that are joined by
    then are not compared.
    """
    band, i, j = (int(rows[c].iat[0]) for c in ("band", "i", "j"))
    rows = rows.sort_values("part", kind="stable")
    nodes, asking = rows.node.to_numpy(), int((rows.part == i).sum())
    keys = _band_keys(rows.signature)[:, :band]
    values = np.frombuffer(b"".join(rows.signature), np.uint32).reshape(-1, VALUES)
    sets = [np.frombuffer(x, np.uint64) for x in rows.runs]
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    known, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(known), dtype=np.uint8)
    roots, links, joins = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64), []
    for p in range(asking):
        at = np.arange(p + 1 if i == j else asking, len(rows))
        if not every:
            at = at[roots[at] != roots[p]]
        at = at[~(keys[at] == keys[p]).any(axis=1)]
        at = at[_may_reach(np.broadcast_to(values[p], (len(at), VALUES)), values[at], least)]
        if not len(at):
            continue
        ends = np.cumsum(sizes[at])
        begins = ends - sizes[at]
        own = codes[starts[p] : starts[p] + sizes[p]]
        marked[own] = 1
        both = np.add.reduceat(marked[codes[np.arange(ends[-1]) + np.repeat(starts[at] - begins, sizes[at])]], begins, dtype=np.int64)
        marked[own] = 0
        hits = at[both / (sizes[at] + sizes[p] - both) >= threshold]
        links[p] += len(hits)
        links[hits] += 1
        for root, first in zip(*np.unique(roots[hits], return_index=True), strict=True):
            if root != roots[p]:
                joins.append((nodes[p], nodes[hits[first]], 0))
                roots[roots == root] = roots[p]
    linked = links > 0
    out = pd.DataFrame({"a": nodes[linked], "b": nodes[linked], "links": links[linked]})
    return pd.concat([out, pd.DataFrame(joins, columns=["a", "b", "links"]).astype("int64")])


def _in_large_buckets(docs: DataFrame, signatures: DataFrame, shared: DataFrame, threshold: float, least: list[int], every: bool) -> DataFrame:
    """The links between the texts of the large buckets, as `_compared` gives them.

    A bucket is dealt into parts, and each two parts meet in a task of their
    own, so neither the pairs nor a whole bucket are ever held together.
    """
    parts = F.ceil(F.greatest(F.col("size") / BLOCK_RUNS, F.col("n") / BLOCK_TEXTS)).cast("int")
    large = shared.where(F.col("n") > SMALL).select("bucket", "band", "node", parts.alias("parts"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch.node, "runs": [runs(t).tobytes() for t in batch.text]})

    needed = docs.join(large.select("node").distinct(), "node").mapInPandas(sets, "node long, runs binary")
    needed = needed.groupBy("node").agg(F.first("runs").alias("runs")).join(signatures.select("node", "signature"), "node")
    dealt = large.withColumn("part", F.pmod(F.xxhash64("node", "bucket"), "parts").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    dealt = dealt.select("bucket", "band", "node", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    compared = lambda rows: _compared(rows, threshold, least, every)
    return dealt.join(needed, "node").groupBy("bucket", "i", "j").applyInPandas(compared, LINKS)


def links(docs: DataFrame, threshold: float = THRESHOLD, every: bool = True) -> DataFrame:
    """Verified links between distinct texts, in rows of two kinds.

    Rows (a, b, 0) join all texts that a chain of similar pairs connects. Rows
    (a, a, links) add up to the number of texts that a is like; so all similar
    pairs are counted, but not listed, as they grow with the square of a
    group's size. Without `every`, only the joining rows are complete.

    `docs` has node (the text's hash) and text.
    """
    checkpoint_root(docs.sparkSession)
    least = least_matches(threshold, TOLERANCE)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [runs(t) for t in batch.text]
            marks = [signature(h).tobytes() if len(h) else None for h in sets]
            yield pd.DataFrame({"node": batch.node, "size": [len(h) for h in sets], "signature": marks}).dropna()

    signed = docs.mapInPandas(sign, "node long, size long, signature binary").groupBy("node")
    signatures = signed.agg(F.first("size").alias("size"), F.first("signature").alias("signature")).checkpoint()
    shared = _shared_buckets(signatures)

    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c]), np.uint32).reshape(-1, VALUES) for c in ("sa", "sb"))
            # A pair that met in a large bucket before is compared there.
            first = (_band_keys(batch.sa) == _band_keys(batch.sb)).argmax(axis=1) == batch.band.to_numpy()
            yield batch.loc[first & _may_reach(a, b, least), ["a", "b"]]

    side = lambda c: signatures.select(F.col("node").alias(c), F.col("signature").alias(f"s{c}"))
    likely = _pairs(shared).join(side("a"), "a").join(side("b"), "b").mapInPandas(prune, "a long, b long").checkpoint()

    needed = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = docs.join(needed, "node").groupBy("node").agg(F.first("text").alias("text"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[int, np.ndarray] = {}
            out, held = [], 0
            for a, b, ta, tb in zip(batch.a, batch.b, batch.ta, batch.tb, strict=True):
                if held > BLOCK_RUNS:
                    known, held = {}, 0
                for node, text in ((a, ta), (b, tb)):
                    if node not in known:
                        known[node] = runs(text)
                        held += len(known[node])
                both = len(np.intersect1d(known[a], known[b], assume_unique=True))
                out.append(both / (len(known[a]) + len(known[b]) - both))
            found = batch.loc[np.array(out, dtype=float) >= threshold, ["a", "b"]]
            for a, b, n in (("a", "b", 0), ("a", "a", 1), ("b", "b", 1)):
                yield pd.DataFrame({"a": found[a], "b": found[b], "links": n})

    side = lambda c: texts.select(F.col("node").alias(c), F.col("text").alias(f"t{c}"))
    found = likely.join(side("a"), "a").join(side("b"), "b").mapInPandas(verify, LINKS)
    return found.union(_in_large_buckets(docs, signatures, shared, threshold, least, every)).checkpoint()


def _nodes(docs: DataFrame, *more) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.xxhash64(text).alias("node"), *more)


def _classes(docs: DataFrame, threshold: float, every: bool = True) -> DataFrame:
    """For every distinct text: node, root of its class, links (all with `every`), and the smallest doc_id of the class."""
    found = links(_nodes(docs, F.coalesce("text", F.lit("")).alias("text")), threshold, every)
    roots = components(found.select("a", "b"))
    degrees = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    texts = _nodes(docs, "doc_id").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    nodes = (
        texts.join(roots, "node", "left")
        .join(degrees, "node", "left")
        .select("node", F.coalesce("root", "node").alias("root"), F.coalesce("links", F.lit(0)).alias("links"), "first_id")
    )
    least = nodes.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return nodes.join(least, "root").checkpoint()


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The class of every document: doc_id, class_id, links.

    Equal texts are in one class, and so are texts joined by a chain of links
    with a similarity of `threshold` or more. class_id is the smallest doc_id
    of the class; links counts the other texts, copies once, that are like the
    document's own. A null text counts as empty, and texts without words are
    alike only if they are equal. Repeated rows stay.
    """
    classes = _classes(docs, threshold).select("node", "class_id", "links")
    return _nodes(docs, "doc_id").join(classes, "node").select("doc_id", "class_id", "links")


def one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest doc_id, with its own columns only."""
    classes = _classes(docs, threshold, every=False)
    chosen = classes.groupBy("root").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "node")).alias("kept"))
    chosen = chosen.select("kept.node", F.col("kept.first_id").alias("kept_id"))
    rows = _nodes(docs, F.struct(*docs.columns).alias("doc")).join(chosen, "node")
    order = Window.partitionBy("node").orderBy("place")
    same = rows.where(F.col("doc.doc_id").eqNullSafe(F.col("kept_id"))).withColumn("place", F.xxhash64("doc"))
    return same.withColumn("nth", F.row_number().over(order)).where("nth = 1").select("doc.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, folder, "documents").select("doc_id", "text"))
