"""Periodic runs of words in texts.

A run is a stretch of words that repeats itself with a period q: words q apart
are identical. A document is laid out in tiles for each octave of periods
(q from 2^k to 2^(k+1) - 1), with boundaries every 2^k words, so that every run
of the octave crosses one. At a boundary, Z-functions tell for all periods at
once how far the repetition goes to the right and to the left. Tiles know
nothing of each other; their fragments are shuffled by document and period
and stitched together.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

#: A run has at least so many words and at least two periods.
LEAST_WORDS = 12
#: Boundaries in a tile.
TILE_BOUNDARIES = 64
#: Words of different documents that are worked through together.
WORDS_AT_ONCE = 1 << 20
RUN = "struct<start: long, length: long, period: long>"


def z_function(s: list[int]) -> list[int]:
    """For every place of s, how many items from there equal those from its start."""
    n = len(s)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    z[0] = n
    return z


def least_equal(period: int) -> int:
    """How many words in a row must equal the word a period later for a run."""
    return max(period, LEAST_WORDS - period)


def _promising(words: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries and periods at which a few words beside the boundary repeat.

    Of the words in a row that a run needs, half lie on one side of the
    boundary, so no run is missed.
    """
    step = 1 << octave
    probes = min(8, -(-min(map(least_equal, range(step, step + min(step, 8)))) // 2))
    blocks = words.reshape(-1, step)
    at, more = np.nonzero(blocks[:-1, :1] == blocks[1:])
    at, period = at * step, more + step
    ahead, behind = np.ones(len(at), dtype=bool), np.ones(len(at), dtype=bool)
    for i in range(1, probes + 1):
        if i < probes:
            ahead &= words[np.minimum(at + i, len(words) - 1)] == words[np.minimum(at + period + i, len(words) - 1)]
        behind &= (at >= i) & (words[at - i] == words[at + period - i])
    found = ahead | behind
    return at[found], period[found]


def _at_boundary(words: np.ndarray, at: int, octave: int, periods: list[int]) -> Iterator[tuple[int, int, int]]:
    """Stretches around a boundary whose words equal those a period later: period, start, end.

    Takes the periods that no shorter one divides into whole repetitions.
    """
    step = 1 << octave
    reach = max(2 * step, LEAST_WORDS)
    right = words[at : at + 2 * step + reach].tolist()
    ahead = z_function(right)
    furthest = list(accumulate((i + k for i, k in enumerate(ahead[1:], 1)), max))
    left = words[max(0, at - reach) : at][::-1].tolist()
    both = left + [None] + words[at : at + 2 * step][::-1].tolist() + left
    behind = z_function(both) if left else [0] * len(both)
    zero = len(both) - len(left)  # where the words before the boundary start in it
    for period in periods:
        shortest = bisect_left(furthest, period) + 1
        if shortest < period and period % shortest == 0:
            continue
        start, end = at - behind[zero - period], at + ahead[period]
        if end - start >= least_equal(period):
            yield period, start, end


def fragments(words: np.ndarray, octave: int) -> Iterator[tuple[int, int, int]]:
    """The fragments that the tiles of one octave find: period, start, end.

    Negative words are separators, each of them unique. Fragments of one period
    within a tile come as one.
    """
    step = 1 << octave
    blocks = -(-len(words) // step) + 2
    padding = np.arange(blocks * step - len(words)) + np.iinfo(np.int64).min
    words = np.concatenate([words, padding])
    at, period = _promising(words, octave)
    if not len(at):
        return
    starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]).tolist()
    tile, open_ = -1, {}
    for first, last in zip(starts, [*starts[1:], len(at)], strict=True):
        boundary = int(at[first])
        if boundary // (step * TILE_BOUNDARIES) != tile:
            yield from ((q, *x) for q, x in open_.items())
            tile, open_ = boundary // (step * TILE_BOUNDARIES), {}
        for q, start, end in _at_boundary(words, boundary, octave, period[first:last].tolist()):
            if q in open_ and start > open_[q][1]:
                yield q, *open_.pop(q)
            before = open_.get(q, (start, end))
            open_[q] = min(before[0], start), max(before[1], end)
    yield from ((q, *x) for q, x in open_.items())


def split_words(text: str | None) -> list[bytes]:
    """The words of a text: what stands between spaces and the controls U+0009 to U+000D."""
    return (text or "").encode().split()


def _text_fragments(texts: pd.Series) -> pd.DataFrame:
    """Fragments of several texts: row (the text's place), period, start, end."""
    codes: dict[bytes, int] = {}
    documents = [np.array([codes.setdefault(w, len(codes)) for w in split_words(t)], dtype=np.int64) for t in texts]
    out, octave = [], 0
    while rows := [i for i, d in enumerate(documents) if len(d) >= max(LEAST_WORDS, 2 << octave)]:
        joined = np.concatenate([x for i in rows for x in (documents[i], [-1 - i])])
        first = np.cumsum([0, *(len(documents[i]) + 1 for i in rows)])
        for period, start, end in fragments(joined, octave):
            at = int(np.searchsorted(first, start, "right")) - 1
            out.append((rows[at], period, start - int(first[at]), end - int(first[at])))
        octave += 1
    return pd.DataFrame(out, columns=["row", "period", "start", "end"], dtype="int64")


def _slices(texts: pd.Series) -> Iterator[pd.Series]:
    """Parts of a batch with about WORDS_AT_ONCE words each, taking six bytes for a word."""
    size = texts.str.len().fillna(0).cumsum() // (6 * WORDS_AT_ONCE)
    for _, part in texts.groupby(size):
        yield part


def _stitched(found: DataFrame, keys: list[str]) -> DataFrame:
    """Whole runs from fragments that touch or overlap: keys and run."""
    order = Window.partitionBy(*keys, "period").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("start") > before).cast("int"), F.lit(1))
    parts = found.withColumn("opens", opens).withColumn("nth", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = parts.groupBy(*keys, "period", "nth").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start") + F.col("period")
    return runs.select(*keys, F.struct("start", length.alias("length"), "period").alias("run"))


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The periodic runs of every text that has any: the key, text_hash and runs.

    `runs` lists start (a word's number from 0), length and period in words, by
    start and then period. Rows of equal key and text share one result. A null
    text has no words.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _slices(batch.text):
                found = _text_fragments(part)
                rows = batch.loc[part.index].iloc[found.row.to_numpy()].reset_index(drop=True)
                yield pd.concat([rows[["key", "text_hash"]], found[["period", "start", "end"]]], axis=1)

    kind = docs.select(key).schema[0].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), _hash(text).alias("text_hash"), F.col(text).alias("text"))
    found = rows.mapInPandas(find, f"key {kind}, text_hash long, period long, start long, end long")
    runs = _stitched(found, ["key", "text_hash"]).groupBy("key", "text_hash")
    return runs.agg(F.array_sort(F.collect_set("run")).alias("runs")).withColumnRenamed("key", key)


def _hash(text: str | Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


@F.pandas_udf(T.StringType())
def _collapsed(texts: pd.Series, drops: pd.Series) -> pd.Series:
    """The words outside the spans (start, end) to drop, joined by one space."""
    out = []
    for text, spans in zip(texts, drops, strict=True):
        words = split_words(text)
        if spans is not None and len(spans):
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for start, end in spans:
                change[start] += 1
                change[end] -= 1
            words = [w for w, n in zip(words, np.cumsum(change), strict=False) if n == 0]
        out.append(b" ".join(words).decode())
    return pd.Series(out, dtype=object)


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its periodic runs and its text without the repetitions.

    Returns the key, runs (an empty list if there are none) and collapsed: the
    words joined by one space, without those that any run holds after its first
    period. Repeated rows stay; null keys and texts are allowed, and a null text
    counts as empty. Other columns are left out.
    """
    found = periodic_runs(docs, key, text).withColumnRenamed(key, "run_key")
    rows = docs.select(F.col(key), F.col(text).alias("text"), _hash(text).alias("own_hash"))
    both = rows.join(found, F.col(key).eqNullSafe(F.col("run_key")) & (F.col("own_hash") == F.col("text_hash")), "left")
    runs = F.coalesce("runs", F.array().cast(f"array<{RUN}>"))
    drops = F.transform("runs", lambda r: F.array(r.start + r.period, r.start + r.length))
    return both.select(key, runs.alias("runs"), _collapsed("text", drops).alias("collapsed"))


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest one, and digests of
    all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the
    shorter period. exponent_milli is how often the run repeats its period, in
    thousandths. The columns of the longest run are null if there is none.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.floor(-1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
