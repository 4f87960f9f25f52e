"""Removing repeated passages by a depth-limited radix sort of suffixes.

Suffixes need ordering only through their first WINDOW bytes: groups that are
equal so far are exactly the repeated windows. The passes go from the most
significant digit on, and a digit is the smallest hash of a few bytes within
the window, which equal windows share. Neighbouring windows mostly share it
too, so a pass handles whole stretches of them:

* a stretch whose digit occurs nowhere else is unique and drops out;
* of stretches that are equal in full, all but the first are repeats;
* different stretches with the same digit, and those that may repeat within
  themselves, go on to the next pass, where the digit is longer and the
  stretches are shorter. The last digit is the window.

Bytes are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickwindows.llm.tables import read
from clickwindows.session import checkpoint_root

WINDOW = 100
#: Bytes that the digit of each pass is made of.
DIGITS = (16, 80, WINDOW)
#: The longest stretch of windows handled together: less than a window, and
#: no less than the windows that can share one place of the first digit.
STRETCH = 96
#: Stretches that a worker gathers before it passes them on.
ROWS_AT_ONCE = 200_000
#: Digits travel without so many bits: rows stay small, and equal ones that
#: should differ only cost another look. Whole stretches keep all 64.
DROPPED_BITS = 20
#: Flags in a span: a repeat of a stretch in the same batch; windows that may repeat within.
KNOWN, INNER = 1 << 14, 1 << 15
MARK = (1 << 14) - 1
FACTOR = 0x9E3779B97F4A7C15
#: Documents without an id are placed from here on, each by 56 bits of its text's hash.
NO_ID = (1 << 63) - (1 << 56)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the `width` bytes from each place on, by doubling known widths."""
    h, known, out, done = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), 1, None, 0
    while True:
        if width & known:
            if out is None:
                out = h
            else:
                n = len(data) - done - known + 1
                out = _join(out[:n], h[done : done + n], known)
            done += known
        if known * 2 > width:
            return out
        h = _join(h[:-known], h[known:], known)
        known *= 2


def _join(a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    x = (a ^ (a >> np.uint64(31))) * np.uint64((FACTOR * (2 * width + 1)) & 0xFFFFFFFFFFFFFFFF)
    return x + b


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbours."""
    known = 1
    while known * 2 <= width:
        x, known = np.minimum(x[:-known], x[known:]), known * 2
    return np.minimum(x[: len(x) - (width - known)], x[width - known :]) if known < width else x


def _stretches(data: np.ndarray, digit: int) -> tuple[np.ndarray, ...]:
    """First window, last window and digit of each stretch of windows with one
    digit, and whether windows within the stretch may be equal."""
    hashes = _scrambled(window_hashes(data, digit))
    span = WINDOW - digit + 1
    least = _sliding_least(hashes, span)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    last = np.r_[first[1:], len(least)] - 1
    digits = least[first]
    # A place gives a window its digit if no window around it has a smaller one
    # throughout; equal windows close together need two such places.
    padded = np.r_[np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)]
    places = np.flatnonzero(~_sliding_least(~padded, span) == hashes)
    order = np.argsort(hashes[places], kind="stable")
    value, place = hashes[places][order], places[order]
    close = (value[1:] == value[:-1]) & (np.diff(place) < STRETCH)
    return first, last, digits, np.isin(digits, value[1:][close])


def _scrambled(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _cut(first: np.ndarray, last: np.ndarray, digits: np.ndarray, inner: np.ndarray, longest: int) -> tuple[np.ndarray, ...]:
    """Stretches cut into pieces of up to `longest` windows."""
    pieces = (last - first) // longest + 1
    which = np.repeat(np.arange(len(first)), pieces)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first, last = first[which] + nth * longest, last[which]
    return first, np.minimum(last, first + longest - 1), digits[which], inner[which]


def _within(first: np.ndarray, last: np.ndarray, digits: np.ndarray, inner: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, ...]:
    """The parts of the stretches that lie in the open ranges (rows of first and last window, in order, apart)."""
    low = np.searchsorted(last, open_[:, 0])
    count = np.searchsorted(first, open_[:, 1], "right") - low
    which = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    ranges = np.repeat(open_, count, axis=0)
    return np.maximum(first[which], ranges[:, 0]), np.minimum(last[which], ranges[:, 1]), digits[which], inner[which]


def _around(data: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes that the open windows cover, put together: these bytes, the
    ranges in them, and where each piece starts there and in the text."""
    ends = np.maximum.accumulate(open_[:, 1]) + WINDOW
    new = np.r_[True, open_[1:, 0] > ends[:-1]]
    starts, ends = open_[new, 0], ends[np.r_[new[1:], True]]
    at = np.cumsum(ends - starts) - (ends - starts)
    places = np.arange((ends - starts).sum()) + np.repeat(starts - at, ends - starts)
    return data[places], open_ - (starts - at)[np.cumsum(new) - 1][:, None], at, starts


def _text_mark(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) & MARK


def _pack(first: np.ndarray, last: np.ndarray, mark: int) -> np.ndarray:
    """A range of windows as one number that sorts by its start; the mark tells texts with the same id apart."""
    return (first << 24) | ((last - first) << 16) | mark


def _unpack(spans: np.ndarray | None, mark: int) -> np.ndarray:
    spans = np.sort(np.asarray([] if spans is None else spans, dtype=np.int64))
    spans = np.unique(spans[(spans & MARK) == mark])
    first = spans >> 24
    return np.column_stack([first, first + ((spans >> 16) & 0xFF)])


def _apart(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """The stretches as rows, the known repeats among them with digits of their own."""
    digits, whole, ids, spans, inner = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((spans, ids, whole, digits))
    same = (np.diff(whole[order].view(np.int64)) == 0) & (np.diff(digits[order].view(np.int64)) == 0)
    # Later than the first of its kind; rows of one id and span are not.
    first = np.maximum.accumulate(np.where(np.r_[True, ~same], np.arange(len(order)), 0))
    known = np.zeros(len(order), dtype=bool)
    known[order] = (ids[order] != ids[order][first]) | (spans[order] != spans[order][first])
    digits = np.where(known, _scrambled((spans ^ ids * 31).view(np.uint64)), digits)
    state = np.where(known, KNOWN, np.where(inner, INNER, 0))
    columns = {"digit": digits >> np.uint64(DROPPED_BITS), "whole": np.where(known, 0, whole.view(np.int64)), "id": ids}
    return pd.DataFrame(columns | {"span": spans | state}).astype({"digit": "int64"})


def _units(texts: DataFrame, digit: int, refined: bool) -> DataFrame:
    """The stretches of all texts, or those in their open ranges.

    `whole` is a hash of all bytes of the stretch and `span` its place. Where a batch of texts holds
    the same stretch again, the later ones are known to be repeats; they get a
    digit of their own, so that a frequent passage does not gather in one task.
    """

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, rows = [], 0
            open_ = batch.open if refined else [None] * len(batch)
            for key, text, ranges in zip(batch.id, batch.text, open_, strict=True):
                data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                if len(data) < WINDOW:
                    continue
                mark = _text_mark(text)
                if refined:
                    ranges = _unpack(ranges, mark)
                    if not len(ranges):
                        continue
                    data, ranges, at, starts = _around(data, ranges)
                h = window_hashes(data, WINDOW)
                if digit == WINDOW:
                    length = ranges[:, 1] - ranges[:, 0] + 1
                    first = np.arange(length.sum()) + np.repeat(ranges[:, 0] - np.cumsum(length) + length, length)
                    last, digits, inner = first, _scrambled(h[first]), np.zeros(len(first), dtype=bool)
                else:
                    here = _stretches(data, digit)
                    first, last, digits, inner = _cut(*(_within(*here, ranges) if refined else here), STRETCH)
                whole = _scrambled(h[first] * np.uint64(3) + h[last] * np.uint64(FACTOR) + (last - first).astype(np.uint64))
                if refined:
                    moved = (starts - at)[np.searchsorted(at, first, "right") - 1]
                    first, last = first + moved, last + moved
                found.append((digits, whole, np.full(len(first), key), _pack(first, last, mark), inner & (last > first)))
                rows += len(first)
                if rows >= ROWS_AT_ONCE:
                    yield _apart(found)
                    found, rows = [], 0
            if found:
                yield _apart(found)

    return texts.mapInPandas(stretches, "digit long, whole long, id long, span long")


def _settle(units: DataFrame) -> DataFrame:
    """For every text the stretches found to be repeats, and those left open for the next pass."""
    same, alike = Window.partitionBy("digit", "whole").orderBy("id", "span"), Window.partitionBy("digit")
    flag = lambda bit: F.col("span").bitwiseAND(bit) > 0
    judged = units.withColumns(
        {
            "repeat": flag(KNOWN) | (F.rank().over(same) > 1),
            "differ": flag(INNER) | (F.min("whole").over(alike) != F.max("whole").over(alike)),
        }
    )
    collect = lambda when: F.collect_list(F.when(when, F.col("span")))
    return (
        judged.where("repeat OR differ")
        .groupBy("id")
        .agg(collect(F.col("repeat")).alias("repeats"), collect(~F.col("repeat")).alias("open"))
    )


def mark_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Finds every byte covered by a WINDOW-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further left in the
    same one; strings are compared as they stand in the input, may overlap and
    never cross documents. Adds n_bytes, spans (the maximal repeated runs as
    start and end byte) and kept (the other bytes; with `as_text` their text,
    without characters cut apart). A null text counts as empty. Documents
    without an id come last, in an order of their own by a hash of the text;
    equal ones among them all keep what no other document has.
    Texts that share a doc_id count as one document: of equal strings in them,
    the one that starts further left in its text is earlier. The ids from
    NO_ID on are taken by documents without one.
    """
    checkpoint_root(docs.sparkSession)
    key = F.coalesce("doc_id", F.lit(NO_ID) + F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 8))
    more = [c for c in docs.columns if c not in ("doc_id", "text")]
    texts = docs.select(key.alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    # All columns go through the later passes, so that these and the result share one shuffle of the texts.
    rows = texts if not more else docs.select(key.alias("id"), F.coalesce("text", F.lit("")).alias("text"), F.struct(*more).alias("more"))
    # The first pass ends in a table; the others stay in one plan, in which the texts are shuffled once.
    found = [_settle(_units(texts, DIGITS[0], refined=False)).checkpoint()]
    for digit in DIGITS[1:]:
        open_ = found[-1].where(F.size("open") > 0).select("id", "open")
        found.append(_settle(_units(rows.join(open_, "id"), digit, refined=True)))
    repeats = found[0].select("id", "repeats")
    for later in found[1:]:
        repeats = repeats.union(later.select("id", "repeats"))
    repeats = repeats.where(F.size("repeats") > 0).groupBy("id").agg(F.flatten(F.collect_list("repeats")).alias("repeats"))

    def cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, repeats, strict=True):
            data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
            ranges = _unpack(spans, _text_mark(text or ""))
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(edges, ranges[:, 0], 1)
            np.add.at(edges, ranges[:, 1] + WINDOW, -1)
            gone = np.cumsum(edges[:-1]) > 0
            turns = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8))).reshape(-1, 2)
            kept = data[~gone].tobytes()
            out.append((len(data), [{"start": a, "end": b} for a, b in turns.tolist()], kept.decode("utf-8", "ignore") if as_text else kept))
        return pd.DataFrame(out, columns=["n_bytes", "spans", "kept"])

    # A filter on what a plain function returns would run it again.
    cut = F.pandas_udf(cut, f"n_bytes long, spans array<struct<start: long, end: long>>, kept {'string' if as_text else 'binary'}")
    marked = rows.join(repeats, "id", "left").withColumn("found", cut.asNondeterministic()("text", "repeats"))
    own = {c: F.col("more")[c] for c in more if c not in ("n_bytes", "spans", "kept")}
    own |= {"doc_id": F.when(F.col("id") < NO_ID, F.col("id")), "text": F.col("text")}
    return marked.select(*(own[c].alias(c) for c in docs.columns if c in own), "found.n_bytes", "found.spans", "found.kept")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without their repeated passages, with their own columns only.

    Characters cut apart at the edge of a passage go with it. Documents of
    which nothing but white space is left go as a whole, unless they were empty
    before.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    own = F.struct(F.col("text").isNull().alias("no_text"), *(F.col(c).alias(f"_{c}") for c in rest)).alias("own")
    marked = mark_repeats(docs.select("doc_id", "text", own), as_text=True)
    whole = F.when(~F.col("own.no_text"), F.col("text"))
    rows = marked.withColumn("left", F.when(F.size("spans") == 0, whole).otherwise(F.col("kept")))
    rows = rows.where((F.size("spans") == 0) | (F.trim(F.col("left")) != ""))
    columns = {"doc_id": F.col("doc_id"), "text": F.col("left")} | {c: F.col("own")[f"_{c}"] for c in rest}
    return rows.select(*(columns[c].alias(c) for c in docs.columns))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from every document."""
    marked = mark_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return marked.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
