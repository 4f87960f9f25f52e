"""A quality classifier by compression.

Two zstandard dictionaries are trained, one on good and one on bad labelled
text. A text that a dictionary knows compresses better with it. The difference
of the two compressed sizes per byte, put through a fitted logistic curve, is
the score: the likelihood that the text is good.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwindows.llm.tables import read

#: Texts are compressed in blocks of so many bytes, so that in a long text the
#: dictionary counts as much at the end as at the start.
BLOCK = 1024
DICTIONARY_BYTES = 110_000
#: Training takes at most so many labelled texts of each class, each of them whole.
TEXTS_PER_CLASS = 3000


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and the logistic curve over the size difference."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def scores(self, texts: Iterable[str | None]) -> list[float]:
        pair = _compressor(self.good), _compressor(self.bad)
        return [_logistic(self.slope * _difference(t, *pair) + self.offset) for t in texts]


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


@functools.lru_cache(maxsize=16)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=3, write_content_size=False)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, level=3, write_content_size=False)


def _difference(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """How many bytes more a byte of the text takes with the bad dictionary."""
    data = (text or "").encode("utf-8", "replace")
    more = 0
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK]
        more += len(bad.compress(block)) - len(good.compress(block))
    return more / max(1, len(data))


def _dictionary(texts: list[str]) -> bytes:
    pieces = [b[i : i + BLOCK] for t in texts if (b := t.encode("utf-8", "replace")) for i in range(0, len(b), BLOCK)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to train on: the text itself serves
        return b"".join(pieces)[:DICTIONARY_BYTES]


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of y on x by Newton steps, with a weak prior on the slope."""
    scale = float(x.std()) or 1.0
    z = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    prior = np.diag([0.01, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + prior, z.T @ (y - p) - prior @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def fit(good: list[str], bad: list[str]) -> CompressionModel:
    """A model from labelled texts.

    The curve is fitted on texts that the dictionaries have not seen: each half
    is measured with the dictionaries of the other. With no text of one class
    there is nothing to tell apart, and all scores are that class's share.
    """
    if not good or not bad:
        return CompressionModel(b"", b"", 0.0, 5.0 if good else -5.0 if bad else 0.0)
    x, y = [], []
    for half in (0, 1):
        pair = [_compressor(_dictionary(t[half::2])) for t in (good, bad)]
        for label, texts in ((1, good), (0, bad)):
            x += [_difference(t, *pair) for t in texts[1 - half :: 2]]
            y += [label] * len(texts[1 - half :: 2])
    slope, offset = _curve(np.array(x), np.array(y, dtype=float))
    return CompressionModel(_dictionary(good), _dictionary(bad), slope, offset)


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept out of training: one in three, by its id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """Fits a model on a bounded sample of the labelled documents not held out.

    Takes the whole texts of up to TEXTS_PER_CLASS documents of each class, chosen by
    a hash of the id. The ids are chosen first, so only these texts are fetched.
    """
    marks = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = marks.where(~held_out("doc_id")).join(docs.select("doc_id"), "doc_id", "left_semi").withColumn("place", F.xxhash64("doc_id"))
    chosen = known.where("quality = 1").orderBy("place", "doc_id").limit(TEXTS_PER_CLASS)
    chosen = chosen.union(known.where("quality = 0").orderBy("place", "doc_id").limit(TEXTS_PER_CLASS))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "quality", "place")), "doc_id")
    rows = texts.where(F.length("text") > 0).groupBy("doc_id", "quality", "place").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda r: (r.place, r.text))
    return fit([r.text for r in rows if r.quality == 1], [r.text for r in rows if r.quality == 0])


def add_scores(docs: DataFrame, model: CompressionModel, text: str = "text", score: str = "score") -> DataFrame:
    """Adds the score of every whole text, from 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of DICTIONARY_BYTES

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts), dtype="float64")

    return docs.withColumn(score, scores(F.col(text)))


def keep_good(docs: DataFrame, labels: DataFrame, at_least: float = 0.5) -> DataFrame:
    """The documents scored `at_least` that much, with their own columns only."""
    names = docs.columns
    model = fit_on_labels(docs, labels)
    rows = docs.select(F.struct(*names).alias("doc"), F.col("text").alias("text"))
    return add_scores(rows, model).where(F.col("score") >= at_least).select("doc.*")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document, learning from the labels of those not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read(spark, folder, "labels"))
    return add_scores(docs, model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
