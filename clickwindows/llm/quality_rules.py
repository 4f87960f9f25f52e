"""Quality rules: counts of simple faults and the perplexity of a text.

Spark counts the character n-grams of all documents by language and smooths
them by modified Kneser-Ney. The model is a set of sorted arrays of n-grams with
their probabilities, in which tasks look up the n-grams of their texts. A
document is kept if it passes the base rules and its perplexity lies in its
language's band: text far above it is no language, text far below it repeats
itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwindows.llm.tables import read
from clickwindows.session import checkpoint_root

#: Characters in an n-gram. Each takes so many bits of its number; characters
#: beyond U+0FFF share the places of others.
ORDER = 5
CHAR_BITS = 12
CHAR_MASK = (1 << CHAR_BITS) - 1
#: Characters counted or scored together.
CHARS_AT_ONCE = 1 << 20
#: A task passes its counts on when it holds so many n-grams.
HELD_NGRAMS = 1 << 21
#: A model of up to so many n-grams (12 bytes each) is sent to every worker. A
#: larger one stays a table that the documents' n-grams are joined with.
SENT_NGRAMS = 1 << 23
#: The band reaches so many spreads below and above the language's median
#: log-perplexity per word. A spread is the distance to the quartile, and at least LEAST_SPREAD.
SPREADS = 12.0
LEAST_SPREAD = 0.15

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
LEAST_WORDS = 50
REPEATED_PERCENT = 50
MEASURES = "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long>"


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated
    runs of three, of one text."""
    text = text or ""
    words = text.encode().split()
    lines = Counter(line for line in text.split("\n") if line.strip(SPACES))
    runs = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(runs)
    repeated = set()
    if len(counts) < len(runs):
        for i, run in enumerate(runs):
            if counts[run] > 1:
                repeated.update((i, i + 1, i + 2))
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        sum(lines.values()) - len(lines),
        len(repeated),
    )


def ngrams(texts: Iterable[str]) -> np.ndarray:
    """The n-grams that end at each character of the texts, as numbers; a text starts after line breaks."""
    start = "\n" * (ORDER - 1)
    joined = start + start.join(texts)
    chars = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    chars = (chars ^ chars >> CHAR_BITS) & CHAR_MASK
    out = np.zeros(len(chars) - ORDER + 1, dtype=np.int64)
    for i in range(ORDER):
        out = out << CHAR_BITS | chars[i : i + len(out)]
    return out


def _own(lengths: np.ndarray) -> np.ndarray:
    """Which n-grams of joined texts end at a character of a text, not at the start of the next."""
    keep = np.ones(int(lengths.sum()) + (ORDER - 1) * (len(lengths) - 1), dtype=bool)
    gaps = np.cumsum(lengths[:-1] + ORDER - 1)
    keep[(gaps[:, None] - np.arange(1, ORDER)).ravel()] = False
    return keep


def _slices(frame: pd.DataFrame) -> Iterator[tuple[str, pd.DataFrame, np.ndarray]]:
    """The rows with text by language, in parts of about CHARS_AT_ONCE, with their n-grams."""
    frame = frame[frame.text.str.len() > 0]
    size = frame.text.str.len().groupby(frame.lang).cumsum() // CHARS_AT_ONCE
    for (lang, _), part in frame.groupby([frame.lang, size]):
        yield lang, part, ngrams(part.text)[_own(part.text.str.len().to_numpy())]


def ngram_counts(docs: DataFrame) -> DataFrame:
    """How often each n-gram occurs in all texts of a language: lang, ngram, n.

    Tasks add up their own counts first, so that a frequent n-gram leaves each but a few times.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang, _, found in _slices(batch):
                new = np.unique(found, return_counts=True)
                if lang in held:
                    both, at = np.unique(np.concatenate([held[lang][0], new[0]]), return_inverse=True)
                    new = both, np.bincount(at, np.concatenate([held[lang][1], new[1]])).astype(np.int64)
                held[lang] = new
            if sum(len(k) for k, _ in held.values()) > HELD_NGRAMS:
                yield from (pd.DataFrame({"lang": lang, "ngram": k, "n": n}) for lang, (k, n) in held.items())
                held = {}
        yield from (pd.DataFrame({"lang": lang, "ngram": k, "n": n}) for lang, (k, n) in held.items())

    return docs.select("lang", "text").mapInPandas(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> DataFrame:
    """What is taken off counts of 1, 2 and more in each language: lang, d1, d2, d3."""
    seen = [F.sum((F.col("n") == i).cast("double")).alias(f"n{i}") for i in range(1, 5)]
    y = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))
    usual = lambda i: F.lit(i) - (i + 1) * y * F.try_divide(F.col(f"n{i + 1}"), F.col(f"n{i}"))
    # Where too few rare n-grams tell, half of what may be taken off is.
    taken = lambda i: F.when((F.col("n1") > 0) & (usual(i) > 0), usual(i)).otherwise(i / 2)
    return counts.groupBy("lang").agg(*seen).select("lang", *(taken(i).alias(f"d{i}") for i in (1, 2, 3)))


def fit(counts: DataFrame) -> DataFrame:
    """The modified Kneser-Ney model of n-gram counts: lang, ngram, log_p.

    Shorter n-grams count by the number of different characters before them. The
    probability of a character after its context mixes what is left of its count
    with its probability after the context without the first character.

    Each probability leaves out one occurrence, the one that is scored: a text is not
    expected because it was itself counted.
    """
    checkpoint_root(counts.sparkSession)
    levels = [counts.checkpoint()]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("ngram").bitwiseAND((1 << CHAR_BITS * order) - 1).alias("ngram")
        levels.append(levels[-1].select("lang", shorter).groupBy("lang", "ngram").agg(F.count("*").alias("n")).checkpoint())
    # Every character is equally likely without any context; one place is for unseen ones.
    lower = levels[-1].groupBy("lang").agg((1 / (F.count("*") + 1)).alias("lower_p"))
    lower = lower.select("lang", F.lit(0).cast("long").alias("shorter"), "lower_p", F.col("lower_p").alias("lower_q"))
    for order, level in enumerate(reversed(levels), 1):
        taken = lambda n: F.when(n == 0, 0.0).when(n == 1, F.col("d1")).when(n == 2, F.col("d2")).otherwise(F.col("d3"))
        rows = level.join(F.broadcast(_discounts(level)), "lang").select(  # one row per language
            "lang", "ngram", "n", taken(F.col("n")).alias("off"), taken(F.col("n") - 1).alias("off_without"),
            F.shiftright("ngram", CHAR_BITS).alias("context"),
            F.col("ngram").bitwiseAND((1 << CHAR_BITS * (order - 1)) - 1).alias("shorter"),
        )
        contexts = rows.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("off").alias("freed"))
        p = (F.col("n") - F.col("off") + F.col("freed") * F.col("lower_p")) / F.col("total")
        # The same without one occurrence, which was the only one if n is 1.
        below = F.when(F.col("n") == 1, F.col("lower_q")).otherwise(F.col("lower_p"))
        left = F.col("n") - 1 - F.col("off_without") + (F.col("freed") - F.col("off") + F.col("off_without")) * below
        q = F.when(F.col("total") == 1, below).otherwise(F.try_divide(left, F.col("total") - 1))
        smoothed = rows.join(contexts, ["lang", "context"]).join(lower, ["lang", "shorter"]).select("lang", "ngram", p.alias("p"), q.alias("q"))
        smoothed = smoothed.checkpoint()  # a plan for each level, not one of them all
        lower = smoothed.select("lang", F.col("ngram").alias("shorter"), F.col("p").alias("lower_p"), F.col("q").alias("lower_q"))
    return smoothed.select("lang", "ngram", F.ln("q").cast("float").alias("log_p"))


@dataclass(frozen=True)
class SortedNgrams:
    """For each language its n-grams in order and their log-probabilities."""

    arrays: dict[str, tuple[np.ndarray, np.ndarray]]

    def log_p(self, lang: str, found: np.ndarray) -> np.ndarray:
        known, log_p = self.arrays[lang]
        return log_p[np.searchsorted(known, found)]


def _sorted_ngrams(model: DataFrame) -> SortedNgrams:
    """The arrays of a model of at most SENT_NGRAMS n-grams."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                yield pd.DataFrame({"lang": [lang], "ngrams": [rows.ngram.to_numpy().tobytes()], "log_p": [rows.log_p.to_numpy().tobytes()]})

    parts: dict[str, list] = {}
    for r in model.mapInPandas(packed, "lang string, ngrams binary, log_p binary").toLocalIterator():
        parts.setdefault(r.lang, []).append((np.frombuffer(r.ngrams, np.int64), np.frombuffer(r.log_p, np.float32)))
    arrays = {}
    for lang, own in parts.items():
        known, log_p = (np.concatenate(x) for x in zip(*own, strict=True))
        order = np.argsort(known)
        arrays[lang] = known[order], log_p[order]
    return SortedNgrams(arrays)


def _looked_up(docs: DataFrame, model: SortedNgrams) -> DataFrame:
    """Adds the surprise of texts, with the model's arrays in every worker."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for lang, text in batches:
            out = pd.Series(np.nan, index=text.index)
            for name, part, found in _slices(pd.DataFrame({"lang": lang, "text": text})):
                lengths = part.text.str.len().to_numpy()
                sums = np.add.reduceat(shared.value.log_p(name, found).astype(float), np.cumsum(lengths) - lengths)
                out[part.index] = -sums
            yield out

    return docs.withColumn("surprise", F.nanvl(score("lang", "text"), F.lit(None).cast("double")))


def _joined(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Adds the surprise of texts by joining their n-grams with the model's table."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, part, found in _slices(batch):
                lengths = part.text.str.len().to_numpy()
                for text_hash, own in zip(part.text_hash, np.split(found, np.cumsum(lengths)[:-1]), strict=True):
                    known, n = np.unique(own, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "text_hash": text_hash, "ngram": known, "n": n})

    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    texts = hashed.select("lang", "text", "text_hash")
    found = texts.mapInPandas(count, "lang string, text_hash long, ngram long, n long").join(model, ["lang", "ngram"])
    mean = -F.sum(F.col("n") * F.col("log_p").cast("double")) / F.sum("n")  # the same however often a text occurs
    scores = found.groupBy("lang", "text_hash").agg(mean.alias("mean"))
    surprise = F.col("mean") * F.length("text")
    return hashed.join(scores, ["lang", "text_hash"], "left").withColumn("surprise", surprise).drop("text_hash", "mean")


def add_surprise(docs: DataFrame) -> DataFrame:
    """Adds to documents with lang and text the surprise of each text: the
    negative log of its probability by a model of them all.

    It is null for a text without characters.
    """
    model = fit(ngram_counts(docs))
    if model.count() <= SENT_NGRAMS:
        return _looked_up(docs, _sorted_ngrams(model))
    return _joined(docs, model)


def bands(scored: DataFrame) -> DataFrame:
    """The lowest and highest log-perplexity that passes in each language: lang, low, high.

    Equal texts count once.
    """
    once = scored.groupBy("lang", "text_hash").agg(F.first("log_perplexity").alias("x"))
    quartiles = once.groupBy("lang").agg(F.percentile_approx("x", [0.25, 0.5, 0.75], 10_000).alias("q"))
    spread = lambda a, b: F.greatest(F.col("q")[b] - F.col("q")[a], F.lit(LEAST_SPREAD))
    middle = F.col("q")[1]
    return quartiles.select("lang", (middle - SPREADS * spread(0, 1)).alias("low"), (middle + SPREADS * spread(1, 2)).alias("high"))


def judge(docs: DataFrame) -> DataFrame:
    """The measures and the verdict of every document: doc_id, lang, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, log_perplexity (per word),
    low, high, base_failed and kept.

    `docs` has doc_id, lang and text; other columns are left out. A null language
    counts as an empty one and a null text as empty. The base rules reject texts of fewer
    than 50 words, and those of which more than half the words are in repeated
    runs of three. Repeated rows stay.
    """
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))

    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measures(t) for t in texts], columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], dtype="int64")

    scored = add_surprise(rows).withColumn("measures", measured("text"))
    per_word = F.when(F.col("measures.n_words") > 0, F.col("surprise") / F.col("measures.n_words"))
    scored = scored.select("doc_id", "lang", F.xxhash64("text").alias("text_hash"), "measures.*", per_word.alias("log_perplexity"))
    scored = scored.withColumn("base_failed", base_failed())
    scored = scored.checkpoint()
    inside = F.col("log_perplexity").between(F.col("low"), F.col("high"))
    return (
        scored.join(F.broadcast(bands(scored.where(~F.col("base_failed")))), "lang", "left")  # one row per language
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .drop("text_hash")
    )


def base_failed() -> Column:
    """Whether the base rules reject a measured text."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The base measures of every document and whether it is kept."""
    judged = judge(read(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity")
