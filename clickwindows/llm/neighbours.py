"""Nearest vectors by collision counting.

Every vector is projected on many random lines, and each line's values are
sorted. A query opens a window around its own value on every line; a vector in
the window collides with the query. Near vectors collide on more lines. The
windows widen step by step until enough vectors collide often, and those are
compared exactly. Vectors and queries meet in blocks, so no task holds more
than one block of each.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickwindows.llm.tables import read

LINES = 128
#: A vector that shares this part of the lines with a query is a candidate.
COLLIDING = 0.6
#: The windows widen until this part of a block's vectors are candidates.
CANDIDATES = 0.12
#: Half widths of the windows, for vectors of length 1.
WINDOWS = tuple(0.35 * 1.15**i for i in range(14))
BLOCK_ROWS = 4096
QUERY_ROWS = 2048
#: Vectors of a block from which the first window is guessed, and queries counted together.
GUESSING = 128
QUERIES_AT_ONCE = 32
#: Pairs whose exact cosines are worked out together.
PAIRS_AT_ONCE = 1 << 14


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _colliding(parts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For windows (query, line) from part low to part high, on how many lines each vector collides."""
    count = np.zeros((len(low), parts.shape[1]), dtype=np.uint8)
    width = high - low
    for line, own in enumerate(parts):
        # Numbers of 8 bits wrap, so one comparison tests both ends.
        count += ((own - low[:, line, None]) <= width[:, line, None]).view(np.uint8)
    return count


def candidates(vectors: np.ndarray, queries: np.ndarray, k: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query row, vector row) that collide often enough to be compared.

    For every query the windows widen until the candidates are at least k and
    CANDIDATES of all vectors; ties in the last step all count. Widening starts
    from the window that is wide enough for GUESSING of the vectors. Windows
    end at the edges of 256 equal parts of each sorted line.
    """
    lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
    places, at = _unit(vectors) @ lines, _unit(queries) @ lines
    n = len(vectors)
    order = np.argsort(places, axis=0, kind="stable")
    parts = np.empty((LINES, n), dtype=np.uint8)
    np.put_along_axis(parts, order.T, (np.arange(n) * 256 // n).astype(np.uint8)[None], axis=1)
    values = np.take_along_axis(places, order, axis=0).T
    low, high = (np.empty((len(WINDOWS), len(queries), LINES), dtype=np.uint8) for _ in range(2))
    for line in range(LINES):
        for step, half in enumerate(WINDOWS):
            first = np.minimum(np.searchsorted(values[line], at[:, line] - half, "left"), n - 1)
            last = np.searchsorted(values[line], at[:, line] + half, "right") - 1
            low[step, :, line] = first * 256 // n
            high[step, :, line] = np.maximum(first, last) * 256 // n
    enough, often = min(n, max(k, math.ceil(CANDIDATES * n))), COLLIDING * LINES
    few = np.ascontiguousarray(parts[:, :: max(1, n // GUESSING)])
    pairs = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        rows = np.arange(start, min(start + QUERIES_AT_ONCE, len(queries)))
        step = np.full(len(rows), len(WINDOWS) - 1)
        for guess in reversed(range(len(WINDOWS))):
            wide = (_colliding(few, low[guess, rows], high[guess, rows]) >= often).mean(axis=1) >= CANDIDATES
            step[wide] = guess
        while len(rows):
            count = _colliding(parts, low[step, rows], high[step, rows])
            near = count >= often
            last = step == len(WINDOWS) - 1
            lacking = near.sum(axis=1) < enough
            if (last & lacking).any():  # the widest window is too narrow: the most frequent colliders
                least = np.partition(count[last & lacking], n - enough, axis=1)[:, [n - enough]]
                near[last & lacking] = count[last & lacking] >= least
            done = last | ~lacking
            q, v = np.nonzero(near[done])
            pairs.append((rows[done][q], v))
            rows, step = rows[~done], step[~done] + 1
    return tuple(np.concatenate(x) for x in zip(*pairs, strict=True))


def _nearest(block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest vectors of one block for each of its queries."""
    asked = block[block.is_query]
    held = block[~block.is_query]
    out = {"query_id": [], "vec_id": [], "score": []}
    for size in set(held.vector.map(len)) & set(asked.vector.map(len)):
        v, q = held[held.vector.map(len) == size], asked[asked.vector.map(len) == size]
        vectors, queries = (np.stack(x.vector.to_numpy()).astype(np.float64) for x in (v, q))
        ids, query_ids = v.vec_id.to_numpy(), q.vec_id.to_numpy()
        i, j = candidates(vectors, queries, k + 1)
        other = query_ids[i] != ids[j]
        i, j = i[other], j[other]
        length = np.sqrt((queries * queries).sum(axis=1))[i] * np.sqrt((vectors * vectors).sum(axis=1))[j]
        score = np.empty(len(i))
        for start in range(0, len(i), PAIRS_AT_ONCE):
            part = slice(start, start + PAIRS_AT_ONCE)
            score[part] = (queries[i[part]] * vectors[j[part]]).sum(axis=1)
        score /= length
        order = np.lexsort((ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        first = np.r_[True, i[1:] != i[:-1]] if len(i) else np.zeros(0, dtype=bool)
        place = np.arange(len(i)) - np.maximum.accumulate(np.where(first, np.arange(len(i)), 0))
        best = place < k
        out["query_id"].append(query_ids[i[best]])
        out["vec_id"].append(ids[j[best]])
        out["score"].append(score[best])
    return pd.DataFrame({c: np.concatenate(x) if x else [] for c, x in out.items()})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors of largest cosine found for each query, without the query itself.

    Both tables have vec_id and embedding. Vectors that are null, zero or hold
    a null or a value that is not finite take no part; only vectors of equal
    length are compared. Ties go to the smaller vec_id. Where several queries have
    one vec_id, the smallest vector counts. Returns query_id, rank (from 1),
    vec_id and score.
    """
    usable = (
        (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows, asked = (df.select("vec_id", "embedding").where(usable & F.col("vec_id").isNotNull()) for df in (vectors, queries))
    asked = asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    groups = max(1, -(-asked.count() // QUERY_ROWS))
    spread = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    vector = F.col("embedding").alias("vector")
    held = rows.select("vec_id", vector, spread(blocks, 1).alias("block"), every(groups).alias("part"), F.lit(False).alias("is_query"))
    sought = asked.select("vec_id", vector, spread(groups, 2).alias("part"), every(blocks).alias("block"), F.lit(True).alias("is_query"))
    found = held.unionByName(sought).groupBy("block", "part").applyInPandas(
        lambda block: _nearest(block, k), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector, among all vectors."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
