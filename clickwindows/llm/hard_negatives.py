"""Hard negatives for contrastive training, by lists that anchors share.

A positive of an anchor is one of its nearest vectors of the same label. Hard
negatives are the nearest vectors of other labels whose score lies within a
band below the positive's. Anchors are clustered. For each cluster the vectors
are sorted once by an upper bound of their score with any member, which follows
from the angle to the cluster's centre and the cluster's width. Every member
walks that list from the top and stops as soon as the bound certifies that
nothing further down can enter its result. Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Vectors and anchors that meet in one task.
BLOCK_ROWS = 16_384
PART_ANCHORS = 2048
#: Anchors in a cluster, about, and the steps that find the centres.
CLUSTER_ANCHORS = 32
CENTRE_STEPS = 4
#: Vectors that the members of a cluster take from their list at a time.
LIST_STEP = 1024
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
ASKED = "array<struct<positive_id: long, positive_score: long, low: long, high: long>>"


def _directions(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def clusters(anchors: np.ndarray) -> np.ndarray:
    """The cluster of each anchor, by a few steps of k-means on directions."""
    directions = _directions(anchors)
    n = -(-len(anchors) // CLUSTER_ANCHORS)
    centres = directions[np.linspace(0, len(anchors) - 1, n).astype(int)]
    for _ in range(CENTRE_STEPS):
        own = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, directions)
        centres = _directions(sums)
    return own


def shared_list(members: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the vectors for a cluster, and their falling bounds.

    A bound times a member's length is at least the member's score with that
    vector and all later ones.
    """
    directions = _directions(members)
    centre = _directions(directions.sum(axis=0, keepdims=True))[0]
    angle = lambda x: np.arccos(np.clip(x @ centre, -1, 1))
    width = angle(directions).max()
    length = np.linalg.norm(vectors, axis=1)
    bounds = length * np.cos(np.maximum(0, angle(_directions(vectors)) - width)) + 1e-6 * length
    order = np.argsort(-bounds, kind="stable")
    return order, bounds[order]


def walk(
    anchors: np.ndarray, asked: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int, same: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k best vectors for each question, in parts: question, vector row, score.

    `asked` has one row per question, in order of its anchor: the anchor's row,
    id and label, and the lowest and highest score that count. `same` tells
    whether vectors of the anchor's label are sought or those of other labels.
    """
    own = clusters(anchors)
    lengths = np.linalg.norm(anchors, axis=1)
    exact = lengths.max() * np.linalg.norm(vectors, axis=1).max() < 1 << 53
    kind = np.float64 if exact else np.int64
    anchors, vectors = anchors.astype(kind), vectors.astype(kind)
    row, anchor_id, label, low, high = (asked[c].to_numpy() for c in ("row", "anchor_id", "label", "low", "high"))
    for cluster in range(own.max() + 1):
        questions = np.flatnonzero(own[row] == cluster)
        if not len(questions):
            continue
        order, bounds = shared_list(anchors[np.unique(row[questions])].astype(float), vectors.astype(float))
        best = [np.zeros(0, dtype=np.int64)] * 3
        floor = low[questions].copy()  # what a vector must score to enter the result
        for at in range(0, len(order), LIST_STEP):
            going = bounds[at] * lengths[row[questions]] >= floor
            if not going.any():
                break
            open_ = np.flatnonzero(going)
            asking, part = questions[open_], order[at : at + LIST_STEP]
            members, place = np.unique(row[asking], return_inverse=True)
            scores = (anchors[members] @ vectors[part].T).astype(np.int64)[place]
            hit = (scores >= floor[open_, None]) & (scores <= high[asking, None])
            hit &= ((label[asking, None] == labels[part]) == same) & (anchor_id[asking, None] != ids[part])
            q, v = np.nonzero(hit)
            best = [np.concatenate(x) for x in zip(best, (open_[q], part[v], scores[q, v]), strict=True)]
            best = [x[np.lexsort((ids[best[1]], -best[2], best[0]))] for x in best]
            first = np.searchsorted(best[0], best[0])
            nth = np.arange(len(first)) - first
            full = nth == k - 1
            floor[best[0][full]] = best[2][full]
            best = [x[nth < k] for x in best]
        yield questions[best[0]], best[1], best[2]


def _found(group: pd.DataFrame, k: int, same: bool) -> pd.DataFrame:
    """The best k vectors of a block for each question of its anchors."""
    held, asking = group[group.asked.isna()], group[group.asked.notna()]
    out = []
    for size in set(held.vector.map(len)) & set(asking.vector.map(len)):
        v, a = held[held.vector.map(len) == size], asking[asking.vector.map(len) == size]
        asked = pd.DataFrame(
            [(i, *head, *(q[c] for c in ("positive_id", "positive_score", "low", "high")))
             for i, (*head, questions) in enumerate(zip(a.vec_id, a.label, a.asked, strict=True)) for q in questions],
            columns=["row", "anchor_id", "label", "positive_id", "positive_score", "low", "high"],
        )
        vectors, anchors = (np.stack(x.vector.to_numpy()) for x in (v, a))
        for q, row, score in walk(anchors, asked, v.vec_id.to_numpy(), v.label.to_numpy(), vectors, k, same):
            part = asked.iloc[q][["anchor_id", "positive_id", "positive_score"]].reset_index(drop=True)
            out.append(part.assign(vec_id=v.vec_id.to_numpy()[row], score=score))
    return pd.concat(out) if out else pd.DataFrame(columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def _best(vectors: DataFrame, anchors: DataFrame, k: int, same: bool, blocks: int, parts: int) -> DataFrame:
    """The best k vectors for each question: anchor_id, positive_id, positive_score, rank, vec_id, score.

    Vectors are dealt into blocks and anchors into parts, and each pair of a
    block and a part is one task's work.
    """
    spread = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["vec_id", "label", "vector"]
    held = vectors.select(*columns, F.lit(None).cast(ASKED).alias("asked"), spread(blocks, 1).alias("block"), every(parts).alias("part"))
    asking = anchors.select(*columns, "asked", every(blocks).alias("block"), spread(parts, 2).alias("part"))
    found = held.unionByName(asking).groupBy("block", "part").applyInPandas(
        lambda group: _found(group, k, same), "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the scaled vector of all rows that take part.

    Rows with a null id or label, or with a vector that is null, empty or holds a
    null or a value that is not finite, take none. Of rows with one id the least
    by label and vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    filled = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = vectors.where(filled).select("vec_id", F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For every anchor and each of its `positives` the `negatives` hardest negatives.

    `vectors` has vec_id, label and embedding; `anchors` has the vec_id of those
    vectors that are anchors. Scores are inner products of the vectors after
    scaling, and must fit a 64-bit integer; ties go to the smaller vec_id. A negative has
    another label and a score from `least` to `most` percent of the positive's.
    Only vectors of one length are compared. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.
    """
    rows = usable(vectors)
    asking = rows.join(anchors.select("vec_id").distinct(), "vec_id")
    counts = [df.where(F.col("vec_id").isNotNull()).count() for df in (vectors, anchors)]
    blocks, parts = (max(1, -(-n // size)) for n, size in zip(counts, (BLOCK_ROWS, PART_ANCHORS), strict=True))
    anything = F.array(F.struct(F.lit(None), F.lit(None), F.lit(LEAST), F.lit(MOST))).cast(ASKED)
    near = _best(rows, asking.withColumn("asked", anything), positives, True, blocks, parts)
    share = lambda percent: F.col("score").cast("decimal(20,0)") * percent / 100
    low, high = F.ceil(share(least)).cast("long"), F.floor(share(most)).cast("long")
    question = F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), low.alias("low"), high.alias("high"))
    questions = near.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(question).cast(ASKED).alias("asked"))
    asking = asking.join(questions.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    return _best(rows, asking, negatives, False, blocks, parts).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
