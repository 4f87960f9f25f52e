"""Hard negatives against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwindows.llm import hard_negatives as H


def plain(rows, is_anchor):
    good = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v):
            good[i] = label, np.floor(np.array(v) * 256).astype(int)
    out = []
    for a in filter(is_anchor, good):
        score = {i: int(good[a][1] @ v) for i, (_, v) in good.items() if i != a}
        near = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in near if good[i][0] == good[a][0]][:5]:
            hard = [i for i in near if good[i][0] != good[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, n, i, score[p], score[i]) for n, i in enumerate(hard[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize(("block", "part"), [(H.BLOCK_ROWS, H.PART_ANCHORS), (150, 20)])
def test_equal_to_brute_force(spark, monkeypatch, block, part):
    monkeypatch.setattr(H, "BLOCK_ROWS", block)
    monkeypatch.setattr(H, "PART_ANCHORS", part)
    monkeypatch.setattr(H, "LIST_STEP", 64)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 8))
    x = (centres[rng.integers(0, 12, 700)] + 0.4 * rng.standard_normal((700, 8))).round(2)
    x[100:140] = x[0]  # ties
    x[3] = 0
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(x)]
    odd = [(700, None, [1.0] * 8), (705, 1, None), (710, 1, [None] * 8), (715, 1, [float("nan")] * 8), (720, 1, [float("inf")] * 8), (None, 1, [1.0] * 8)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:50]], "vec_id long, label int, embedding array<double>, score string")
    found = H.hard_negatives(vectors, vectors.where(F.col("vec_id") % 5 == 0))
    assert sorted(map(tuple, found.collect())) == plain(rows + odd, lambda i: i % 5 == 0)


def test_walks_end_early_where_clusters_are_narrow():
    rng = np.random.default_rng(3)
    centres = np.eye(16) * 1000
    vectors = np.floor(np.repeat(centres, 400, axis=0) + rng.standard_normal((6400, 16)) * 5).astype(int)
    order, bounds = H.shared_list(vectors[:30].astype(float), vectors.astype(float))
    assert (bounds > 500).sum() < 1000 and set(order[:400]) == set(range(400))
    scores = vectors[:30] @ vectors[order].T
    assert (scores <= bounds * np.linalg.norm(vectors[:30], axis=1)[:, None]).all()


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert H.hard_negatives(none, none).collect() == []
