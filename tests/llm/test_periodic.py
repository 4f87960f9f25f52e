"""Periodic runs against a plain search over all periods, on words made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from clickwindows.llm import periodic


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i - start + q >= max(12, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_texts():
    rng = random.Random(4)
    some = lambda n, kinds: [rng.choice("abcdefghijkl"[:kinds]) for _ in range(n)]
    texts = [some(rng.randint(0, 90), rng.choice([1, 2, 3, 12])) for _ in range(150)]
    for period in (1, 2, 3, 5, 6, 7, 11, 12, 16, 33, 100):
        block = [f"w{rng.random()}" for _ in range(period)]
        texts.append([*some(9, 12), *(block * 9)[: rng.randint(2 * period, 9 * period)], *some(9, 12)])
    texts.append(["same"] * 3000)
    texts.append((["a", "b"] * 40 + ["c"]) * 5)
    return [" ".join(t) for t in texts] + ["", None, "x y\x1cz " * 12, " \t one\n\n" * 14]


@pytest.mark.parametrize("boundaries", [2, periodic.TILE_BOUNDARIES])
def test_runs_and_collapsed_texts(spark, monkeypatch, boundaries):
    monkeypatch.setattr(periodic, "TILE_BOUNDARIES", boundaries)
    texts = made_up_texts()
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)] + [(None, texts[-1], "", 2), (None, "a", "", 2), (0, texts[-1], "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    got = periodic.collapse_runs(docs.repartition(3)).collect()
    expected = []
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        gone = {j for s, n, q in runs for j in range(s + q, s + n)}
        expected.append((i, runs, " ".join(w for j, w in enumerate(words) if j not in gone)))
    order = lambda r: (r[0] is None, r[0], r[2])
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=order) == sorted(expected, key=order)


def test_digests_of_texts_without_runs(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b a b a b a b a b a b a")], "doc_id long, text string")
    none, one = sorted(periodic.run_digests(docs).collect())
    assert none[1:6] == (0, None, None, None, None)
    assert one[1:6] == (1, 0, 13, 2, 6500)
    assert periodic.run_digests(docs.limit(0)).collect() == []
