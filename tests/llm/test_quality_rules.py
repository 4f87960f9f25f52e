"""Quality rules against plain versions, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from clickwindows.llm import quality_rules as Q


def plain_surprise(texts):
    """Modified Kneser-Ney over the characters of the texts, each scored as if it had occurred once less."""
    padded = ["\n" * (Q.ORDER - 1) + t for t in texts]
    grams = [t[i - Q.ORDER + 1 : i + 1] for t in padded for i in range(Q.ORDER - 1, len(t))]
    levels = {Q.ORDER: Counter(grams)}
    for n in range(Q.ORDER - 1, 0, -1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])
    discounts, totals, freed = {}, {}, {}
    for n, counts in levels.items():
        c = Counter(counts.values())
        y = c[1] / (c[1] + 2 * c[2]) if c[1] else 0
        usual = [i - (i + 1) * y * c[i + 1] / c[i] if c[1] and c[i] else 0 for i in (1, 2, 3)]
        discounts[n] = [u if u > 0 else i / 2 for i, u in enumerate(usual, 1)]
        totals[n], freed[n] = Counter(), defaultdict(float)
        for g, k in counts.items():
            totals[n][g[:-1]] += k
            freed[n][g[:-1]] += discounts[n][min(k, 3) - 1]

    def p(g, less):
        if not g:
            return 1 / (len(levels[1]) + 1)
        n, k = len(g), levels[len(g)][g]
        off = lambda c: discounts[n][min(c, 3) - 1] if c else 0
        total, rest = totals[n][g[:-1]] - less, freed[n][g[:-1]] - less * (off(k) - off(k - 1))
        below = p(g[1:], less and k == 1)
        return (k - less - off(k - less) + rest * below) / total if total else below

    return [-sum(math.log(p(t[i - Q.ORDER + 1 : i + 1], True)) for i in range(Q.ORDER - 1, len(t))) for t in padded]


def sentences(rng, n, letters):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 4))) for _ in range(n))


@pytest.mark.parametrize("sent", [Q.SENT_NGRAMS, 0])
def test_surprise_is_modified_kneser_ney(spark, monkeypatch, sent):
    monkeypatch.setattr(Q, "SENT_NGRAMS", sent)
    monkeypatch.setattr(Q, "CHARS_AT_ONCE", 500)
    monkeypatch.setattr(Q, "HELD_NGRAMS", 300)
    rng = random.Random(1)
    texts = {lang: [sentences(rng, 40, letters) for _ in range(12)] for lang, letters in (("a", "abcde"), ("", "éßñxy"))}
    texts["a"] += [texts["a"][0], "\n", "q"]
    rows = [(t, lang) for lang, ts in texts.items() for t in [*ts, ""]]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(2)
    found = {(r.lang, r.text): r.surprise for r in Q.add_surprise(docs).collect()}
    for lang, ts in texts.items():
        assert found[lang, ""] is None
        for text, expected in zip(ts, plain_surprise(ts), strict=True):
            assert found[lang, text] == pytest.approx(expected, rel=1e-5)


def test_measures():
    rng = random.Random(2)
    texts = ["", "one", "a b c a b c", "x\n\nx\n \nx \nx", "a b # <|>", "a b a b a b a"]
    texts += ["\n".join(sentences(rng, rng.randint(0, 5), "ab") for _ in range(20)) for _ in range(50)]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)}
        lines = text.split("\n")
        again = sum(line in lines[:i] and re.search(r"[^\x20\x09-\x0D]", line) is not None for i, line in enumerate(lines))
        assert Q.measures(text) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))
    assert Q.measures(None) == (0, 0, 0, 0, 0)


def test_bands_reject_text_that_is_no_language(spark):
    rng = random.Random(7)
    lexicon = {lang: [sentences(rng, 1, letters) for _ in range(300)] for lang, letters in (("a", "abcdefg"), ("b", "uvwxyz"))}
    prose = [(i, " ".join(rng.choices(lexicon["ab"[i % 2]], k=200)), "ab"[i % 2], 1) for i in range(300)]
    noise = [(1000 + i, " ".join("".join(chr(rng.randint(33, 900)) for _ in range(5)) for _ in range(100)), "a", 1) for i in range(3)]
    swapped = [(2000, prose[0][1], "b", 1)]
    base = [(3000, "too short", "a", 1), (3001, "x " * 100, "a", 1), (3002, None, "a", 1), (3003, "", None, 1)]
    docs = spark.createDataFrame(prose + noise + swapped + base, "doc_id long, text string, lang string, low int")
    rows = {r.doc_id: r for r in Q.judge(docs).collect()}
    assert len(rows) == docs.count()
    assert all(rows[i].kept for i in range(300))
    assert not any(rows[i].kept for i in (1000, 1001, 1002, 2000, 3000, 3001, 3002, 3003))
    assert [rows[i].base_failed for i in (1000, 2000, 3000, 3001, 3002, 3003)] == [False, False, True, True, True, True]
    assert Q.judge(docs.limit(0)).collect() == []
