"""The corpus operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwindows.llm import bpe, fingerprints, hosts, main_text, mixing, neighbours, quality, repeats, similarity, warc
from clickwindows.session import new_work_dir

DOCUMENTS = "doc_id long, text string, source string, size string, score double"


def words(rng, n):
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice("xyz") + str(rng.randint(0, 30)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, repeats, an empty text and a null."""
    rng = random.Random(3)
    base = [words(rng, rng.randint(1, 300)) for _ in range(30)]
    near = [" ".join([*t.split()[:-1], "other"]) for t in base if len(t.split()) > 80][:8]
    passage = words(rng, 40)
    shared = [f"{words(rng, 20)} {passage} {words(rng, 20)}" for _ in range(6)]
    return [*base, *base[:5], *near, *shared, "", None, "é ö " * 60, "a" * 700, "one two"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "", "s1", "s2", "é"][i % 5], "x", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def folder(spark, docs):
    path = new_work_dir(spark, "corpus-test")
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def test_tokens_equal_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(bpe.tokenizer_file())
    extra = docs.sparkSession.createDataFrame([(-1, "x<|endoftext|>  don't\n\n 12ab ", None, None, None)], DOCUMENTS)
    rows = bpe.decode_ids(bpe.encode_texts(docs.union(extra))).collect()
    for r in rows:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")
    assert bpe.code_and_decode(docs.union(extra)).select(*docs.columns, "token_ids", "decoded").collect() == rows


def without_earlier_windows(texts):
    """Length, bytes removed and bytes kept of each text, window by window."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - repeats.WINDOW + 1):
            window = data[at : at + repeats.WINDOW]
            if window in seen:
                gone[at : at + repeats.WINDOW] = True
            seen.add(window)
        out.append((len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    return out


def test_repeated_passages(docs, texts):
    expected = dict(enumerate(without_earlier_windows(texts)))
    rows = repeats.mark_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in rows} == expected
    kept = repeats.without_repeats(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, x in expected.items() if not x[1] or x[2].decode("utf-8", "ignore").strip(" ")}


def test_repeats_of_documents_without_an_id(spark):
    rng = random.Random(4)
    passage = words(rng, 40)
    rows = [(None, f"{words(rng, 5 + i % 60)} {passage}") for i in range(1000)] + [(7, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marked = {r.text: (r.doc_id, bytes(r.kept)) for r in repeats.mark_repeats(docs).collect()}
    order = docs.orderBy(F.col("doc_id").isNull(), F.shiftrightunsigned(F.xxhash64("text"), 8)).collect()
    expected = without_earlier_windows(r.text for r in order)
    assert marked == {r.text: (r.doc_id, kept) for r, (_, _, kept) in zip(order, expected, strict=True)}


def test_repeats_are_cut_in_one_python_step(docs):
    plan = repeats.without_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_near_duplicate_classes(docs, texts):
    runs = {i: set(similarity.runs(t).tolist()) for i, t in enumerate(texts)}
    parent = {i: i for i in runs}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in runs:
        for b in range(a):
            if (texts[a] or "") == (texts[b] or "") or runs[a] and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                first, last = sorted((root(a), root(b)))
                parent[last] = first
    expected = {i: root(i) for i in runs}
    assert {r.doc_id: r.class_id for r in similarity.near_duplicate_classes(docs).collect()} == expected
    assert {r.doc_id for r in similarity.one_of_each(docs.union(docs)).collect()} == set(expected.values())
    assert similarity.one_of_each(docs.union(docs)).count() == len(set(expected.values()))


@pytest.mark.parametrize("block_runs", [similarity.BLOCK_RUNS, 60_000])
def test_copies_that_are_only_like_their_original_are_one_class(spark, monkeypatch, block_runs):
    monkeypatch.setattr(similarity, "BLOCK_RUNS", block_runs)
    rng = random.Random(8)
    original = words(rng, 300).split()
    copies = [original]
    for i in range(1000):
        copy = list(original)
        for at in rng.sample(range(4, 296), 5):
            copy[at] = f"edit{i}x{at}"
        copies.append(copy)
    docs = spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(copies)], "doc_id long, text string")
    assert {r.class_id for r in similarity.near_duplicate_classes(docs).collect()} == {0}


@pytest.mark.parametrize("block_texts", [similarity.BLOCK_TEXTS, 25])
def test_links_count_every_text_that_is_alike(spark, monkeypatch, block_texts):
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", block_texts)
    rng = random.Random(5)
    texts = []
    for group, size in enumerate((3, 60)):
        original = words(rng, 200).split()
        for i in range(size):
            copy = list(original)
            for at in rng.sample(range(4, 196), i % 5):
                copy[at] = f"edit{group}x{i}x{at}"
            texts.append(" ".join(copy))
    runs = {t: set(similarity.runs(t).tolist()) for t in texts}
    alike = lambda a, b: a != b and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b])
    expected = {i: sum(alike(t, other) for other in runs) for i, t in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.links for r in similarity.near_duplicate_classes(docs).collect()} == expected


def test_mix_reaches_its_targets(spark, docs, folder):
    rows = mixing.taken_words(spark, folder).collect()
    assert len(rows) == docs.count()
    by_source = defaultdict(list)
    sources = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        assert r.taken <= 3 * r["size"]
        by_source[sources[r.doc_id]].append(r)
    order = sorted((s for s in by_source if s is not None), key=lambda s: s.encode()) + [None]
    room = {s: 3 * sum(r["size"] for r in by_source[s]) for s in order}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    open_, left, target = set(order), float(sum(room.values()) / 3), {}
    while True:  # what is above its limit stops there and the rest is shared again
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > room[s]}
        if not full:
            break
        target |= {s: float(room[s]) for s in full}
        left -= sum(room[s] for s in full)
        open_ -= full
    target |= {s: weight[s] * level for s in open_}
    for s, members in by_source.items():
        assert members[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in members) - target[s]) <= 1
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_fingerprints_estimate_the_similarity(spark, folder, texts):
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, folder).collect()}
    ids, errors = sorted(rows, reverse=True), []
    terms = lambda t: Counter(tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4)))
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, next_text = texts[i] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 2] + next_text[: len(text) // 2]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = terms(text), terms(edited)
        errors.append(rows[i].near_edited - sum((a & b).values()) / sum((a | b).values()))
        assert rows[i].near_next == 1 if text == next_text else rows[i].near_next < 1
    assert abs(np.mean(errors)) < 0.06
    assert rows[0].fingerprint == rows[30].fingerprint  # a copy


def test_fingerprints_tell_similarities_closely(spark):
    rng = random.Random(6)
    pairs = []
    for i in range(200):
        text = [f"w{i}x{rng.random()}" for _ in range(184)]
        pairs.append((i, " ".join(text), " ".join([*text[:164], *(f"{w}y" for w in text[164:])])))
    table = spark.createDataFrame(pairs, "id long, a string, b string")
    a, b = (fingerprints.add_fingerprints(table, ["id"], c).withColumnRenamed("fingerprint", c) for c in "ab")
    found = [r.alike for r in a.join(b, "id").select(fingerprints.likeness("a", "b").alias("alike")).collect()]
    assert np.sqrt(np.mean((np.array(found) - 160 / 200) ** 2)) < 0.07


def test_weights_count_in_long_texts(spark):
    """Of two kinds of terms the one that occurs five times wins five times as often, also among 20,000 terms."""
    kinds = F.explode(F.array(F.lit(1), F.lit(5))).alias("weight")
    rows = spark.range(400).select("id", kinds).select("*", F.explode(F.sequence(F.lit(1), F.lit(10_000))).alias("i"))
    term = F.shiftleft(F.xxhash64("id", "weight", "i"), fingerprints.WEIGHT_BITS).alias("term")
    rows = rows.select("id", "weight", term, F.lit(0).alias("part"), F.ln("weight").alias("log_weight"))
    least = defaultdict(dict)
    for r in rows.groupBy("id", "weight").agg(*fingerprints._draws()).collect():
        least[r.id][r.weight] = np.array(r[2:])
    share = np.mean([x[5] < x[1] for x in least.values()])
    assert share == pytest.approx(5 / 6, abs=0.025)


def test_quality_learns_what_labels_mark(spark):
    rng = random.Random(5)
    texts = [words(rng, 60) if i % 3 else " ".join(f"{w}!!" for w in words(rng, 60).upper().split()) for i in range(600)]
    docs = spark.createDataFrame([(i, t, None, None, 0.1) for i, t in enumerate([*texts, "", None])], DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(5, None)], "doc_id long, quality int")
    scored = quality.add_scores(docs, quality.fit_on_labels(docs, labels), score="found").where(quality.held_out("doc_id")).collect()
    right = [(r.found >= 0.5) == (r.doc_id % 3 > 0) for r in scored if r.doc_id < 600]
    assert np.mean(right) > 0.95 and all(0 <= r.found <= 1 for r in scored)
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()


def test_warc_round_trip(spark):
    html = ["<p>same</p>", "<p>é</p>", "<p>same</p>", None, "", "x" * 300_000, "<p>same</p>"]
    pages = spark.createDataFrame([(i, f"http://h/{i}\r\nx", h) for i, h in enumerate(html)] + [(7, None, "last")], "page_id long, url string, html string")
    rows = {r.record_id: r for r in warc.read_archives(warc.write_archives(pages, new_work_dir(spark, "warc"))).collect()}
    assert len(rows) == 8 and all(r.valid for r in rows.values())
    for i, text in enumerate([*html, "last"]):
        r, data = rows[f"<urn:page:{i}>"], (text or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), warc.base32_sha1(data))
        refers = {0: 6, 2: 6, 3: 4}.get(i)
        assert r.refers_to == (refers and f"<urn:page:{refers}>")
        assert refers or bytes(r.payload) == data


def test_main_text():
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<div class='cookie notice'>We use cookies, and so do others.</div><article><h1>Big  title</h1><p>First &amp; <b>fore</b>most,"
        "\n a text.<p>Second one.<script>var t='</p>'</script></article><aside>More.</aside>"
        "<div id=comments><p>Nice article, thanks a lot for writing it.</p></div><footer>&copy; us</footer></body></html>"
    )
    assert main_text.extract(page) == "Big title First & foremost, a text. Second one."
    assert main_text.extract(None) == main_text.extract("") == main_text.extract("<nav>Home</nav>") == ""


SENTENCES = "<p>One, two, three. Four is long enough, I think.</p>"
ARTICLE = f"<article><h1>Title</h1>{SENTENCES}</article>"


@pytest.mark.parametrize(
    ("page", "lead"),
    [
        (f"<div class=has-sidebar>{ARTICLE}<div class=sidebar>No</div></div>", "Title "),
        (f"<form id=page><div class=nav>No</div>{ARTICLE}</form>", "Title "),
        (f"<form><div class=site-nav>No</div><div>{SENTENCES}</div></form>", ""),
        (f"<header>No</header><article><header><h1>Title</h1></header>{SENTENCES}<footer>No</footer></article>", "Title "),
        (f"<div><h1>Title</h1><p>Lead.</p><div>{SENTENCES}</div></div><div>No</div>", "Title Lead. "),
        (f"<div id=comments><p>No, no.</p></div><main>{SENTENCES}</main><form><p>No, no, no.</p></form>", ""),
    ],
)
def test_main_text_of_common_page_forms(page, lead):
    assert main_text.extract(f"<html><body>{page}</body></html>") == f"{lead}One, two, three. Four is long enough, I think."


def test_main_text_of_deep_pages():
    assert main_text.extract("<article>" + "<b>" * 100_000 + "text" + "</i>" * 100_000) == "text"


def test_main_text_table(spark):
    pages = spark.createDataFrame([(1, ARTICLE, "old"), (2, None, "old")], "page_id long, html string, text string")
    assert [tuple(r) for r in main_text.add_main_text(pages).select("page_id", "text").collect()] == [(1, main_text.extract(ARTICLE)), (2, "")]
    assert main_text.add_main_text(pages.limit(0)).count() == 0


def test_url_rules_and_reputation(spark):
    urls = [None, "no url", "HTTP://A.Example.NET/en/x?y", "http://b.net/", "http://b.net", "http://c.example.com/de/1#a/b", "x://sub.org/fr/"]
    bad, good = (f"http://{h}.example.com/p" for h in ("bad", "good"))
    rows = list(enumerate([*urls, *[bad] * 60, *[good] * 60]))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(u == good)) for i, u in rows if u in (bad, good) and i % 4], "page_id long, good int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge(pages, outcomes).collect()}
    assert len(got) == len(rows)
    assert got[0][:3] == got[1][:3] == ("", "", None)
    assert got[2] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[3] == ("b.net", "/", "net/", "block") and got[4][:3] == ("b.net", "", None)
    assert got[5] == ("c.example.com", "/de/1", "example.com/de/", "block") and got[6][2:] == ("org/fr/", "allow")
    assert {got[i][3] for i, u in rows if u == bad} == {"block"} and {got[i][3] for i, u in rows if u == good} == {"allow"}


@pytest.mark.parametrize(("n", "block_rows"), [(400, 50), (2000, neighbours.BLOCK_ROWS)])
def test_nearest_vectors(spark, monkeypatch, n, block_rows):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(1)
    x = rng.standard_normal((n, 16)).astype(np.float32)
    x[50:60] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(n + 500, None), (n + 501, [0.0] * 16), (n + 502, [float("nan")] * 16), (n + 503, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5).collect()
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, n, 50):
        score = np.round(u @ u[q], 12)
        best = [i for i in np.lexsort((np.arange(n), -score)) if i != q][:5]
        hits += len({r.vec_id for r in found if r.query_id == q} & set(best))
    assert hits >= 0.95 * n / 10
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == [50, 51, 52, 53, 54]


def test_pipeline(spark, docs, texts):
    path = new_work_dir(spark, "pipeline-test")
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 > 0)) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    rows = corpus_pipeline.run(spark, path).collect()
    assert rows and {r.doc_id for r in rows} <= set(range(len(texts)))
    good = {r.doc_id for r in corpus_pipeline.good_documents(spark, docs, path).collect()}
    assert {r.doc_id for r in rows} <= good
    # Copies and shared passages are gone from what is left, apart from repeats that the mix asks for.
    distinct = {r.doc_id: r.text for r in rows}
    assert len(set(distinct.values())) == len(distinct)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for stage in (repeats.without_repeats, similarity.one_of_each, mixing.mixed_documents, lambda d: quality.keep_good(d, labels)):
        assert stage(none).collect() == []
    assert bpe.encode_texts(none).count() == 0
    assert neighbours.nearest(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2).count() == 0
