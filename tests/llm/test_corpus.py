"""Near duplicates, mixing, tokenising, chat logs, the quality model and vector search against brute force.

All texts, chat turns and vectors here are made up for the tests.
"""

import base64
import math
import os
import random
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from rivergrid.llm import near_duplicates, queries
from rivergrid.llm.byte_bpe import PATTERN, tokenize
from rivergrid.llm.chat import render_conversations
from rivergrid.llm.dart_minhash import dart_signatures, mix
from rivergrid.llm.mixing import MAX_MEAN, mix_sources
from rivergrid.llm.mixing import _uniform as uniform
from rivergrid.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from rivergrid.llm.queries import rank_file
from rivergrid.llm.vector_search import Page, nearest_by_inner_product

DOCS = "doc_id long, text string, source string"


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def classes_by_brute_force(texts):
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = {i: shingles(t) for i, t in texts.items()}
    for i, j in combinations(texts, 2):
        both = len(sets[i] & sets[j])
        if (texts[i] or "") == (texts[j] or "") or both and both >= 0.8 * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: find(i) for i in texts}


def varied_texts(n, seed=5):
    """Prose with exact copies, copies changed in one to eight words, and chains of small changes."""
    r = random.Random(seed)
    word = lambda: f"w{r.randrange(4000)}"
    texts = [None, "", " ", "few words", "few words", "few  words"]
    while len(texts) < n:
        words = [word() for _ in range(r.randrange(40, 200))]
        for _ in range(r.choice([1, 1, 2, 12])):
            texts.append(" ".join(words))
            for _ in range(r.randrange(0, 9)):
                words[r.randrange(len(words))] = word()
    r.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("block", [128, 4])
def test_classes_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = varied_texts(400)
    docs = spark.createDataFrame([(i, t, "web") for i, t in texts.items()], DOCS)
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == classes_by_brute_force(texts)


def test_one_of_each_class_stays(spark):
    texts = varied_texts(120, seed=6)
    docs = spark.createDataFrame([(i, t, "web") for i, t in texts.items()], DOCS).withColumns({"near_id": F.lit(1), "node": F.lit(2)})
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes_by_brute_force(texts).values()))
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f g", "x"), (None, "a b c d e f g", "x"), (4, "a b c d e f g", "x"), (7, "alone", "x"), (7, "alone", "x")], DOCS)
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [4, 7]


def test_different_texts_of_one_id_all_count(spark):
    long = " ".join(f"w{i}" for i in range(60))
    texts = [(7, "alone"), (7, "another"), (7, "alone"), (7, long), (8, long + " more"), (9, "another one")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS)
    kept = [r.text for r in drop_near_duplicates(docs).collect()]
    assert len(kept) == 4 and {"alone", "another", "another one"} < set(kept)
    classes = near_duplicate_classes(docs).collect()
    assert len(classes) == 6 and len({r.class_id for r in classes}) == 4


def test_signatures_estimate_weighted_similarity():
    elements = mix(np.arange(1, 301, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    r = np.random.default_rng(3)
    a, b = r.uniform(0, 3, 300), r.uniform(0, 3, 300)
    a[:40] = b[-40:] = 0
    k = 4096
    got = dart_signatures(np.tile(elements, 2), np.repeat([0, 1], 300), 3, k, np.concatenate([a, b]))
    assert abs((got[0] == got[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 5 * math.sqrt(0.25 / k)
    assert (got[2] == 0).all()


def test_rare_sources_are_drawn_like_others(spark):
    """Copies equal a plain draw per document: the counts of Poisson variables at the hashed numbers."""
    rows = [(i, f"text {i}", "common") for i in range(3000)] + [(9000, "alone", "rare"), (9001, "a", "few"), (9002, "b", "few")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {(r.doc_id, r.source): (r.n, r.last) for r in mix_sources(docs).groupBy("doc_id", "source").agg(F.count("*").alias("n"), F.max("copy").alias("last")).collect()}
    want = {}
    for source, n in (("common", 3000), ("rare", 1), ("few", 2)):
        rate = len(rows) / 3 / n
        parts = max(math.ceil(rate / MAX_MEAN), 1)
        numbers = docs.where(F.col("source") == source).select("doc_id", *[
            uniform(F.lit(17), F.col("doc_id").cast("string"), F.col("source"), F.lit(p + 1)) for p in range(parts)])
        for doc_id, *drawn in numbers.collect():
            total = 0
            for u in drawn:
                k, p = 0, math.exp(-rate / parts)
                below = p
                while below <= u:
                    k += 1
                    p *= rate / parts / k
                    below += p
                total += k
            if total:
                want[doc_id, source] = (total, total)
    assert got == want and want[9000, "rare"][0] > 800


def test_copies_of_one_document_are_made_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr("rivergrid.llm.mixing.BLOCK", 7)
    docs = spark.createDataFrame([(i, "t", "common") for i in range(2000)] + [(5000, "alone", "rare")], DOCS)
    copies = sorted(r.copy for r in mix_sources(docs).where("source = 'rare'").collect())
    assert copies == list(range(1, len(copies) + 1)) and len(copies) > 800


def test_mixing_balances_sources(spark):
    rows = [(i, f"text {i}", "big" if i % 10 else None if i % 20 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({c: F.lit(0) for c in ("mix_n", "rate", "copy")})
    mixed = mix_sources(docs)
    assert set(mixed.columns) == set(docs.columns)
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(v - 4000 / 3) < 6 * math.sqrt(4000 / 3) for v in n.values()) and len(n) == 3
    assert mixed.groupBy("doc_id").agg((F.max("copy") == F.count("*")).alias("ok")).where("not ok").count() == 0
    assert mixed.exceptAll(mix_sources(docs.repartition(7))).count() == 0
    assert mix_sources(docs.limit(0)).count() == 0


def test_counts_are_poisson(spark):
    """The share of documents with each number of copies is that of the distribution."""
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("s").alias("source"))
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    counts = dict(mix_sources(docs, weights, total=50000).groupBy("doc_id").count().groupBy("count").count().collect())
    for k in range(1, 8):
        p = math.exp(-2.5) * 2.5**k / math.factorial(k)
        assert abs(counts[k] - 20000 * p) < 5 * math.sqrt(20000 * p)


def test_tokens_equal_the_reference_encoder(spark):
    with open(rank_file(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encoder = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(1)
    texts = [None, "", " ", "Hello, world!  it's  fine\n\n", "漢字かな交じり文 🙂🙂", "<|endoftext|>", "a" * 70000, "x1" * 3000, "é" * 200, "\u00a0\u2003 \t\r\n "]
    texts += ["".join(chr(r.choice([r.randrange(32, 127), r.randrange(0xA0, 0x500), 32])) for _ in range(r.randrange(400))) for _ in range(200)]
    texts += ["".join(r.choice("abcdeinrst") for _ in range(n)) for n in range(1, 150)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS).withColumn("token_ids", F.lit(1))
    for row in tokenize(docs, rank_file()).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == encoder.encode_ordinary(text) and row.n_tokens == len(row.token_ids)
        assert bytes(row.decoded) == text.encode()


def test_only_the_longest_snapshot_is_rendered(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "bye")]
    chats = {1: talk[:2], 2: talk, 3: talk[:3], 4: talk, 5: [("user", "hi"), ("assistant", "other")], 6: [("assistant", "hi")]}
    rows = [(c, t, role, text) for c, turns in chats.items() for t, (role, text) in enumerate(turns)] + [(None, 0, "user", "nobody's")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("place", F.lit(1))
    got = {r.conv_id: r for r in render_conversations(turns.repartition(5)).collect()}
    assert {c: (r.n_turns, r.copies) for c, r in got.items()} == {2: (4, 2), 5: (2, 1), 6: (1, 1)}
    assert got[5].text == "<|user|>\nhi<|end|>\n<|assistant|>\nother<|end|>\n"
    assert render_conversations(turns.limit(0)).count() == 0


def test_quality_scores_rank_held_out_labels(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.quality_scores(spark, path)
    rows = scores.where("held_out").join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").select("score", "predicted", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > 0.9
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9
    assert scores.count() == spark.read.parquet(f"{path}/documents.parquet").count()
    assert scores.where("score is null or score < 0 or score > 1").count() == 0


def test_quality_scores_without_labels(spark, tmp_path):
    spark.createDataFrame([(1, None, "s"), (2, "some text", "s")], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert [r.score for r in queries.quality_scores(spark, str(tmp_path)).collect()] == [0.5, 0.5]


def nearest_by_brute_force(vectors, asked, k):
    out = set()
    for q in asked:
        scored = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored)}
    return out


@pytest.mark.parametrize("n, low, high", [(3000, -40, 40), (600, 0, 2), (12, -3, 3)])
def test_nearest_vectors_match_brute_force(spark, n, low, high):
    r = np.random.default_rng(n)
    vectors = {i: r.integers(low, high, 8) for i in range(n)}
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    df = spark.createDataFrame([*rows, (n + 20, None), (None, [1] * 8)], "vec_id long, vector array<long>")
    got = {tuple(x) for x in nearest_by_inner_product(df, df.where("vec_id % 20 = 0"), 20).collect()}
    assert got == nearest_by_brute_force(vectors, range(0, n, 20), 20)


def test_page_skips_no_result():
    r = np.random.default_rng(8)
    centres = r.normal(0, 60, (20, 6))
    vectors = np.floor(centres[r.integers(0, 20, 4000)] + r.normal(0, 5, (4000, 6)))
    page = Page(np.arange(4000), vectors, float((vectors**2).sum(axis=1).max()))
    query, other, score = page.search(np.arange(50), vectors[:50].copy(), np.full(50, -np.inf), 10)
    want = nearest_by_brute_force(dict(enumerate(vectors)), range(50), 10)
    assert set(zip(query.tolist(), other.tolist(), score.tolist())) == {(q, i, s) for q, _, i, s in want}


def test_null_vectors_take_no_part(spark, tmp_path):
    rows = [(0, [1.0, 0.51]), (1, [0.5, None]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, None), (5, [-0.01, 2.0]), (20, [0.0, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = sorted(tuple(r) for r in queries.nearest_vectors(spark, str(tmp_path)).collect())
    assert got == [(0, 1, 5, -64 + 32 * 128), (0, 2, 20, 0), (20, 1, 0, 0), (20, 2, 5, 0)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_pipeline(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    out = corpus_pipeline.run(spark, path)
    assert out.where("not round_trip or n_tokens = 0").count() == 0
    assert 0 < out.select("doc_id").distinct().count() < docs.count()


def test_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns, name
        assert stage(spark, docs, "").count() == 0, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == 0
