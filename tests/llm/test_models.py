"""The quality classifier on held-out labels, its model against plain formulas, and exact search."""

from __future__ import annotations

from collections import Counter

import numpy as np

from crashlens.llm import perplexity, top_k
from tests.oracle import assert_same


def plain_probability(texts: list[str], run: list[int]) -> float:
    """Interpolated modified Kneser-Ney by the textbook formulas."""
    order = perplexity.ORDER
    symbols = lambda r: tuple(int(r) >> perplexity.SYMBOL_BITS * i & 4095 for i in reversed(range(order)))
    counts = {order: Counter(symbols(r) for t in texts for r in perplexity.text_runs(t))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])

    def p(gram: tuple) -> float:
        if not gram:
            return 1 / (len(counts[1]) + 1)
        table = counts[len(gram)]
        n = Counter(table.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] + n[2] else 0
        cut = {i: max(0, i - (i + 1) * y * n[i + 1] / n[i] if n[i] else 0) or i / 2 for i in (1, 2, 3)}
        after = {g: c for g, c in table.items() if g[:-1] == gram[:-1]}
        if not after:
            return p(gram[1:])
        weight = sum(cut[min(c, 3)] for c in after.values()) / sum(after.values())
        own = (after[gram] - cut[min(after[gram], 3)]) / sum(after.values()) if gram in after else 0
        return own + weight * p(gram[1:])

    return p(tuple(run))


def test_model_against_formulas(spark):
    texts = ["abracadabra", "a cab", "bad bard", "abba", "cadabra abra", "é 梦"]
    docs = spark.createDataFrame([("xx", t) for t in texts], "lang string, text string")
    model = perplexity.RunModel(perplexity.count_runs(docs).toArrow())
    runs = np.concatenate([perplexity.text_runs(t) for t in ("abra", "zebra", "cab a", "")])
    found = model.probability(runs)
    for run, value in zip(runs, found):
        expected = plain_probability(texts, [int(run) >> perplexity.SYMBOL_BITS * i & 4095 for i in reversed(range(perplexity.ORDER))])
        assert abs(value - expected) < 1e-6 * expected


def test_counted_text_is_scored_as_unseen(spark, monkeypatch):
    """Leaving a text out of the counts gives what a model of the other texts gives."""
    monkeypatch.setattr(perplexity, "_discounts", lambda n: np.array([0, 0.5, 0.7, 0.9]))  # the same for both models
    texts = ["abracadabra", "a cab", "bad bard", "abba", "cadabra abra", "a cab", "xyz"]

    def model(texts):
        docs = spark.createDataFrame([("xx", t) for t in texts], "lang string, text string")
        return perplexity.RunModel(perplexity.count_runs(docs).toArrow())

    whole = model(texts)
    for i in (0, 1, 6):
        runs = perplexity.text_runs(texts[i])
        assert np.isclose(whole.perplexity_unseen(runs), model(texts[:i] + texts[i + 1:]).perplexity(runs))
    assert model(["alone"]).perplexity_unseen(perplexity.text_runs("alone")) is None


def test_small_languages_have_steady_thresholds(spark):
    """Twelve documents, one of them odd, get a threshold between the usual ones and the odd one."""
    usual = [(lang, i, float(np.exp(2 + 0.1 * np.sin(i)))) for lang, n in (("en", 3000), ("fr", 11)) for i in range(n)]
    scored = spark.createDataFrame([(*row, True) for row in [*usual, ("fr", 11, 60.0)]], "lang string, id long, perplexity double, trusted boolean")
    found = dict(perplexity.quality_thresholds(scored).collect())
    assert np.exp(2.09) < found["en"] < found["fr"] < 10


def test_two_trusted_documents_are_enough_for_a_threshold(spark):
    """Whatever their ids, the language's junk is found."""
    for first in range(6):
        rows = [(first, "a good text about the town and its river", "en"), (first + 1, "a good text about the river and its town", "en"),
                (99, "#§$%&/" * 9, "en")]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        judged = perplexity.judge_quality(docs, docs.where("doc_id < 99").select("doc_id")).collect()
        assert {r.doc_id: r.keep for r in judged}[99] is False


def test_classifier_on_held_out_labels(spark, sf001):
    """Only labels of even ids are used; those of odd ids are for the comparison."""
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    judged = perplexity.judge_quality(docs, perplexity.trusted_documents(labels.where("doc_id % 2 = 0")))
    rows = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    kept = {q: np.mean([r.keep for r in rows if r.quality == q]) for q in (0, 1)}
    assert kept[1] > 0.9 and kept[0] < 0.3


def test_classifier_edge_cases(spark):
    rows = [(i, "a good text " * 3, "en") for i in range(40)] + [(50, None, "en"), (51, "", None), (52, "text", "zz"), (53, "text", None),
                                                                  (None, "a good text", "en"), (1, "a good text " * 3, "en"), (54, "#§$%" * 9, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 40").select("doc_id")
    keep = {r.doc_id: r.keep for r in perplexity.judge_quality(docs, trusted).collect()}
    assert [keep[i] for i in (50, 51, 52, 53, 54, 1)] == [False, False, True, True, False, True]
    assert perplexity.judge_quality(docs.limit(0), trusted).count() == 0
    assert perplexity.judge_quality(docs, trusted.limit(0)).where("keep").count() == len(rows) - 2


def test_top_k_agrees_with_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same(top_k.run_exact_top_k(spark, folder), folder, top_k.TOP_K_SQL)


def test_top_k_over_blocks_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-3, 4, 6).tolist() if i % 3 else [1, 2, 0, 0, 0, 1] for i in range(300)}
    vectors |= {300: [], 301: [2**40, -2**21], 302: None, 303: [5] * 9}
    found = top_k.exact_top_k(spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>"), top_k.F.col("vec_id") % 10 == 0, 7)
    expected = []
    for q in range(0, 301, 10):
        dot = lambda v: sum(a * b for a, b in zip(vectors[q], v))
        best = sorted((-dot(v), i) for i, v in vectors.items() if i != q and v is not None)[:7]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected


def test_scaled_components(spark):
    rows = [([0.5, -0.01],), ([float("nan")],), ([None, 1.0],), ([float("inf")],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(top_k.scaled(top_k.F.col("v")).alias("s")).collect()
    assert [r.s for r in found] == [[32, -1], None, None, None, None, []]


def test_every_character_has_its_own_runs():
    characters = [*map(chr, range(1, 0xD800, 7)), "一", "嗿", "\U0001F600", "\U0010FFFF"]
    assert len({perplexity.text_runs(c).tobytes() for c in characters}) == len(set(characters))


def test_an_empty_language_is_not_a_missing_one(spark):
    """Made-up documents: those of the empty language have trusted text, those without a language have none."""
    rows = [(i, "good words of a kind" if i < 8 else "other", "" if i < 10 else None) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = perplexity.judge_quality(docs, spark.createDataFrame([(i,) for i in range(8)], "doc_id long")).collect()
    assert {(r.doc_id, r.lang, r.threshold is None) for r in found} == {(i, lang, lang is None) for i, _, lang in rows}
