"""Exact and near de-duplication against brute force on small tables."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from crashlens.llm import exact_dedup, simhash
from tests.oracle import assert_same

# Made-up rows: white space variants, NULLs, a repeated row and clashing column names.
ROWS = [(1, "a b c", "x"), (2, "ab  c", "x"), (3, "abc", None), (4, "other", "x"), (5, None, "x"), (6, " \n", "x"),
        (7, "same text", "x"), (7, "same text", "x"), (None, "abc", "x"), (8, "A b c", "x")]
SCHEMA = "doc_id long, text string, digest string"


@pytest.mark.parametrize("digest_all", [False, True])
def test_exact_groups(spark, digest_all):
    found = exact_dedup.duplicate_groups(spark.createDataFrame(ROWS, SCHEMA), digest_all=digest_all).collect()
    by_id = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found}
    assert len(found) == len(ROWS)
    assert by_id == {1: (1, 4, True), 2: (1, 4, False), 3: (1, 4, False), None: (1, 4, True),
                     4: (4, 1, True), 5: (6, 2, False), 6: (6, 2, True), 7: (7, 2, True), 8: (8, 1, True)}
    assert all(r.digest for r in found) or not digest_all


def test_dropping_exact_duplicates_keeps_columns(spark):
    left = exact_dedup.drop_exact_duplicates(spark.createDataFrame(ROWS, SCHEMA))
    assert left.columns == ["doc_id", "text", "digest"]
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 4, 6, 7, 7, 8]


def test_exact_query_agrees_with_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same(exact_dedup.run_exact_dedup(spark, folder), folder, exact_dedup.EXACT_DUPLICATES_SQL)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    long = "Ünï " * 50_000
    for text in (None, "", " \n", "One", "one TWO", "a b c", "a b c d E", "a\x0bb\xa0c d\u2003e f g", long):
        assert simhash.text_fingerprint(text and text.encode(), 3) == plain_fingerprint(text)


def test_all_pairs_within_two_bits_share_an_anchor():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2**64, 300, dtype=np.uint64)
    values[0], values[1] = 0, 2**64 - 1
    for value in values:
        bits = rng.choice(64, (40, 2))
        near = np.array([value, *(value ^ (np.uint64(1) << np.uint64(a)) ^ (np.uint64(1) << np.uint64(b)) for a, b in bits),
                         *(value ^ (np.uint64(1) << np.uint64(a)) for a, _ in bits)])
        found, counts = simhash.anchors_of(near)
        sets = [set(s.tolist()) for s in np.split(found, np.cumsum(counts)[:-1])]
        assert all(sets[0] & s for s in sets) and counts.max() <= 33


def test_near_duplicate_components(spark):
    common = " ".join(f"word{i}" for i in range(400))  # made up for the test
    texts = [common, common + " end", "start " + common, None, "", "quite another text", "Quite another  TEXT", "word"]
    rows = [(10 + i, t) for i, t in enumerate(texts)] + [(3, common)]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = {i: i for i in prints}
    for _ in prints:
        expected = {i: min(expected[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    found = simhash.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints


def test_near_dedup_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.drop_near_duplicates(empty).count() == exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_texts_that_share_an_id_are_told_apart(spark):
    long = " ".join(f"word{i}" for i in range(400))  # made up for the test
    docs = spark.createDataFrame([(1, long), (2, long), (2, "quite another text")], "doc_id long, text string")
    for drop in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates):
        assert sorted(map(tuple, drop(docs).collect())) == [(1, long), (2, "quite another text")]
