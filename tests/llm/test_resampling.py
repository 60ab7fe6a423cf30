"""Importance resampling against a plain version, on whole texts and odd ones."""

from __future__ import annotations

import hashlib
import math
import re
from zlib import crc32

from crashlens.llm.resampling import batch_buckets, resample

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_runs(text: str | None) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORDS.findall(lower)
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_resample(docs: list[tuple], target: list, percent: int, least: int) -> list[tuple]:
    found = [(i, *plain_runs(t)) for i, t in docs]
    own, wanted = [0] * 10_000, [0] * 10_000
    for _, _, runs in found:
        for r in runs:
            own[r] += 1
    for t in target:
        for r in plain_runs(t)[1]:
            wanted[r] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(own) + 10_000) / ((s + 1) * (sum(wanted) + 10_000)))) for s, t in zip(own, wanted)]
    rows, able = [], []
    for i, n, runs in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[r] for r in runs)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append((i, len(runs), weight, score))
        if n >= least:
            able.append((-score, i))
    rank = {i: k for k, (_, i) in enumerate(sorted(able)[:percent * len(able) // 100], 1)}
    return sorted((*r, rank.get(r[0])) for r in rows)


def test_runs_of_odd_texts():
    texts = ["", "  ", "One", "two WORDS", "É é Ünï x 　", "a-b_c\x7fd 9,9", "x" * 70_000 + " tail", "a a a a", "\x85 \x1f"]
    counts, runs = batch_buckets(texts, 10_000)
    for text, count, data in zip(texts, counts, runs):
        n, want = plain_runs(text)
        assert count == n
        assert sorted(int.from_bytes(data[i:i + 2], "little") for i in range(0, len(data), 2)) == sorted(want)


def test_equal_to_plain_version(spark):
    """Texts and target are made up; every third text repeats, some are NULL or empty."""
    docs = [(i, None if i % 50 == 7 else " ".join(f"w{(i % 3 + 1) * j % 37}" for j in range(i % 60))) for i in range(300)]
    target = ["w1 w2 w3 w4 w5", None, "W7, w14; w21"]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, rank string").repartition(5)
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    assert sorted(tuple(r) for r in got.collect()) == plain_resample(docs, target, 20, 20)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resample(none, some).count() == 0
    assert [tuple(r)[:2] for r in resample(some, none).collect()] == [(1, 6)]
