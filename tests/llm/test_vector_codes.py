"""Vector codes against a plain version that compares every part with every entry in each round."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from crashlens.llm.vector_codes import run_vector_codes


def plain_codes(rows: list[tuple]) -> list[tuple]:
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    points = np.array([v for _, v, _ in kept], dtype=np.int64).reshape(len(kept), 4, -1)
    codes, errors, books = [], 0, []
    for p in range(4):
        part, book = points[:, p], points[:256, p].copy()
        for turn in range(5):
            every = ((part[:, None, :] - book[None]) ** 2).sum(axis=2)
            code = every.argmin(axis=1)
            if turn < 4:
                for e in range(len(book)):
                    if (code == e).any():
                        book[e] = part[code == e].sum(axis=0) // (code == e).sum()
        codes.append(code)
        errors = errors + every.min(axis=1)
        books.append(book)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    by_label = {}
    for (_, _, label), e in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + int(e)
    return [(i, "".join(f"{c[k]:02x}" for c in codes), int(errors[k]), by_label[label], digest) for k, (i, _, label) in enumerate(kept)]


def test_given_vectors(spark, odd):
    """The odd table holds NULL vectors and labels and repeated rows."""
    table = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert sorted(tuple(r) for r in run_vector_codes(spark, odd).collect()) == sorted(plain_codes(table))


@pytest.mark.parametrize("count", [0, 3, 700])
def test_ties_and_odd_components(spark, tmp_path, count):
    """Made-up vectors of a few values, so that many entries are equally near; one in fifty cannot be coded."""
    r = np.random.default_rng(count)
    odd = [None, [0.5] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8]
    rows = [(i, odd[i // 50 % 4] if i % 50 == 9 else (r.integers(-3, 4, 8) / 8).tolist(), None if i % 3 else i % 5) for i in range(count)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(tuple(r) for r in run_vector_codes(spark, str(tmp_path)).collect()) == (plain_codes(rows) if count else [])
