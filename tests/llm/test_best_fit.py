"""Best-fit packing: every id in one place, no sequence too long, close to the least possible number of sequences."""

from __future__ import annotations

import os
from array import array
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm.best_fit import Places, pack_whole, rounded_plan, run_best_fit
from crashlens.llm.shared import tokenizer_file


@pytest.mark.parametrize("low,high,count", [(400, 800, 20_000), (1, 2049, 5_000), (683, 684, 1_000), (2048, 2049, 7), (1, 2, 5_000)])
def test_plan_holds_every_piece_once(low, high, count):
    lengths = np.random.default_rng(1).integers(low, high, count)
    counts = np.bincount(lengths, minlength=2049).astype(float)
    plan, placed = rounded_plan(counts), np.zeros(2049)
    for configuration, copies in plan:
        assert sum(configuration) <= 2048
        np.add.at(placed, list(configuration), copies)
    assert (placed == counts).all()
    sequences = sum(copies for _, copies in plan)
    least = -(-count // (2048 // low)) if high - low == 1 else lengths.sum() / 2048
    assert sequences <= least * 1.01 + 1


def test_pieces_fill_their_sequences_without_gaps(spark):
    """Half of all pieces have one length; they come in several tasks."""
    rows = spark.range(4000).selectExpr("id", "IF(id % 2 = 0, 700, 1 + id * 7 % 2048) AS length", "id % 3 AS sequence").repartition(7)
    packed = pack_whole(rows).collect()
    assert len({r.id for r in packed}) == len(packed) == 4000
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert pack_whole(rows.limit(0)).count() == 0


def test_documents_are_whole_and_have_the_tokenizers_ids(spark, odd):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}
    found: dict[int, list] = {}
    for r in run_best_fit(spark, odd).collect():
        found.setdefault(r.doc_id, []).append(r)
    assert found.keys() == texts.keys()
    for doc, pieces in found.items():
        ids = tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        at = 0
        for number, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (number, at) and (number == 0 or r.length == 2048)
            assert r.ids_crc32 == crc32(array("I", ids[at:at + r.length]).tobytes())
            at += r.length
        assert at == len(ids)


def test_places_follow_the_plan():
    places = Places.of([((3, 3, 2), 2), ((2,), 1)], 8)
    sequence, offset = places.find(np.array([3, 3, 3, 2, 2]), np.array([0, 1, 2, 1, 2]))
    assert sequence.tolist() == [0, 0, 1, 1, 2] and offset.tolist() == [0, 3, 0, 6, 0]
