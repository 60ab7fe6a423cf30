"""Tokenizing, counting, packing and token files against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crashlens.llm import packing, piece_codec, shared, token_counts, token_files, word_ids

PARTS = ["a", "The", "ing", " ", " ", "  ", "\n", "\t", "é", "ñ", "梦", "😀", "12", "==", "'s", "aaaa", ".", "\x1c", "\xa0", "<|endoftext|>", "▁", "½"]


@pytest.fixture(scope="module")
def bpe() -> str:
    return shared.tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts of odd parts, an empty one, NULL and very long ones."""
    rng = random.Random(3)
    return [None, "", *("".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(3000)),
            "a" * 50_000, "word " * 40_000, "".join(rng.choices("abcdefgh", k=5000))]


@pytest.fixture(scope="module")
def expected(bpe, texts) -> list[list[int]]:
    return [e.ids for e in Tokenizer.from_file(bpe).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_ids(bpe, texts, expected):
    known = word_ids.WordIds(bpe)
    assert [np.frombuffer(known.of(t), "<u4").tolist() for t in texts] == expected


def test_token_counts(bpe, texts, expected, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_WORDS", 500)  # so that the known words are dropped now and then
    merger = token_counts.PairMerger(bpe)
    for i in range(0, len(texts), 50):
        assert merger.text_counts([t or "" for t in texts[i:i + 50]]) == [len(e) for e in expected[i:i + 50]]


def test_counted_columns(spark, bpe, texts, expected):
    limit = len(expected[5])  # one text has exactly as many tokens
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    found = {r.doc_id: tuple(r)[1:] for r in token_counts.count_tokens(docs, bpe, limit=limit).collect()}
    assert found == {i: (len((t or "").encode()), len(e), len(e) > limit) for i, (t, e) in enumerate(zip(texts, expected))}


def test_pieces_like_the_library(texts):
    path = shared.tokenizer_file("piece_bpe_32k.model")
    codec, library = piece_codec.PieceCodec(path), SentencePieceProcessor(model_file=path)
    for text in texts:
        ids = np.frombuffer(codec.encode(text), "<i4").tolist()
        assert ids == library.encode(text or "")
        assert codec.search.ids(codec.normalize(text or "")) == ids
        assert codec.decode(pa.array(ids, type=pa.int32())) == library.decode(ids)


def test_piece_columns(spark, texts):
    model = shared.tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    encoded = docs.withColumn("ids", piece_codec.encode_pieces(F.col("text"), model))
    decoded = encoded.withColumn("again", piece_codec.decode_pieces(F.col("ids"), model))
    for row in decoded.collect():
        assert row.ids == library.encode(row.text or "") and row.again == library.decode(row.ids)
    missing = spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
    assert missing.select(piece_codec.decode_pieces(F.col("ids"), model)).first()[0] is None


def test_best_score_search_against_all_splits():
    scores = {"a": -3.0, "b": -2.0, "ab": -3.5, "ba": -3.2, "aba": -6.1, "bb": -5.0}
    search = piece_codec.PieceSearch({p: (i, s) for i, (p, s) in enumerate(scores.items())}, None, merges=False)

    def splits(text):
        return [[]] if not text else [[text[:n], *rest] for n in range(1, 4) if text[:n] in scores for rest in splits(text[n:])]

    rng = random.Random(8)
    for _ in range(200):
        text = "".join(rng.choices("ab", k=rng.randint(1, 14)))
        total = lambda pieces: round(sum(scores[p] for p in pieces), 6)
        assert total(search.stream(text)) == max(map(total, splits(text)))


def test_first_fit_decreasing():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 50, 500):
        lengths = rng.integers(1, 65, n)
        sequence, offset = packing.first_fit_decreasing(lengths, 64)
        room: list[int] = []
        for i in np.argsort(-lengths, kind="stable"):  # the same by trying every sequence in turn
            at = next((s for s, r in enumerate(room) if r >= lengths[i]), len(room))
            room += [64] * (at == len(room))
            assert (sequence[i], offset[i]) == (at, 64 - room[at])
            room[at] -= lengths[i]


def test_packing(spark, bpe, texts, expected):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, group int")
    rows = sorted(packing.pack_documents(docs, bpe).collect(), key=lambda r: (r.sequence_id, r.offset))
    filled: dict[int, int] = {}
    for r in rows:
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= packing.SEQUENCE_TOKENS
    assert sum(filled.values()) > 0.98 * len(filled) * packing.SEQUENCE_TOKENS
    ids: dict[int, bytes] = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert len(ids.setdefault(r.doc_id, b"")) == 4 * r.start
        ids[r.doc_id] += r.ids
    assert [np.frombuffer(ids[i], "<u4").tolist() for i in range(len(texts))] == [e + [0] for e in expected]


def test_token_files(spark, bpe, texts, expected, tmp_path):
    docs = spark.createDataFrame([(len(texts) - i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "ids"), bpe)
    read = token_files.read_token_files(spark, str(tmp_path / "ids")).withColumn("crc", token_files.ids_crc32(F.col("token_ids")))
    start = 0
    for row, ids in zip(read.orderBy("doc_id").collect(), reversed(expected), strict=True):
        assert (row.start, row.token_ids, row.n_tokens) == (start, ids + [2], len(ids) + 1)
        assert row.crc == zlib.crc32(np.array(row.token_ids, "<u4").tobytes())
        start += row.n_tokens
    file = next(f for f in os.listdir(tmp_path / "ids") if f.endswith(".parquet"))
    columns = {(c := pq.read_metadata(tmp_path / "ids" / file).row_group(0).column(i)).path_in_schema: c for i in range(4)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and columns["doc_id"].has_offset_index
    assert columns["token_ids.list.element"].has_dictionary_page


def test_empty_tables(spark, bpe, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, bpe).count() == token_counts.count_tokens(empty, bpe).count() == 0
    token_files.write_token_files(empty, str(tmp_path / "none"), bpe)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
