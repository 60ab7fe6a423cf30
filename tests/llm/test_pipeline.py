"""The corpus pipeline over a small made-up collection."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from crashlens.llm.shared import tokenizer_file


def test_good_documents_are_packed_once(spark, tmp_path):
    """Clean texts come out whole; copies, near copies and noise do not come out at all."""
    rng = random.Random(6)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(300)]
    clean = {i: " ".join(rng.choices(words, k=400)) for i in range(40)}
    copies = {100: clean[0].replace(" ", "\n", 1), 101: clean[1], 102: clean[2] + " " + words[0]}
    noise = {200 + i: "".join(rng.choices("#%&XQZ0189~", k=900)) for i in range(5)} | {300: None, 301: ""}
    docs = clean | copies | noise
    spark.createDataFrame([(i, t, "en", "web") for i, t in docs.items()], "doc_id long, text string, lang string, digest string") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i not in noise)) for i in docs], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    pieces: dict[int, list] = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces.setdefault(row.doc_id, []).append((row.start, row.ids))
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    packed = {i: np.frombuffer(b"".join(ids for _, ids in sorted(found)), "<u4").tolist() for i, found in pieces.items()}
    assert packed == {i: tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in clean.items()}
