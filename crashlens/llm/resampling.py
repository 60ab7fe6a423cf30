"""Choosing documents that resemble a target collection.

Documents are drawn by importance: a run of one to three words is worth more,
the more frequent its hash bucket is in the target texts than in all documents.

A text is scanned by an Aho-Corasick automaton of the different words of its
batch, each between two delimiters. Every word found gives out what it carries:
the CRC-32 of its bytes and their number. The CRC-32 of a longer run follows
from those of its words, since appending n bytes to a text changes its
checksum by a linear map that depends on n alone. No run is ever put together
as text.

The buckets of every text are written once. Counting them, and then scoring
them, reads these instead of the texts.

Defined results: a NULL or wordless text has no runs and weighs 0; repeated
rows are counted and scored again; a document is drawn only if it has enough
words; an empty table gives an empty result, an empty target counts as no runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import floor, log
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase, digits
from zlib import crc32

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.shared import stored, table
from crashlens.operators.ranges import ranked

BUCKETS = 10_000
SEED = 42
BATCH_CHARS = 4 << 20
WORD_CHARS = str.maketrans(dict.fromkeys(map(chr, range(128)), " ") | {c: c for c in digits + ascii_lowercase}
                           | dict(zip(ascii_uppercase, ascii_lowercase)))  # all other ASCII characters delimit words
SPACE_CRC = crc32(b" ")
POLYNOMIAL = 0xEDB88320  # of CRC-32, lowest bit first


@lru_cache(maxsize=64)
def append_table(power: int) -> np.ndarray:
    """What appending 2**power bytes makes of a checksum: four tables, one for each of its bytes."""
    def image(bits: np.ndarray) -> np.ndarray:
        """The map applied to 32 single bits."""
        if power:
            return appended(bits, power - 1, append_table(power - 1), twice=True)
        for _ in range(8):
            bits = np.where(bits & 1, bits >> 1 ^ POLYNOMIAL, bits >> 1)
        return bits

    columns = image(np.uint32(1) << np.arange(32, dtype=np.uint32))
    byte = np.arange(256, dtype=np.uint32)
    tables = np.zeros((4, 256), dtype=np.uint32)
    for bit in range(32):
        tables[bit // 8] ^= (byte >> np.uint32(bit % 8) & 1) * columns[bit]
    return tables


def appended(crc: np.ndarray, power: int, tables: np.ndarray, twice: bool = False) -> np.ndarray:
    for _ in range(1 + twice):
        crc = tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]
    return crc


def joined_crc(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from those of both parts and the number of bytes in the second."""
    first = first.copy()
    for power in range(int(size.max(initial=0)).bit_length()):
        long = np.flatnonzero(size >> power & 1)
        first[long] = appended(first[long], power, append_table(power))
    return first ^ second


def run_crcs(crc: np.ndarray, size: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Checksums of all runs of one to three words of the same text, words joined by a space, and the text of each."""
    runs, found, owners = crc, [crc], [text]
    for more in (1, 2):  # each run and the word after it
        spaced = joined_crc(runs[:-1], np.uint32(SPACE_CRC), np.ones(max(len(runs) - 1, 0), dtype=np.int64))
        runs = joined_crc(spaced, crc[more:], size[more:])
        inside = text[more:] == text[:len(runs)]
        found.append(runs[inside])
        owners.append(text[more:][inside])
    return np.concatenate(found), np.concatenate(owners)


def batch_buckets(texts: list[str], buckets: int) -> tuple[np.ndarray, list[bytes]]:
    """Words of each text, and the buckets of its runs as little-endian 16-bit numbers."""
    texts = [f" {t.translate(WORD_CHARS)} " for t in texts]
    words = Automaton()
    for word in set().union(*(t.split(" ") for t in texts)) - {""}:
        data = word.encode()
        words.add_word(f" {word} ", len(data) << 32 | crc32(data))
    if not len(words):
        return np.zeros(len(texts), dtype=np.int64), [b""] * len(texts)
    words.make_automaton()
    carried = [np.fromiter(map(itemgetter(1), words.iter(t)), dtype=np.int64) for t in texts]
    counts = np.array([len(c) for c in carried])
    payload = np.concatenate(carried)
    crcs, owners = run_crcs((payload & 0xFFFFFFFF).astype(np.uint32), payload >> 32, np.repeat(np.arange(len(texts)), counts))
    found = (crcs % buckets).astype("<u2")[np.argsort(owners, kind="stable")]
    ends = np.cumsum(np.bincount(owners, minlength=len(texts))) * 2
    data = found.tobytes()
    return counts, [data[a:b] for a, b in zip([0, *ends[:-1]], ends)]


def run_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """``words`` of each text, and the bucket of each of its runs in ``runs``."""
    @F.arrow_udf("struct<words: long, runs: binary>")
    def find(texts: pa.Array) -> pa.Array:
        counts, runs, block, size = [], [], [], 0
        for i, text in enumerate(texts, 1):
            block.append(text.as_py() or "")
            size += len(block[-1])
            if size > BATCH_CHARS or i == len(texts):
                some_counts, some_runs = batch_buckets(block, buckets)
                counts += some_counts.tolist()
                runs += some_runs
                block, size = [], 0
        return pa.StructArray.from_arrays([pa.array(counts, type=pa.int64()), pa.array(runs, type=pa.binary())], ["words", "runs"])

    return find(text)


def bucket_counts(runs: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket. Each task counts its own; only one row for each bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for some in batch["runs"]:
                total += np.bincount(np.frombuffer(some.as_buffer() or b"", dtype="<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "size"])

    total = np.zeros(buckets, dtype=object)  # Python's integers do not overflow
    for bucket, size in runs.select("runs").mapInArrow(count, "bucket long, size long").groupBy("bucket").agg(F.sum("size")).collect():
        total[bucket] = size
    return total


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Worth of a run in each bucket: a thousand times the logarithm of its smoothed frequency in the target over that in all texts."""
    buckets, all_own, all_target = len(own), sum(own), sum(target)
    return np.array([floor(1000 * log((t + 1) * (all_own + buckets) / ((s + 1) * (all_target + buckets)))) for s, t in zip(own, target)])


def total_gain(runs: Column, gains: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def add(texts: pa.Array) -> pa.Array:
        return pa.array([int(gains[np.frombuffer(t.as_buffer() or b"", dtype="<u2")].sum()) for t in texts], type=pa.int64())

    return add(runs)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, id_col: str = "doc_id",
             text_col: str = "text", buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every document's id, ``n_features``, ``weight``, ``score`` and, for the ``percent`` drawn, ``rank`` by score.

    The score is the weight plus Gumbel noise that follows from the id and the
    seed, so the highest scores are a draw without replacement by weight.
    """
    found = stored(docs.select(F.col(id_col).alias("id"), run_buckets(F.col(text_col), buckets).alias("found")).select("id", "found.*"), "run_buckets")
    wanted = target.select(run_buckets(F.col(text_col), buckets).alias("found")).select("found.*")
    gains = bucket_gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    scored = found.select("id", (F.octet_length("runs") / 2).cast("long").alias("n_features"), total_gain(F.col("runs"), gains).alias("weight"),
                          (F.col("words") >= least_words).alias("eligible"))
    scored = scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    drawn = found.where(F.col("words") >= least_words).count() * percent // 100
    placed = ranked(scored, [F.desc("eligible"), F.desc("score"), F.asc("id")])
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))


def run_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents that resemble the benchmark passages most."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
