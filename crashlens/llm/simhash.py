"""Near-duplicates by SimHash fingerprints, compared at the anchors of a covering code.

A fingerprint has 64 bits; a bit is set when it is set in over half of the
text's shingle hashes. To find all fingerprints within two bits of each other
without comparing all pairs, 63 of the bits are read as a word of the perfect
Hamming code, whose code words (the anchors) lie within one bit of every word:
its covering radius is 1. Two fingerprints two bits apart have a common
neighbour one bit from each, and that neighbour's anchor lies within two bits
of both. So each fingerprint is sent to every anchor within the covering
radius plus its own half of the threshold: 33 in all, the last for the 64th
bit. Fingerprints are compared only at a common anchor, where by the geometry
of the code at most 2,080 different ones can meet.

Defined results: NULL and blank texts have the fingerprint 0 and link like any
other; equal fingerprints always link; repeated ids get one row each; an empty
table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.shared import stored, table, text_hash, without
from crashlens.operators.components import connected_components

HASH_SEED = 42
CODE_BITS = 63


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of one text as an unsigned number."""
    words = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Fingerprint column as a signed 64-bit number."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = (text_fingerprint(t.as_py(), shingle_words) for t in texts)
        return pa.array(np.fromiter(values, dtype=np.uint64, count=len(texts)).view(np.int64))

    return fingerprints(text.cast("binary"))


POSITIONS = np.arange(1, CODE_BITS + 1)
BITS = np.uint64(1) << (POSITIONS - 1).astype(np.uint64)
TOP_BIT = np.uint64(1) << np.uint64(CODE_BITS)


def anchors_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of each fingerprint, one after the other, and how many each has.

    Bit i-1 is position i of the code. The XOR of the positions that are set is
    the position to flip for the nearest code word (0: it is one itself); any
    two positions with that XOR lead to a code word two bits away.
    """
    is_set = (values[:, None] & BITS) != 0
    wrong = np.bitwise_xor.reduce(np.where(is_set, POSITIONS, 0), axis=1)
    nearest = values ^ np.where(wrong > 0, BITS[wrong - 1], np.uint64(0))
    partner = POSITIONS ^ wrong[:, None]
    two_away = (wrong[:, None] > 0) & (POSITIONS < partner) & (POSITIONS != wrong[:, None])
    flipped = values[:, None] ^ BITS ^ BITS[np.maximum(partner, 1) - 1]
    found = np.column_stack([nearest, nearest ^ TOP_BIT, flipped])
    wanted = np.column_stack([np.ones((len(values), 2), dtype=bool), two_away])
    return found[wanted], wanted.sum(axis=1)


@F.arrow_udf(T.ArrayType(T.LongType()))
def anchors(values: pa.Array) -> pa.Array:
    """The anchors that each fingerprint is sent to."""
    found, counts = anchors_of(values.to_numpy(zero_copy_only=False).view(np.uint64))
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), found.view(np.int64))


def links_at_anchor(values: np.ndarray, max_bits: int) -> list[dict]:
    """Links (a, b) that connect what is connected among the fingerprints at one anchor.

    Every member is linked to the first one of its connected group, not to all others.
    """
    near = np.bitwise_count(values[:, None] ^ values) <= max_bits
    left, links = np.ones(len(values), dtype=bool), []
    for first in range(len(values)):
        if left[first]:
            group = edge = near[first] & left
            while edge.any():
                reached = near[edge].any(axis=0) & ~group
                group, edge = group | reached, reached
            left &= ~group
            group[first] = False
            links += [{"a": int(a), "b": int(values[first].view(np.int64))} for a in values[group].view(np.int64)]
    return links


def near_links(members: Column, max_bits: int) -> Column:
    @F.arrow_udf("array<struct<a: long, b: long>>")
    def links(groups: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.array([links_at_anchor(np.array(g.values).view(np.uint64), max_bits) for g in groups], type=kind)

    return links(members)


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: id, ``fingerprint`` (signed 64 bits), ``component_id`` and ``text_hash``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits (2 is the most that these anchors cover); ``component_id`` is the
    smallest id that links lead to, the document's own included.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError(f"max_bits must be 0, 1 or 2, not {max_bits}")
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"),
                                text_hash(F.col(text_col)).alias("text_hash")),
                    "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    at_anchor = (distinct.select("fingerprint", F.explode(anchors("fingerprint")).alias("anchor"))
                 .groupBy("anchor").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1"))
    roots = connected_components(at_anchor.select(F.explode(near_links(F.col("members"), max_bits)).alias("link")).select("link.*"))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (marked.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id", "text_hash"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with the smallest id of every group of near-duplicates."""
    found = near_duplicate_components(docs, id_col, text_col, shingle_words, max_bits)
    return without(docs, found.where(F.col(id_col) != F.col("component_id")), id_col, text_col)


def run_simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint (16 hexadecimal digits) and near-duplicate group."""
    found = near_duplicate_components(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
