"""Packing tokenized documents into sequences of a fixed length.

Each document is cut into pieces of at most the sequence length. The pieces
are dealt at random into groups of similar size, and each group is packed by
first-fit decreasing: the largest piece first, each into the first sequence
that still has room. A tournament tree over the room left in each sequence
finds that one in a logarithmic number of steps.

Defined results: NULL and empty texts are documents of the end id alone; a
repeated row is packed as often as it occurs; an empty table gives no pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.shared import stored, table, tokenizer_file
from crashlens.llm.word_ids import token_bytes

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 8192


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the sequence and the offset in it for each length."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[i] is the larger of its children's; leaves are the sequences
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        length, at = int(lengths[i]), 1
        while at < leaves:
            at *= 2
            if room[at] < length:
                at += 1
        sequence[i], offset[i] = at - leaves, capacity - room[at]
        room[at] -= length
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
    return sequence, offset


def document_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0,
                    capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: id, ``start``, ``length``, ``doc_tokens``, ``ids`` (little-endian 32 bits)."""
    tokens = docs.select(F.col(id_col), token_bytes(F.col(text_col), tokenizer, end_id).alias("all_ids"))
    size = (F.octet_length("all_ids") / 4).cast("long")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), size - 1, F.lit(capacity).cast("long")))
    return (tokens.select(id_col, size.alias("doc_tokens"), "all_ids", starts.alias("start"))
            .select(id_col, "start", F.least(F.lit(capacity), F.col("doc_tokens") - F.col("start")).cast("long").alias("length"),
                    "doc_tokens", F.substring("all_ids", (F.col("start") * 4 + 1).cast("int"), F.lit(capacity * 4)).alias("ids")))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with ``start`` and ``length``) plus ``sequence_id`` and ``offset``, gapless from 0 in each sequence."""
    pieces = stored(pieces, "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    schema = T.StructType([*dealt.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def packed(group: pa.Table) -> pa.Table:
        sequence, offset = first_fit_decreasing(group["length"].to_numpy(), capacity)
        number = group["group"].to_numpy() << 32 | sequence
        return group.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    return dealt.groupBy("group").applyInArrow(packed, schema).drop("group")


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Packed pieces of all documents with their token ids."""
    return pack(document_pieces(docs, tokenizer))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in its sequence, with a checksum of its ids."""
    pieces = document_pieces(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
