"""Token ids as Parquet files that can be read selectively.

One row per document, in ascending order of its id within and across files:
the id and the token count (sorted or small numbers, delta encoded) and the
list of token ids (dictionary encoded, so that a token costs as many bits as
the vocabulary in use needs). Row groups and pages have fixed sizes and the
files carry page indexes, so a reader can take the counts without the tokens,
or the tokens of a few documents, without reading the rest.

Defined results: NULL and empty texts are documents of the end id alone; a
repeated row is written as often as it occurs; an empty table reads back empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.shared import table, tokenizer_file
from crashlens.llm.word_ids import token_lists
from crashlens.session import work_path

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
END_ID = 2


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> None:
    """Write the ids of every whole text, each followed by ``end_id``.

    Texts are put in order before they are tokenized, so each is tokenized
    once, and each row can carry the number of ids before it in its file.
    """
    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            ids = token_lists(batch["text"], tokenizer, end_id)
            bounds = ids.offsets.to_numpy().astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.diff(bounds)), pa.array(before + bounds[:-1]), ids],
                                             [id_col, "n_tokens", "start_in_shard", "token_ids"])
            before += int(bounds[-1])

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_tokens", T.LongType()),
                           T.StructField("start_in_shard", T.LongType()), T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    (ordered.mapInArrow(tokenized, schema).withColumn("shard", F.spark_partition_id())
     .write.option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary", "false").option("parquet.enable.dictionary#token_ids.list.element", "true")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .parquet(path))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents with ``token_ids``, ``n_tokens`` and ``start``, the number of ids in all documents before.

    Only one number per written partition is added up in order and broadcast;
    the token ids themselves are read without a shuffle.
    """
    files = spark.read.parquet(path)
    sums = files.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return files.join(F.broadcast(bases), "shard").select(
        id_col, (F.col("base") + F.col("start_in_shard")).alias("start"), "n_tokens", "token_ids")


def ids_crc32(token_ids: Column) -> Column:
    """CRC-32 of the ids as little-endian unsigned 32-bit numbers."""
    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        ends, ids = lists.offsets.to_numpy(), np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<i4")
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], type=pa.int64())

    return checksum(token_ids)


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and return what reading them back gives."""
    path = work_path(spark, "token_files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    written = read_token_files(spark, path)
    return written.select("doc_id", "start", "n_tokens", ids_crc32(F.col("token_ids")).alias("ids_crc32"))
