"""From raw documents to packed training sequences, in stages.

Each stage is a function of (spark, docs, folder) and works on what the stage
before it kept; ``folder`` holds the tables that a stage needs beside the
documents. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.exact_dedup import drop_exact_duplicates
from crashlens.llm.packing import pack_documents
from crashlens.llm.perplexity import keep_good_documents
from crashlens.llm.shared import stored, table, tokenizer_file
from crashlens.llm.simhash import drop_near_duplicates


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose perplexity is usual for good text of their language."""
    return keep_good_documents(docs, table(spark, folder, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a training sequence."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is written once and read by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
