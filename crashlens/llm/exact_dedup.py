"""Exact duplicates, found by progressive refinement.

Texts are equal when they are the same after their ASCII white space is
deleted. Rows are first grouped by the length of that form, then by a hash of
its first characters, and only groups that still hold several rows are
compared by the SHA-256 of the whole form. Each step is a count per key, so a
text that a third of all rows share is counted in every task before anything
is shuffled.

Defined results: a NULL text counts as empty; rows that repeat an id get the
same answer each; rows without an id are never dropped and never kept in
place of another; an empty table gives an empty result. Only the id and text
columns are read, so other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.shared import stored, table, text_hash, without

HEAD_CHARS = 256

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER longest AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER longest AS kept,
       text_sha256
FROM texts
WINDOW longest AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)
"""


def without_blanks(text: Column) -> Column:
    """The text without ASCII white space; NULL gives the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _shared_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that more than one row has."""
    return rows.groupBy(keys).count().where("count > 1").select(keys)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest_all: bool = False) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``text_hash``.

    Of equal texts the longest original stays, then the smallest id. Whole
    texts are read again only where length and first characters are shared;
    elsewhere ``digest`` is NULL. With ``digest_all`` the digest of every text
    is wanted anyway, so the first scan takes it along and the second is saved.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                         without_blanks(F.col(text_col)).alias("plain"))
    digest = F.sha2(F.col("plain").cast("binary"), 256).alias("digest")
    keys = [F.octet_length("plain").alias("size"), F.xxhash64(F.substring("plain", 1, HEAD_CHARS)).alias("head")]
    own = ["id", F.char_length("text").alias("n_chars"), text_hash(F.col("text")).alias("text_hash")]
    profile = stored(source.select(*own, *keys, *([digest] if digest_all else [])), "text_profile")

    same_size = _shared_keys(profile, ["size"])
    same_head = _shared_keys(profile.join(same_size, ["size"], "left_semi"), ["size", "head"])
    rows = profile if digest_all else source.select(*own, *keys, "plain")
    compared = rows.join(same_head, ["size", "head"], "left_semi")
    if not digest_all:
        compared = stored(compared.select("id", "n_chars", "text_hash", "size", "head", digest), "text_digests")

    order = F.when(F.col("id").isNotNull(), F.struct((-F.col("n_chars")).alias("longest"), F.col("id")))
    groups = (compared.groupBy("size", "head", "digest")
              .agg(F.min(order)["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1"))
    if digest_all:
        judged = profile.join(groups, ["size", "head", "digest"], "left")
    else:
        alone = profile.join(same_head, ["size", "head"], "left_anti").select(
            "id", "text_hash", F.lit(None).cast("string").alias("digest"), F.lit(None).cast(docs.schema[id_col].dataType).alias("keep_id"),
            F.lit(None).cast("long").alias("group_size"))
        judged = compared.join(groups, ["size", "head", "digest"], "left").select(alone.columns).unionAll(alone)
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return judged.select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                         F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         (F.col("id").isNull() | F.col("id").eqNullSafe(keep_id)).alias("kept"), "digest", "text_hash")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts."""
    return without(docs, duplicate_groups(docs, id_col, text_col).where("NOT kept"), id_col, text_col)


def run_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays in its place and the SHA-256 of its text without white space."""
    groups = duplicate_groups(table(spark, folder, "documents"), digest_all=True)
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
