"""Steps that several text jobs share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs one task and not the steps before it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<name>.parquet`` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_hash(text: Column) -> Column:
    """Tells rows apart that share an id but not the text; NULL counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def without(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` minus the rows whose id and text are in ``dropped`` (id, ``text_hash``); rows without an id stay."""
    gone = dropped.select(F.col(id_col).alias("gone_id"), F.col("text_hash").alias("gone_text"))
    return docs.join(gone, (docs[id_col] == gone["gone_id"]) & (text_hash(docs[text_col]) == gone["gone_text"]), "left_anti")
