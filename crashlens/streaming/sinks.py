"""Write-once table folders for micro-batch outputs, each with a commit record.

Each write goes to a folder of its own, ``<root>/batch=<id>/attempt=a<uuid>``,
and nothing is ever overwritten or deleted. When the write has ended, a record
under ``<root>/_commits`` names its folder. Readers take only folders that
records name, so what a stopped write has left behind is never read, and only
one folder of each batch, so a micro-batch replayed after a failure does not
double its rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "path string, batch long"


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty when there is no such path; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_attempt(df: DataFrame, root: str, batch: int, one_file: bool = False, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as one attempt of ``batch`` under ``root``, then record it; returns its folder.

    ``one_file`` gathers the finished rows in one task; the steps before it keep all of theirs.
    """
    name = f"batch={batch}/attempt=a{uuid.uuid4().hex}"
    (df.repartition(1) if one_file else df).write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{root}/{name}")
    record = df.sparkSession.createDataFrame([(f"{root}/{name}",)], "path string")
    record.coalesce(1).write.mode("errorifexists").parquet(f"{root}/_commits/{name}")
    return f"{root}/{name}"


def _committed(spark: SparkSession, root: str) -> DataFrame:
    """One finished folder for each batch."""
    return read_if_exists(spark, f"{root}/_commits", RECORD).groupBy("batch").agg(F.min("path").alias("path"))


def finished_folders(spark: SparkSession, root: str, after: int = -1) -> dict[int, str]:
    """The folder of every finished batch with an id above ``after``, in order."""
    return dict(sorted(map(tuple, _committed(spark, root).where(F.col("batch") > after).select("batch", "path").collect())))


def read_committed(spark: SparkSession, root: str, after: int = -1) -> DataFrame | None:
    """Rows of every finished batch with an id above ``after``, or None when there is none."""
    paths = finished_folders(spark, root, after).values()
    return spark.read.parquet(*paths) if paths else None


def newest_batch(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The id and folder of the newest finished batch under ``root``, or None when there is none."""
    newest = _committed(spark, root).orderBy(F.desc("batch")).first()
    return None if newest is None else (newest.batch, newest.path)


def read_newest(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest finished batch under ``root``."""
    newest = newest_batch(spark, root)
    if newest is None:
        raise ValueError(f"no finished batch under {root}")
    return spark.read.parquet(newest[1])
