"""Crash tables stored by crash, so that joins and counts per crash need no shuffle.

Every table of the report links to the others by crash, and most questions
join two or three of them. Stored once in buckets of crashes, their rows are
already where a join needs them. That pays off for tables that are asked many
questions. A crash lies in one bucket whole, so it does not suit data in which
one crash holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.schema import TABLES
from crashlens.session import work_path
from crashlens.sources.tables import CrashTables

BUCKET_KEY = "CRASH_ID"
# Lets a join on crash and unit use tables that are dealt by crash alone.
CO_LOCATED = {"spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.requireAllClusterKeysForDistribution": "false"}


def store_by_crash(tables: CrashTables, prefix: str, buckets: int, location: str | None = None) -> CrashTables:
    """Store the six tables as ``<prefix>_<name>`` in the session's catalog, in ``buckets`` sorted by crash; returns them.

    The files go to ``location``, by default a new folder of the shared work
    folder. Choose ``buckets`` so that one holds some hundred megabytes of the
    largest table. Tables of the same name are not replaced.
    """
    spark = tables.units.sparkSession
    location = location or work_path(spark, "by_crash")
    for name in TABLES:
        (tables.table(name).repartition(buckets, BUCKET_KEY).write.bucketBy(buckets, BUCKET_KEY).sortBy(BUCKET_KEY)
         .option("path", f"{location}/{name}").saveAsTable(f"{prefix}_{name}"))
    return tables_by_crash(spark, prefix)


def tables_by_crash(spark: SparkSession, prefix: str) -> CrashTables:
    """The tables stored by :func:`store_by_crash`; sets what the session needs to join them in place."""
    for setting, value in CO_LOCATED.items():
        spark.conf.set(setting, value)
    frames: dict[str, DataFrame] = {name: spark.table(f"{prefix}_{name}") for name in TABLES}
    return CrashTables(spark, None, **frames)
