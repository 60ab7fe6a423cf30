"""The crash report as it stood at the end of each month, every edition kept.

An edition answers the report's questions from the rows loaded by the end of
its month. New months are added to those already published: only crashes with
rows loaded since are counted again, and their change is added to the tallies
of the last edition (see ``crashlens.plans.tallies``). Published editions are
never touched.

Under ``root``, ``tallies`` holds the tallies of the last edition of each run
and ``editions`` the report rows. A run that stops in between has published
nothing, and the next run starts where the one before it had ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.time import utc_date
from crashlens.plans.report import answers_from_tallies, assemble
from crashlens.plans.tallies import TALLIED_TABLES, TALLY_KEY, tally_changes, totals
from crashlens.session import stored, work_path
from crashlens.sources.tables import CrashTables
from crashlens.streaming import sinks


def publish_editions(tables: CrashTables, root: str) -> DataFrame:
    """Publish an edition for each month with deliveries after the last published one; returns all editions.

    All rows loaded by the end of the newest month must be in ``tables``: rows
    added later with an earlier load time are not looked for.
    """
    spark = tables.units.sparkSession
    published = sinks.finished_folders(spark, f"{root}/editions")
    last = max(published, default=None)
    earlier = None if last is None else spark.read.parquet(sinks.finished_folders(spark, f"{root}/tallies")[last])
    dated = CrashTables(None, None, **{name: tables.table(name).withColumn("month", F.trunc(utc_date(F.col("LOAD_TS")), "month"))
                                       for name in TALLIED_TABLES})
    changes, months = tally_changes(dated, "month", None if last is None else dt.date(last // 100, last % 100, 1))
    if months:
        newest = months[-1].year * 100 + months[-1].month
        tallied = stored(totals(changes, "month", months, earlier), "edition_tallies")
        sinks.write_attempt(tallied.where(F.col("month") == months[-1]).select(*TALLY_KEY, "amount", "known"), f"{root}/tallies", newest)
        sinks.write_attempt(assemble([answers_from_tallies(tallied, ["month"])], ["month"]), f"{root}/editions", newest)
    return read_editions(spark, root)


def read_editions(spark: SparkSession, root: str) -> DataFrame:
    """Every published edition: ``month`` and the columns of the report."""
    editions = sinks.read_committed(spark, f"{root}/editions")
    return editions if editions is not None else spark.createDataFrame(
        [], "month date, analysis string, position int, label string, detail string, value long")


def run_crash_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """All editions over a folder of parquet tables, published to the shared work folder."""
    return publish_editions(CrashTables.from_folder(spark, folder), work_path(spark, "crash_report_history"))
