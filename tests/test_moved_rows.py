"""Steps over whole tables move each row between tasks no more often than they must, and lose nothing by it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.plans import cleaning, comparisons, tallies
from crashlens.plans.report import crash_report
from crashlens.sources.tables import CrashTables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are planned for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cleaning_moves_rows_once(spark, odd, no_broadcast):
    tables = CrashTables.from_folder(spark, odd)
    assert plan(cleaning.judged_units(tables.units)).count("Exchange hashpartitioning") == 1
    linked = cleaning.linked_rows(tables.primary_person, tables.units, ["CRASH_ID", "UNIT_NBR"])
    assert plan(linked).count("Exchange hashpartitioning") == 2  # people, and the keys of units


def test_late_correction_impact_moves_only_what_is_counted(spark, odd, tmp_path):
    comparisons.late_correction_impact(CrashTables.from_folder(spark, odd), str(tmp_path / "on_time"))
    units = spark.read.parquet(str(tmp_path / "on_time" / "units.parquet"))
    unread = units.where("VIN IS NOT NULL AND NOT coalesce(contains(VEH_BODY_STYL_ID, 'MOTORCYCLE'), false)")
    assert not units.isEmpty() and unread.isEmpty()


def test_the_report_needs_only_the_counted_columns(spark, sf0001):
    tables = CrashTables.from_folder(spark, sf0001)
    counted = CrashTables(None, None, **{n: tallies.counted_columns(n, tables.table(n)) for n in tallies.TALLIED_TABLES})
    assert sorted(map(repr, crash_report(counted).collect())) == sorted(map(repr, crash_report(tables).collect()))


def test_changed_crashes_are_looked_up_once_for_all_counts(spark, sf0001, monkeypatch):
    seen, count = [], tallies.tallies
    monkeypatch.setattr(tallies, "tallies", lambda tables, by: seen.append(tables) or count(tables, by))
    tables = CrashTables.from_folder(spark, sf0001)
    dated = CrashTables(None, None, **{n: tables.table(n).withColumn("year", F.coalesce(F.year("LOAD_TS"), F.lit(0)))
                                       for n in tallies.TALLIED_TABLES})
    tallies.tally_changes(dated, "year")
    assert not [n for n in tallies.TALLIED_TABLES if "Join" in plan(seen[0].table(n))]


def test_counts_are_shared_among_small_tasks(spark, sf0001, monkeypatch):
    size, seen, store = "spark.sql.adaptive.advisoryPartitionSizeInBytes", {}, tallies.stored
    monkeypatch.setattr(tallies, "stored", lambda df, name: seen.update({name: spark.conf.get(size)}) or store(df, name))
    before = spark.conf.get(size)
    crash_report(CrashTables.from_folder(spark, sf0001))
    assert seen["tallies"] == "8m" and spark.conf.get(size) == before
