"""The live report equals the batch report over the rows that have arrived."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from crashlens.plans.report import crash_report
from crashlens.plans.tallies import TALLIED_TABLES
from crashlens.sources.tables import CrashTables
from crashlens.streaming import jobs, sinks

CUTS = ["2024-06-01", "2024-07-01", "2030-01-01"]


def deliver(spark, folder, landing, k) -> None:
    """Land the rows loaded between two of the dates."""
    after = CUTS[k - 1] if k else "1970-01-01"
    for name in TALLIED_TABLES:
        rows = spark.read.parquet(f"{folder}/{name}.parquet").where((F.col("LOAD_TS") >= after) & (F.col("LOAD_TS") < CUTS[k]))
        rows.coalesce(1).write.mode("append").parquet(f"{landing}/{name}")


def feeds(spark, landing) -> dict:
    return {name: spark.readStream.schema(spark.read.parquet(f"{landing}/{name}").schema).option("maxFilesPerTrigger", 1)
            .parquet(f"{landing}/{name}") for name in TALLIED_TABLES}


def expected(spark, landing) -> list[str]:
    tables = CrashTables(None, None, **{name: spark.read.parquet(f"{landing}/{name}") for name in TALLIED_TABLES})
    return sorted(map(repr, crash_report(tables).collect()))


def reported(spark, out) -> list[str]:
    return sorted(map(repr, jobs.read_crash_report(spark, out).collect()))


def test_each_refresh_adds_what_is_new(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FOLD_AFTER", 2)
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    for k in range(len(CUTS)):
        deliver(spark, sf0001, landing, k)
        arriving = feeds(spark, landing)
        jobs.await_all(jobs.start_crash_report(arriving, out, {"availableNow": True}))
        jobs.refresh_report(spark, out, {name: df.schema for name, df in arriving.items()})
        assert reported(spark, out) == expected(spark, landing)
    assert sinks.finished_folders(spark, f"{out}/folded/units")
    versions = len(sinks.finished_folders(spark, f"{out}/report"))
    jobs.refresh_report(spark, out, {name: df.schema for name, df in arriving.items()})
    assert len(sinks.finished_folders(spark, f"{out}/report")) == versions  # nothing new, nothing written


def test_failed_refreshes_are_tried_again(spark, sf0001, tmp_path, monkeypatch):
    landing, out, calls, assemble = f"{tmp_path}/landing", f"{tmp_path}/out", [], jobs.assemble

    def fails_at_first(answers):
        calls.append(1)
        if len(calls) < 3:
            raise OSError("storage is away")
        return assemble(answers)

    monkeypatch.setattr(jobs, "assemble", fails_at_first)
    deliver(spark, sf0001, landing, 0)
    queries = jobs.start_crash_report(feeds(spark, landing), out, refresh_seconds=3)
    end = time.monotonic() + 120
    while time.monotonic() < end and not (sinks.newest_batch(spark, f"{out}/progress") and reported(spark, out) == expected(spark, landing)):
        time.sleep(1)
    for query in queries:
        query.stop()
    assert len(calls) >= 3 and reported(spark, out) == expected(spark, landing)


def test_queries_stop_when_refreshes_keep_failing(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "REFRESH_ATTEMPTS", 2)
    monkeypatch.setattr(jobs, "refresh_report", lambda *_: 1 / 0)
    monkeypatch.setattr("threading.excepthook", lambda _: None)
    deliver(spark, sf0001, f"{tmp_path}/landing", 0)
    queries = jobs.start_crash_report(feeds(spark, f"{tmp_path}/landing"), f"{tmp_path}/out", refresh_seconds=1)
    end = time.monotonic() + 60
    while time.monotonic() < end and any(q.isActive for q in queries):
        time.sleep(0.5)
    assert not any(q.isActive for q in queries)
