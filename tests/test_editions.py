"""Monthly editions equal the batch report over the rows loaded by then, however they are published."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from crashlens.plans import editions
from crashlens.plans.report import CRASH_REPORT_SQL, REPORT_COLUMNS, crash_report
from crashlens.plans.tallies import TALLIED_TABLES
from crashlens.sources.tables import CrashTables
from tests.oracle import duckdb_rows, normalise


def loaded_before(spark, folder, day) -> CrashTables:
    return CrashTables(None, None, **{name: spark.read.parquet(f"{folder}/{name}.parquet").where(F.col("LOAD_TS") < F.lit(day))
                                      for name in TALLIED_TABLES})


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_editions_equal_the_report_of_their_time(spark, request, folder):
    path = request.getfixturevalue(folder)
    found: dict[dt.date, list] = {}
    for month, *row in editions.run_crash_report_history(spark, path).collect():
        found.setdefault(month, []).append(row)
    months = duckdb_rows(path, " UNION ".join(f"SELECT CAST(date_trunc('month', LOAD_TS) AS DATE) FROM {t}" for t in TALLIED_TABLES))[1]
    assert sorted(found) == sorted(m for m, in months)
    for month in sorted(found)[::7] + [max(found)]:
        end = (month + dt.timedelta(days=32)).replace(day=1)
        tables = "|".join(TALLIED_TABLES)
        sql = re.sub(rf"\b(FROM|JOIN) ({tables})\b(?: (?!WHERE|JOIN|GROUP|ON)(\w+))?",
                     lambda m: f"{m[1]} (SELECT * FROM {m[2]} WHERE LOAD_TS < '{end}') {m[3] or m[2]}", CRASH_REPORT_SQL)
        assert normalise(found[month]) == normalise(duckdb_rows(path, sql)[1]), month


def test_months_may_come_one_at_a_time_or_together(spark, sf0001, tmp_path):
    together = editions.run_crash_report_history(spark, sf0001)
    root, days = str(tmp_path), [dt.datetime(2023, 3, 1), dt.datetime(2023, 4, 1), dt.datetime(2024, 9, 1), dt.datetime(2030, 1, 1)]
    before = None
    for day in days:
        published = editions.publish_editions(loaded_before(spark, sf0001, day), root)
        if before is not None:
            assert before.exceptAll(published).isEmpty()
        before = published
    assert published.exceptAll(together).isEmpty() and together.exceptAll(published).isEmpty()
    again = editions.publish_editions(loaded_before(spark, sf0001, days[-1]), root)
    assert again.count() == published.count()


def test_last_edition_is_the_batch_report(spark, odd):
    all_editions = editions.run_crash_report_history(spark, odd)
    last = all_editions.join(all_editions.agg(F.max("month").alias("month")), "month").select(*REPORT_COLUMNS)
    assert sorted(map(repr, last.collect())) == sorted(map(repr, crash_report(CrashTables.from_folder(spark, odd)).collect()))


def test_no_rows_no_edition(spark, sf0001, tmp_path):
    assert editions.publish_editions(loaded_before(spark, sf0001, dt.datetime(2000, 1, 1)), str(tmp_path)).count() == 0
