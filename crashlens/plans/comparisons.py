"""The crash report held against other versions of itself."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.time import day_start_micros
from crashlens.plans.report import (CRASH_REPORT_SQL, CRASH_REPORT_WITH_TIES_SQL, answer, answers_with_ties, assemble,
                                    crash_report)
from crashlens.plans.tallies import counted_columns
from crashlens.session import work_path
from crashlens.sources.tables import CrashTables

ON_TIME_DAYS = 31
REPORT_TABLES = ("units", "primary_person", "charges", "damages")
# The analyses of both reports in the order of the questions.
QUESTIONS = (
    ("crashes_by_gender", "crashes_by_gender"),
    ("units_by_body_style", "units_by_body_style"),
    ("top_state_by_gender", "top_states_with_ties"),
    ("makes_by_injury_rank", "makes_by_injury_ordinal"),
    ("ethnicity_by_body_style", "ethnicity_by_body_style_all"),
    ("top_alcohol_zips", "top_alcohol_zips_with_ties"),
    ("insured_no_damage_crashes", "insured_no_damage_crash_ids"),
    ("top_speeding_makes", "top_speeding_makes_with_ties"),
)


def side_by_side(first: DataFrame, second: DataFrame, keys: list[str], names: tuple[str, str]) -> DataFrame:
    """``value`` and ``position`` of two reports per key, NULL where a report lacks it; ``in_<name>`` tells which have it.

    Keys are compared with NULL equal to NULL and occur once in each report.
    """
    both = first.withColumn("_side", F.lit(names[0])).unionByName(second.withColumn("_side", F.lit(names[1])))
    return both.groupBy(*keys).agg(*[
        made for name in names for made in (
            F.max(F.when(F.col("_side") == name, F.col("value"))).alias(f"{name}_value"),
            F.max(F.when(F.col("_side") == name, F.col("position"))).alias(f"{name}_position"),
            F.bool_or(F.col("_side") == name).alias(f"in_{name}"))])


# ---------------------------------------------------------------- late rows

def on_time_tables(tables: CrashTables, days: int, out_root: str) -> CrashTables:
    """The report's tables with only the rows loaded within ``days`` days of their crash.

    A crash happened on the earliest date that its unit rows name; rows of a
    crash without units are left out. The tables are written once under
    ``out_root``, which must be new, since every answer reads them.
    """
    limit = day_start_micros(F.date_add(F.min("CRASH_DATE"), days)).alias("_limit")
    limits = tables.units.groupBy("CRASH_ID").agg(limit)
    for name in REPORT_TABLES:
        rows = tables.table(name)
        on_time = rows.join(limits, "CRASH_ID").where(F.unix_micros("LOAD_TS") < F.col("_limit"))
        on_time.select(rows.columns).write.parquet(f"{out_root}/{name}.parquet")
    return CrashTables.from_folder(tables.units.sparkSession, out_root)


def late_correction_impact(tables: CrashTables, out_root: str, days: int = ON_TIME_DAYS) -> DataFrame:
    """How each line of the crash report changes when rows that were loaded late are left out."""
    counted = CrashTables(None, None, **{name: counted_columns(name, tables.table(name), ["CRASH_DATE", "LOAD_TS"]) for name in REPORT_TABLES})
    timely = crash_report(on_time_tables(counted, days, out_root))
    compared = side_by_side(crash_report(tables), timely, ["analysis", "label", "detail"], ("all", "timely"))
    return compared.select("analysis", "label", "detail", "all_value", "timely_value",
                           (F.col("timely_value") - F.col("all_value")).alias("value_change"), "all_position", "timely_position")


def _late_correction_sql() -> str:
    timely = ", ".join(
        f"timely_{name} AS (SELECT t.* FROM {name} t JOIN first_days USING (CRASH_ID) "
        f"WHERE epoch_us(t.LOAD_TS) < epoch_us(CAST(first_day + {ON_TIME_DAYS} AS TIMESTAMP)))" for name in REPORT_TABLES)
    report = re.sub(rf"\b(FROM|JOIN) ({'|'.join(REPORT_TABLES)})\b", r"\1 timely_\2", CRASH_REPORT_SQL)
    return f"""
WITH first_days AS (SELECT CRASH_ID, min(CRASH_DATE) AS first_day FROM units GROUP BY CRASH_ID), {timely},
every AS ({CRASH_REPORT_SQL}), timely AS ({report})
SELECT coalesce(e.analysis, t.analysis) AS analysis, coalesce(e.label, t.label) AS label, coalesce(e.detail, t.detail) AS detail,
       e.value AS all_value, t.value AS timely_value, t.value - e.value AS value_change,
       e.position AS all_position, t.position AS timely_position
FROM every e FULL JOIN timely t
  ON e.analysis = t.analysis AND e.label IS NOT DISTINCT FROM t.label AND e.detail IS NOT DISTINCT FROM t.detail
"""


LATE_CORRECTION_IMPACT_SQL = _late_correction_sql()


# ---------------------------------------------------------------- batch and exploratory answers

def compare_report_versions(tables: CrashTables) -> DataFrame:
    """The batch report's answers beside the exploratory ones, question by question.

    The exploratory answer that lists crashes is compared by their number, so
    all compared answers are small.
    """
    exploratory = answers_with_ties(tables)
    name = QUESTIONS[6][1]
    crashes = exploratory[6].agg(F.count("label").alias("crash_count"))
    exploratory[6] = answer(name, crashes, "crash_count")

    def numbered(report: DataFrame, side: int) -> DataFrame:
        names = F.array(*[F.lit(q[side]) for q in QUESTIONS])
        return report.withColumn("question", F.array_position(names, F.col("analysis")).cast("int")).drop("analysis")

    compared = side_by_side(numbered(crash_report(tables), 0), numbered(assemble(exploratory), 1),
                            ["question", "label", "detail"], ("job", "script"))
    agrees = F.col("in_job") & F.col("in_script") & F.col("job_value").eqNullSafe(F.col("script_value"))
    return compared.select("question", "label", "detail", "job_value", "script_value", "job_position", "script_position",
                           agrees.alias("agrees"))


def _compare_versions_sql() -> str:
    def question(side: int) -> str:
        return "CASE analysis " + " ".join(f"WHEN '{q[side]}' THEN {i}" for i, q in enumerate(QUESTIONS, 1)) + " END"

    listed = QUESTIONS[6][1]
    return f"""
WITH job AS (SELECT {question(0)} AS question, label, detail, value, position FROM ({CRASH_REPORT_SQL})),
ties AS ({CRASH_REPORT_WITH_TIES_SQL}),
script AS (
    SELECT {question(1)} AS question, label, detail, value, position FROM ties WHERE analysis <> '{listed}'
    UNION ALL SELECT 7, NULL, NULL, count(DISTINCT label), 1 FROM ties WHERE analysis = '{listed}')
SELECT CAST(coalesce(j.question, s.question) AS INTEGER) AS question, coalesce(j.label, s.label) AS label,
       coalesce(j.detail, s.detail) AS detail, j.value AS job_value, s.value AS script_value,
       j.position AS job_position, s.position AS script_position,
       j.question IS NOT NULL AND s.question IS NOT NULL AND j.value IS NOT DISTINCT FROM s.value AS agrees
FROM job j FULL JOIN script s
  ON j.question = s.question AND j.label IS NOT DISTINCT FROM s.label AND j.detail IS NOT DISTINCT FROM s.detail
"""


COMPARE_REPORT_VERSIONS_SQL = _compare_versions_sql()


# ---------------------------------------------------------------- runners over a folder

def run_late_correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    return late_correction_impact(CrashTables.from_folder(spark, folder), work_path(spark, "on_time_tables"))


def run_compare_report_versions(spark: SparkSession, folder: str) -> DataFrame:
    return compare_report_versions(CrashTables.from_folder(spark, folder))
