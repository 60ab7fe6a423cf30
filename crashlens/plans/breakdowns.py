"""Breakdowns over every group, current unit versions and the per-crash summary.

These widen the batch questions: the same counts without top-n cuts, per
month, per crash, and on the current version of each unit. Aggregates that
need several distinct counts first reduce to one row per (group, crash), so
every shuffle carries partially aggregated rows and a hot group is spread by
its crash ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.text import contains_any
from crashlens.functions.time import lag_days
from crashlens.operators.ranking import desc
from crashlens.operators.versions import latest_versions, version_order
from crashlens.plans.analyses import licensed_speeding_units
from crashlens.schema import UNIT_COLUMNS, UNIT_KEY
from crashlens.sources.tables import CrashTables

LATE_AFTER_DAYS = 31


# ---------------------------------------------------------------- all-groups counts

def crashes_by_gender_all(persons: DataFrame) -> DataFrame:
    """Distinct crashes per recorded gender value, NULL as a group."""
    return (persons.groupBy(F.col("PRSN_GNDR_ID").alias("gender"))
            .agg(F.count_distinct("CRASH_ID").alias("crash_count")))


CRASHES_BY_GENDER_ALL_SQL = """
SELECT PRSN_GNDR_ID AS gender, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crash_count
FROM primary_person GROUP BY PRSN_GNDR_ID
"""


def units_by_body_style_all(units: DataFrame) -> DataFrame:
    """Distinct whole unit rows per body-style value, NULL as a group."""
    return (units.distinct().groupBy(F.col("VEH_BODY_STYL_ID").alias("body_style"))
            .agg(F.count(F.lit(1)).alias("unit_count")))


UNITS_BY_BODY_STYLE_ALL_SQL = """
SELECT VEH_BODY_STYL_ID AS body_style, CAST(count(*) AS BIGINT) AS unit_count
FROM (SELECT DISTINCT * FROM units) GROUP BY VEH_BODY_STYL_ID
"""


def state_ranking_by_gender(persons: DataFrame) -> DataFrame:
    """Every licence state ranked by distinct crashes within each gender value.

    ``rank`` is 1 plus the number of states of the same gender with a
    strictly larger count. The window only sees aggregated rows, one per
    (gender, state).
    """
    counted = (persons.groupBy(F.col("PRSN_GNDR_ID").alias("gender"),
                               F.col("DRVR_LIC_STATE_ID").alias("state"))
               .agg(F.count_distinct("CRASH_ID").alias("crash_count")))
    w = Window.partitionBy("gender").orderBy(desc("crash_count"))
    return counted.withColumn("rank", F.rank().over(w))


STATE_RANKING_BY_GENDER_SQL = """
SELECT gender, state, crash_count,
       CAST(rank() OVER (PARTITION BY gender ORDER BY crash_count DESC) AS INTEGER) AS rank
FROM (SELECT PRSN_GNDR_ID AS gender, DRVR_LIC_STATE_ID AS state,
             CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crash_count
      FROM primary_person GROUP BY PRSN_GNDR_ID, DRVR_LIC_STATE_ID)
"""


def speeding_units_by_make_and_state(charges: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct units with a licensed driver charged with speeding, per make and plate state."""
    return (licensed_speeding_units(charges, units, persons)
            .groupBy(F.col("VEH_MAKE_ID").alias("make"), F.col("VEH_LIC_STATE_ID").alias("state"))
            .agg(F.count_distinct("CRASH_ID", "UNIT_NBR").alias("unit_count")))


SPEEDING_UNITS_BY_MAKE_AND_STATE_SQL = """
SELECT u.VEH_MAKE_ID AS make, u.VEH_LIC_STATE_ID AS state,
       CAST(count(DISTINCT (u.CRASH_ID, u.UNIT_NBR)) AS BIGINT) AS unit_count
FROM charges c
JOIN units u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
JOIN primary_person p ON p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR
WHERE contains(c.CHARGE, 'SPEED') AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
GROUP BY u.VEH_MAKE_ID, u.VEH_LIC_STATE_ID
"""


def colour_share_by_body_style(units: DataFrame) -> DataFrame:
    """Share of each colour among the distinct units of each body style.

    ``NA`` and NULL colours are left out of both the counts and the totals.
    The per-style totals are their own distinct count (a unit recorded with
    two colours counts once in its style), joined back on the style.
    """
    used = (units.where(F.col("VEH_COLOR_ID") != "NA")
            .select(F.col("VEH_BODY_STYL_ID").alias("body_style"),
                    F.col("VEH_COLOR_ID").alias("colour"), "CRASH_ID", "UNIT_NBR"))
    pairs = (used.groupBy("body_style", "colour")
             .agg(F.count_distinct("CRASH_ID", "UNIT_NBR").alias("unit_count")))
    totals = (used.groupBy(F.col("body_style").alias("_style"))
              .agg(F.count_distinct("CRASH_ID", "UNIT_NBR").alias("_total")))
    return (pairs.join(totals, pairs["body_style"].eqNullSafe(totals["_style"]))
            .select("body_style", "colour", "unit_count",
                    (F.col("unit_count") / F.col("_total")).alias("share")))


COLOUR_SHARE_BY_BODY_STYLE_SQL = """
WITH used AS (SELECT * FROM units WHERE VEH_COLOR_ID <> 'NA'),
pair AS (SELECT VEH_BODY_STYL_ID AS body_style, VEH_COLOR_ID AS colour,
                count(DISTINCT (CRASH_ID, UNIT_NBR)) AS n FROM used GROUP BY 1, 2),
tot AS (SELECT VEH_BODY_STYL_ID AS body_style, count(DISTINCT (CRASH_ID, UNIT_NBR)) AS t FROM used GROUP BY 1)
SELECT pair.body_style, pair.colour, CAST(pair.n AS BIGINT) AS unit_count, pair.n / tot.t AS share
FROM pair JOIN tot ON pair.body_style IS NOT DISTINCT FROM tot.body_style
"""


# ---------------------------------------------------------------- months and lags

def monthly_alcohol_crashes(units: DataFrame) -> DataFrame:
    """Distinct crashes per month of crash date, and how many involved alcohol.

    Two distinct counts in one pass: rows reduce to one per (month, crash)
    carrying an alcohol flag, then the month counts both.
    """
    alcohol = F.coalesce(contains_any("ALCOHOL", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"), F.lit(False))
    per_crash = (units.groupBy(F.trunc("CRASH_DATE", "month").alias("month"), "CRASH_ID")
                 .agg(F.max(alcohol.cast("int")).alias("_alcohol")))
    return (per_crash.groupBy("month")
            .agg(F.count("CRASH_ID").alias("crash_count"),
                 F.count(F.when(F.col("CRASH_ID").isNotNull() & (F.col("_alcohol") == 1), 1))
                 .alias("alcohol_crash_count")))


MONTHLY_ALCOHOL_CRASHES_SQL = """
SELECT CAST(date_trunc('month', CRASH_DATE) AS DATE) AS month,
       CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crash_count,
       CAST(count(DISTINCT CRASH_ID) FILTER (WHERE contains(CONTRIB_FACTR_1_ID, 'ALCOHOL')
                                            OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')) AS BIGINT)
         AS alcohol_crash_count
FROM units GROUP BY 1
"""


def load_lag_profile(units: DataFrame) -> DataFrame:
    """How late unit rows arrive after 00:00 UTC of their crash date, per crash month."""
    lag = lag_days(F.col("LOAD_TS"), F.col("CRASH_DATE"))
    return (units.select(F.trunc("CRASH_DATE", "month").alias("month"), lag.alias("_lag"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("unit_rows"),
                 F.count(F.when(F.col("_lag") >= LATE_AFTER_DAYS, 1)).alias("late_rows"),
                 F.max("_lag").alias("max_lag_days")))


LOAD_LAG_PROFILE_SQL = """
SELECT CAST(date_trunc('month', CRASH_DATE) AS DATE) AS month, CAST(count(*) AS BIGINT) AS unit_rows,
       CAST(count(*) FILTER (WHERE lag >= 31) AS BIGINT) AS late_rows, max(lag) AS max_lag_days
FROM (SELECT CRASH_DATE,
             (epoch_us(LOAD_TS) - epoch_us(CAST(CRASH_DATE AS TIMESTAMP))) / 86400000000.0 AS lag
      FROM units)
GROUP BY 1
"""


def crash_size_distribution(units: DataFrame) -> DataFrame:
    """Number of crashes by their number of distinct units."""
    sizes = (units.where(F.col("CRASH_ID").isNotNull())
             .groupBy("CRASH_ID").agg(F.count_distinct("UNIT_NBR").alias("units_in_crash")))
    return sizes.groupBy("units_in_crash").agg(F.count(F.lit(1)).alias("crash_count"))


CRASH_SIZE_DISTRIBUTION_SQL = """
SELECT CAST(units_in_crash AS BIGINT) AS units_in_crash, CAST(count(*) AS BIGINT) AS crash_count
FROM (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS units_in_crash FROM units
      WHERE CRASH_ID IS NOT NULL GROUP BY CRASH_ID)
GROUP BY 1
"""


# ---------------------------------------------------------------- current versions

def latest_unit_versions(units: DataFrame) -> DataFrame:
    """The current version of every unit: greatest ``LOAD_TS`` per (crash, unit)."""
    return latest_versions(units, UNIT_KEY, "LOAD_TS")


def _latest_units_sql() -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in UNIT_COLUMNS)
    return ("SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR "
            f"ORDER BY LOAD_TS DESC NULLS LAST, {order}) AS _rn FROM units) WHERE _rn = 1")


LATEST_UNIT_VERSIONS_SQL = _latest_units_sql()


def injuries_by_make_and_style(units: DataFrame) -> DataFrame:
    """Units, injuries, deaths and fatal units per make and body style, on current versions."""
    return (latest_unit_versions(units)
            .groupBy(F.col("VEH_MAKE_ID").alias("make"), F.col("VEH_BODY_STYL_ID").alias("body_style"))
            .agg(F.count(F.lit(1)).alias("unit_count"),
                 F.sum("TOT_INJRY_CNT").cast("long").alias("injury_count"),
                 F.sum("DEATH_CNT").cast("long").alias("death_count"),
                 F.count(F.when(F.col("DEATH_CNT") > 0, 1)).alias("fatal_units")))


INJURIES_BY_MAKE_AND_STYLE_SQL = f"""
SELECT VEH_MAKE_ID AS make, VEH_BODY_STYL_ID AS body_style, CAST(count(*) AS BIGINT) AS unit_count,
       CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS injury_count, CAST(sum(DEATH_CNT) AS BIGINT) AS death_count,
       CAST(count(*) FILTER (WHERE DEATH_CNT > 0) AS BIGINT) AS fatal_units
FROM ({LATEST_UNIT_VERSIONS_SQL}) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- crash summary

def crash_summary(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per crash of ``units`` with its units, people, harm, citations and damage.

    The unit side is one pass: per (crash, unit) the current version and the
    earliest crash date, then per crash the date, unit count and sums over
    current versions. People, citations and damaged-property texts are
    counted per crash on their own tables and joined on the crash id; all
    four sides are already partitioned by crash id when they meet.
    """
    per_unit = (units.where(F.col("CRASH_ID").isNotNull())
                .groupBy("CRASH_ID", "UNIT_NBR")
                .agg(F.min(version_order(units, "LOAD_TS")).alias("_best"),
                     F.min("CRASH_DATE").alias("_first_date")))
    current = per_unit.select(
        "CRASH_ID", "UNIT_NBR", "_first_date",
        F.col("_best._c{}".format(units.columns.index("TOT_INJRY_CNT"))).alias("_inj"),
        F.col("_best._c{}".format(units.columns.index("DEATH_CNT"))).alias("_death"))
    crashes = (current.groupBy("CRASH_ID")
               .agg(F.min("_first_date").alias("crash_date"),
                    F.count("UNIT_NBR").alias("unit_count"),
                    F.sum("_inj").cast("long").alias("injury_count"),
                    F.sum("_death").cast("long").alias("death_count")))
    people = (persons.groupBy("CRASH_ID")
              .agg(F.count_distinct("UNIT_NBR", "PRSN_NBR").alias("person_count")))
    citations = charges.groupBy("CRASH_ID").agg(F.count_distinct("CITATION_NBR").alias("citation_count"))
    items = damages.groupBy("CRASH_ID").agg(F.count_distinct("DAMAGED_PROPERTY").alias("damage_items"))
    joined = (crashes.join(people, "CRASH_ID", "left")
              .join(citations, "CRASH_ID", "left")
              .join(items, "CRASH_ID", "left"))
    return joined.select(
        "CRASH_ID", "crash_date", "unit_count",
        F.coalesce("person_count", F.lit(0)).cast("long").alias("person_count"),
        "injury_count", "death_count",
        F.coalesce("citation_count", F.lit(0)).cast("long").alias("citation_count"),
        F.coalesce("damage_items", F.lit(0)).cast("long").alias("damage_items"))


CRASH_SUMMARY_SQL = f"""
WITH u AS (SELECT CRASH_ID, min(CRASH_DATE) AS crash_date, count(DISTINCT UNIT_NBR) AS unit_count
           FROM units WHERE CRASH_ID IS NOT NULL GROUP BY CRASH_ID),
l AS (SELECT CRASH_ID, sum(TOT_INJRY_CNT) AS injury_count, sum(DEATH_CNT) AS death_count
      FROM ({LATEST_UNIT_VERSIONS_SQL}) GROUP BY CRASH_ID),
p AS (SELECT CRASH_ID, count(DISTINCT (UNIT_NBR, PRSN_NBR))
                       FILTER (WHERE UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL) AS n
      FROM primary_person GROUP BY CRASH_ID),
c AS (SELECT CRASH_ID, count(DISTINCT CITATION_NBR) AS n FROM charges GROUP BY CRASH_ID),
d AS (SELECT CRASH_ID, count(DISTINCT DAMAGED_PROPERTY) AS n FROM damages GROUP BY CRASH_ID)
SELECT u.CRASH_ID, u.crash_date, CAST(u.unit_count AS BIGINT) AS unit_count,
       CAST(coalesce(p.n, 0) AS BIGINT) AS person_count,
       CAST(l.injury_count AS BIGINT) AS injury_count, CAST(l.death_count AS BIGINT) AS death_count,
       CAST(coalesce(c.n, 0) AS BIGINT) AS citation_count, CAST(coalesce(d.n, 0) AS BIGINT) AS damage_items
FROM u LEFT JOIN l ON u.CRASH_ID = l.CRASH_ID LEFT JOIN p ON u.CRASH_ID = p.CRASH_ID
LEFT JOIN c ON u.CRASH_ID = c.CRASH_ID LEFT JOIN d ON u.CRASH_ID = d.CRASH_ID
"""


# ---------------------------------------------------------------- runners over a folder

def _t(spark: SparkSession, folder: str) -> CrashTables:
    return CrashTables.from_folder(spark, folder)


def run_crashes_by_gender_all(spark: SparkSession, folder: str) -> DataFrame:
    return crashes_by_gender_all(_t(spark, folder).primary_person)


def run_units_by_body_style_all(spark: SparkSession, folder: str) -> DataFrame:
    return units_by_body_style_all(_t(spark, folder).units)


def run_state_ranking_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return state_ranking_by_gender(_t(spark, folder).primary_person)


def run_speeding_units_by_make_and_state(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return speeding_units_by_make_and_state(t.charges, t.units, t.primary_person)


def run_colour_share_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    return colour_share_by_body_style(_t(spark, folder).units)


def run_monthly_alcohol_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_alcohol_crashes(_t(spark, folder).units)


def run_load_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return load_lag_profile(_t(spark, folder).units)


def run_crash_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return crash_size_distribution(_t(spark, folder).units)


def run_latest_unit_versions(spark: SparkSession, folder: str) -> DataFrame:
    return latest_unit_versions(_t(spark, folder).units)


def run_injuries_by_make_and_style(spark: SparkSession, folder: str) -> DataFrame:
    return injuries_by_make_and_style(_t(spark, folder).units)


def run_crash_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return crash_summary(t.units, t.primary_person, t.charges, t.damages)
