"""Licence codes, alcohol shares and helmet use: further questions over the crash tables.

``licence_codes_of_speeding_units`` puts the endorsement and restriction
tables to work: for each licence code, how many units carry it and how many
of those had a licensed driver charged with speeding. ``alcohol_share_by_make``
normalises alcohol-related units by the size of each make, so small and
large makes compare fairly. ``helmet_use_by_injury`` sets helmet use against
injury severity for people in motorcycle units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.text import contains_any
from crashlens.plans.analyses import licensed_speeding_units
from crashlens.plans.breakdowns import LATEST_UNIT_VERSIONS_SQL, latest_unit_versions
from crashlens.sources.tables import CrashTables


def licence_codes_of_speeding_units(units: DataFrame, persons: DataFrame, charges: DataFrame,
                                    endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per licence code: distinct units carrying it, and those with a licensed speeding driver.

    ``code_type`` is ``endorsement`` or ``restriction``; ``code`` the value as
    stored (NULL as a code of its own). Codes are reduced to distinct
    (crash, unit, code) first, and the speeding units to distinct keys, so
    the count is a semi-join flag per key, never a product of rows.
    """
    speeding = (licensed_speeding_units(charges, units, persons)
                .select("CRASH_ID", "UNIT_NBR").distinct().withColumn("_speeding", F.lit(1)))
    codes = (endorsements.select(F.lit("endorsement").alias("code_type"),
                                 F.col("DRVR_LIC_ENDORS_ID").alias("code"), "CRASH_ID", "UNIT_NBR")
             .unionByName(restrictions.select(F.lit("restriction").alias("code_type"),
                                              F.col("DRVR_LIC_RESTRIC_ID").alias("code"), "CRASH_ID", "UNIT_NBR"))
             .distinct())
    flagged = codes.join(speeding, ["CRASH_ID", "UNIT_NBR"], "left")
    return (flagged.groupBy("code_type", "code")
            .agg(F.count_distinct("CRASH_ID", "UNIT_NBR").alias("units_with_code"),
                 F.count_distinct(F.when(F.col("_speeding") == 1, F.col("CRASH_ID")),
                                  F.when(F.col("_speeding") == 1, F.col("UNIT_NBR"))).alias("speeding_units")))


LICENCE_CODES_OF_SPEEDING_UNITS_SQL = """
WITH speeding AS (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR
  FROM units u
  JOIN charges c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  JOIN primary_person p ON p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR
  WHERE contains(c.CHARGE, 'SPEED') AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')),
codes AS (
  SELECT DISTINCT 'endorsement' AS code_type, DRVR_LIC_ENDORS_ID AS code, CRASH_ID, UNIT_NBR FROM endorsements
  UNION
  SELECT DISTINCT 'restriction', DRVR_LIC_RESTRIC_ID, CRASH_ID, UNIT_NBR FROM restrictions)
SELECT code_type, code,
       CAST(count(DISTINCT (codes.CRASH_ID, codes.UNIT_NBR)) AS BIGINT) AS units_with_code,
       CAST(count(DISTINCT (codes.CRASH_ID, codes.UNIT_NBR)) FILTER (WHERE s.CRASH_ID IS NOT NULL) AS BIGINT)
         AS speeding_units
FROM codes LEFT JOIN speeding s ON s.CRASH_ID = codes.CRASH_ID AND s.UNIT_NBR = codes.UNIT_NBR
GROUP BY code_type, code
"""


def alcohol_share_by_make(units: DataFrame) -> DataFrame:
    """Per make and crash year: distinct units, those with an alcohol factor, and the share.

    A unit counts as alcohol-related when any of its rows lists ``ALCOHOL``
    in either contributing factor. One pass: rows reduce to one per
    (make, year, unit) with an alcohol flag, then the group counts both.
    """
    alcohol = F.coalesce(contains_any("ALCOHOL", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"), F.lit(False))
    per_unit = (units.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())
                .groupBy(F.col("VEH_MAKE_ID").alias("make"), F.year("CRASH_DATE").alias("crash_year"),
                         "CRASH_ID", "UNIT_NBR")
                .agg(F.max(alcohol.cast("int")).alias("_alcohol")))
    return (per_unit.groupBy("make", "crash_year")
            .agg(F.count(F.lit(1)).alias("unit_count"), F.sum("_alcohol").cast("long").alias("alcohol_units"))
            .withColumn("alcohol_share", F.col("alcohol_units") / F.col("unit_count")))


ALCOHOL_SHARE_BY_MAKE_SQL = """
SELECT make, crash_year, CAST(count(*) AS BIGINT) AS unit_count, CAST(sum(a) AS BIGINT) AS alcohol_units,
       sum(a) / count(*) AS alcohol_share
FROM (SELECT VEH_MAKE_ID AS make, CAST(year(CRASH_DATE) AS INTEGER) AS crash_year, CRASH_ID, UNIT_NBR,
             max(CASE WHEN coalesce(contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL'),
                                    false) THEN 1 ELSE 0 END) AS a
      FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL GROUP BY 1, 2, 3, 4)
GROUP BY make, crash_year
"""


def helmet_use_by_injury(units: DataFrame, persons: DataFrame, term: str = "MOTORCYCLE") -> DataFrame:
    """People in units whose current body style contains ``term``, by helmet use and injury severity.

    Units are reduced to their current versions first (a corrected body
    style wins); people meet them through a semi join on (crash, unit), so
    each person row counts once. ``person_rows`` counts rows (repeats
    included), ``crash_count`` distinct crashes; NULLs form groups.
    """
    riders = (latest_unit_versions(units).where(F.col("VEH_BODY_STYL_ID").contains(term))
              .select("CRASH_ID", "UNIT_NBR"))
    return (persons.join(riders, ["CRASH_ID", "UNIT_NBR"], "left_semi")
            .groupBy(F.col("PRSN_HELMET_ID").alias("helmet"), F.col("PRSN_INJRY_SEV_ID").alias("injury_severity"))
            .agg(F.count(F.lit(1)).alias("person_rows"), F.count_distinct("CRASH_ID").alias("crash_count")))


HELMET_USE_BY_INJURY_SQL = f"""
WITH riders AS (SELECT CRASH_ID, UNIT_NBR FROM ({LATEST_UNIT_VERSIONS_SQL}) x
                WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE'))
SELECT PRSN_HELMET_ID AS helmet, PRSN_INJRY_SEV_ID AS injury_severity,
       CAST(count(*) AS BIGINT) AS person_rows, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crash_count
FROM primary_person p
WHERE EXISTS (SELECT 1 FROM riders r WHERE r.CRASH_ID = p.CRASH_ID AND r.UNIT_NBR = p.UNIT_NBR)
GROUP BY 1, 2
"""


def run_helmet_use_by_injury(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables.from_folder(spark, folder)
    return helmet_use_by_injury(t.units, t.primary_person)


def run_licence_codes_of_speeding_units(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables.from_folder(spark, folder)
    return licence_codes_of_speeding_units(t.units, t.primary_person, t.charges, t.endorsements, t.restrictions)


def run_alcohol_share_by_make(spark: SparkSession, folder: str) -> DataFrame:
    return alcohol_share_by_make(CrashTables.from_folder(spark, folder).units)
