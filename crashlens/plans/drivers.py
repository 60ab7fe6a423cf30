"""Questions about people: who causes crashes, and what of their details can be published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.versions import latest_versions
from crashlens.plans.breakdowns import LATEST_UNIT_VERSIONS_SQL, latest_unit_versions
from crashlens.schema import PERSON_KEY, TABLE_COLUMNS
from crashlens.session import stored, work_path
from crashlens.sources.tables import CrashTables


# ---------------------------------------------------------------- who causes crashes

def fault_ratio_by_driver_group(units: DataFrame, persons: DataFrame) -> DataFrame:
    """How often drivers of a gender and age are in the unit at fault, against how often in the other one.

    Only crashes of exactly two units count, and only if one of them alone has a
    contributing factor: it is at fault. A driver's age is rounded down to tens;
    NULL is a gender and an age of its own. A unit counts once for each group
    that a driver of it belongs to. The ratio is NULL where no such driver was in
    a unit without fault.
    """
    factor = F.coalesce(F.col("CONTRIB_FACTR_1_ID") != "NA", F.lit(False)) | F.coalesce(F.col("CONTRIB_FACTR_2_ID") != "NA", F.lit(False))
    current = latest_unit_versions(units).select("CRASH_ID", F.struct("UNIT_NBR", factor.alias("at_fault")).alias("unit"))
    # First and last unit tell everything about a crash of two, so no crash's units are ever gathered.
    pairs = (current.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("units"), F.array(F.min("unit"), F.max("unit")).alias("both"))
             .where("units = 2 AND both[0].at_fault <> both[1].at_fault").select("CRASH_ID", F.inline("both")))
    drivers = (persons.where(F.col("PRSN_TYPE_ID").startswith("DRIVER"))
               .select("CRASH_ID", "UNIT_NBR", F.col("PRSN_GNDR_ID").alias("gender"),
                       (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int").alias("age_from")).distinct())
    counted = (pairs.join(drivers, ["CRASH_ID", "UNIT_NBR"]).groupBy("gender", "age_from")
               .agg(F.count_if("at_fault").alias("at_fault_units"), F.count_if(~F.col("at_fault")).alias("other_units")))
    return counted.withColumn("fault_ratio", F.try_divide(F.col("at_fault_units").cast("double"), "other_units"))


FAULT_RATIO_BY_DRIVER_GROUP_SQL = f"""
WITH current_units AS (
  SELECT CRASH_ID, UNIT_NBR, coalesce(CONTRIB_FACTR_1_ID <> 'NA', false) OR coalesce(CONTRIB_FACTR_2_ID <> 'NA', false) AS at_fault
  FROM ({LATEST_UNIT_VERSIONS_SQL})),
pairs AS (SELECT CRASH_ID FROM current_units GROUP BY CRASH_ID HAVING count(*) = 2 AND count(*) FILTER (WHERE at_fault) = 1),
drivers AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_GNDR_ID AS gender, CAST(floor(PRSN_AGE / 10.0) * 10 AS INTEGER) AS age_from
  FROM primary_person WHERE starts_with(PRSN_TYPE_ID, 'DRIVER')),
counted AS (
  SELECT gender, age_from, count(*) FILTER (WHERE at_fault) AS at_fault_units, count(*) FILTER (WHERE NOT at_fault) AS other_units
  FROM current_units SEMI JOIN pairs USING (CRASH_ID) JOIN drivers USING (CRASH_ID, UNIT_NBR) GROUP BY gender, age_from)
SELECT *, CASE WHEN other_units > 0 THEN CAST(at_fault_units AS DOUBLE) / other_units END AS fault_ratio FROM counted
"""


# ---------------------------------------------------------------- publishing people

FEWEST_ALIKE = 10
SHOWN = ("gender", "ethnicity", "age_from", "age_to", "zip")


def _shown_at(level: int) -> dict[str, F.Column]:
    """What a level shows of ``age`` and ``place`` (a five-character zip)."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    nothing = F.lit(None)
    return {"age_from": [F.col("age"), band, band, nothing][level - 1].cast("int"),
            "age_to": [F.col("age"), band + 9, band + 9, nothing][level - 1].cast("int"),
            "zip": [F.col("place"), F.substring("place", 1, 3), nothing, nothing][level - 1].cast("string")}


def anonymous_people(persons: DataFrame, fewest: int = FEWEST_ALIKE) -> DataFrame:
    """The current version of every person with the ``level`` at which they can be shown, NULL if at none.

    Level 1 shows age and zip, 2 a ten-year band and three characters of the zip,
    3 the band alone, 4 neither. People are released at the first level at which
    at least ``fewest`` of those not yet released look the same. Levels are worked
    out on the number of people for each combination of details, not on people.
    """
    current = latest_versions(persons, PERSON_KEY, "LOAD_TS").select(
        F.struct(F.col("PRSN_GNDR_ID").alias("gender"), F.col("PRSN_ETHNICITY_ID").alias("ethnicity"), F.col("PRSN_AGE").alias("age"),
                 F.substring(F.trim("DRVR_ZIP"), 1, 5).alias("place")).alias("details"),
        F.col("PRSN_INJRY_SEV_ID").alias("injury_severity"))
    current = stored(current, "current_people")
    left = current.groupBy("details").agg(F.count(F.lit(1)).alias("people"))
    released = []
    for level in range(1, 5):
        look = F.struct(*(c.alias(n) for n, c in ({"gender": F.col("gender"), "ethnicity": F.col("ethnicity")} | _shown_at(level)).items()))
        looking = left.select("*", "details.*").select("details", "people", look.alias("look"))
        alike = looking.groupBy("look").agg(F.sum("people").alias("alike"))
        split = stored(looking.join(alike, "look").withColumn("level", F.lit(level)), f"people_level_{level}")
        released.append(split.where(F.col("alike") >= fewest).select("details", "level", "look"))
        left = split.where(F.col("alike") < fewest).select("details", "people")
    found = released[0].unionAll(released[1]).unionAll(released[2]).unionAll(released[3])
    return current.join(found, "details", "left").select("level", *(f"look.{c}" for c in SHOWN), "injury_severity")


def release_people(persons: DataFrame, out_path: str, fewest: int = FEWEST_ALIKE) -> tuple[DataFrame, int]:
    """Write everyone who can be shown to a new table; returns it and how many people were withheld."""
    people = stored(anonymous_people(persons, fewest), "anonymous_people")
    people.where("level IS NOT NULL").write.mode("errorifexists").parquet(out_path)
    return persons.sparkSession.read.parquet(out_path), people.where("level IS NULL").count()


def _release_sql() -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in TABLE_COLUMNS["primary_person"])
    band = "CAST(floor(age / 10.0) * 10 AS INTEGER)"
    shown = [("age", "age", "place"), (band, f"{band} + 9", "place[1:3]"), (band, f"{band} + 9", "NULL"), ("NULL", "NULL", "NULL")]
    steps, left = [], "people"
    for level, (low, high, place) in enumerate(shown, 1):
        steps.append(f"""level_{level} AS (
  SELECT *, count(*) OVER (PARTITION BY gender, ethnicity, age_from, age_to, zip) AS alike FROM (
    SELECT gender, ethnicity, age, place, injury_severity, CAST({low} AS INTEGER) AS age_from, CAST({high} AS INTEGER) AS age_to,
           CAST({place} AS VARCHAR) AS zip FROM {left}))""")
        left = f"(SELECT * FROM level_{level} WHERE alike < {FEWEST_ALIKE})"
    rows = " UNION ALL ".join(f"SELECT {n} AS level, {', '.join(SHOWN)}, injury_severity FROM level_{n} WHERE alike >= {FEWEST_ALIKE}"
                              for n in range(1, 5))
    return f"""
WITH people AS (
  SELECT PRSN_GNDR_ID AS gender, PRSN_ETHNICITY_ID AS ethnicity, PRSN_AGE AS age, trim(DRVR_ZIP, ' ')[1:5] AS place,
         PRSN_INJRY_SEV_ID AS injury_severity
  FROM primary_person
  QUALIFY row_number() OVER (PARTITION BY {', '.join(PERSON_KEY)} ORDER BY LOAD_TS DESC NULLS LAST, {order}) = 1),
{', '.join(steps)}
{rows}
"""


ANONYMOUS_PERSON_RELEASE_SQL = _release_sql()


# ---------------------------------------------------------------- runners over a folder

def run_fault_ratio_by_driver_group(spark: SparkSession, folder: str) -> DataFrame:
    tables = CrashTables.from_folder(spark, folder)
    return fault_ratio_by_driver_group(tables.units, tables.primary_person)


def run_anonymous_person_release(spark: SparkSession, folder: str) -> DataFrame:
    """The people of a folder that can be shown, written to the shared work folder."""
    released, withheld = release_people(CrashTables.from_folder(spark, folder).primary_person, work_path(spark, "people"))
    print(f"{withheld} people were withheld")
    return released
