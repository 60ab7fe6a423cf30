"""The crash questions of the batch job, as lazy DataFrame plans.

Each analysis takes the tables it reads and returns a DataFrame that carries
the measure as well as the label. Ties the questions leave open are broken
by the label, ascending, NULLs last, so answers are repeatable.

Notes on the semantics, kept on purpose:

* ``crashes_by_gender`` has no death filter: it counts crashes involving a
  person of the gender.
* ``makes_by_injury_rank`` sums injuries over fatal units including repeated
  rows, and does not add the deaths themselves.
* ``insured_no_damage_crashes`` compares damage scales as text, so
  ``NO DAMAGE`` counts as above ``DAMAGED 4``.
* ``top_offence_states`` keeps NULL and ``NA`` plate states; a NULL state can
  take a place in the top set and then matches nothing in
  ``top_speeding_makes``.

The counting functions take ``by``, names of columns that every table has:
each of their values is then counted on its own, as if it had tables of its own.

Every ``*_SQL`` constant states the same answer in DuckDB SQL over views
named like the tables, with the default arguments; the tests compare them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.codes import is_numeric_code
from crashlens.functions.text import contains_any
from crashlens.operators.ranking import asc, desc, nth_per_group, rank_band, top_n
from crashlens.schema import (
    BODY_STYLE_PLACEHOLDERS, DAMAGE_SCALE_EXCLUDED, DAMAGE_SCALE_THRESHOLD,
    ETHNICITY_PLACEHOLDERS, LICENSED_TYPES,
)
from crashlens.sources.tables import CrashTables

# DuckDB test for a numeric plate-state code (see functions.codes).
NUMERIC_CODE_DUCKDB = (
    "(coalesce(regexp_matches({c}, '^\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*$'), false) "
    "AND TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NOT NULL)"
)


def _by_unit(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of a unit brought together, so that dropping copies and the join on the unit share one shuffle."""
    return rows.repartition(*by, "CRASH_ID", "UNIT_NBR")


def _alcohol_units(units: DataFrame) -> DataFrame:
    return units.where(contains_any("ALCOHOL", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"))


# ---------------------------------------------------------------- crashes_by_gender

def crashes_by_gender(persons: DataFrame, gender: str = "MALE") -> DataFrame:
    """Distinct crashes with a person whose gender equals ``gender`` exactly.

    One row, ``crash_count``; 0 when nobody matches. No death filter.
    """
    return (persons.where(F.col("PRSN_GNDR_ID") == gender)
            .agg(F.count_distinct("CRASH_ID").alias("crash_count")))


CRASHES_BY_GENDER_SQL = """
SELECT CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crash_count
FROM primary_person WHERE PRSN_GNDR_ID = 'MALE'
"""


# ---------------------------------------------------------------- units_by_body_style

def units_by_body_style(units: DataFrame, term: str = "MOTORCYCLE", regex: bool = False) -> DataFrame:
    """Distinct whole unit rows whose body style contains ``term``, or matches it somewhere if it is a ``regex``.

    Counts rows, not crashes: two versions of one unit count twice, exact
    copies once. The filter runs before the de-duplication.
    """
    style = F.col("VEH_BODY_STYL_ID")
    return (units.where(style.rlike(term) if regex else style.contains(term)).distinct()
            .agg(F.count(F.lit(1)).alias("unit_count")))


UNITS_BY_BODY_STYLE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS unit_count
FROM (SELECT DISTINCT * FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE'))
"""


# ---------------------------------------------------------------- top_state_by_gender

def crashes_per_state_for_gender(persons: DataFrame, gender: str, by: Sequence[str] = ()) -> DataFrame:
    return (persons.where(F.col("PRSN_GNDR_ID") == gender)
            .groupBy(*by, F.col("DRVR_LIC_STATE_ID").alias("state"))
            .agg(F.count_distinct("CRASH_ID").alias("crash_count")))


def top_state_by_gender(persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """Driver-licence state with the most crashes involving ``gender``.

    NULL and ``NA`` are states of their own; ties go to the smaller state,
    NULL last. No matching person gives no row.
    """
    counted = crashes_per_state_for_gender(persons, gender)
    return counted.orderBy(desc("crash_count"), asc("state")).limit(1)


TOP_STATE_BY_GENDER_SQL = """
SELECT DRVR_LIC_STATE_ID AS state, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crash_count
FROM primary_person WHERE PRSN_GNDR_ID = 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY crash_count DESC, state ASC NULLS LAST
LIMIT 1
"""


# ---------------------------------------------------------------- makes_by_injury_rank

def injuries_per_make_in_fatal_units(units: DataFrame) -> DataFrame:
    return (units.where(F.col("DEATH_CNT") > 0)
            .groupBy(F.col("VEH_MAKE_ID").alias("make"))
            .agg(F.sum("TOT_INJRY_CNT").cast("long").alias("injury_count")))


def makes_by_injury_rank(units: DataFrame, start_rank: int = 5, end_rank: int = 15) -> DataFrame:
    """Makes whose injury rank lies in ``[start_rank, end_rank]``.

    Injuries are summed over units with a death, repeated rows included;
    deaths are not added. ``rank()`` leaves gaps after ties, and NULL sums
    rank last.
    """
    summed = injuries_per_make_in_fatal_units(units)
    return rank_band(summed, [desc("injury_count")], start_rank, end_rank)


MAKES_BY_INJURY_RANK_SQL = """
SELECT make, injury_count, rank FROM (
  SELECT VEH_MAKE_ID AS make, CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS injury_count,
         CAST(rank() OVER (ORDER BY sum(TOT_INJRY_CNT) DESC NULLS LAST) AS INTEGER) AS rank
  FROM units WHERE DEATH_CNT > 0 GROUP BY VEH_MAKE_ID)
WHERE rank BETWEEN 5 AND 15
"""


# ---------------------------------------------------------------- ethnicity_by_body_style

def ethnicity_counts_by_body_style(units: DataFrame, persons: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Joined person rows per (body style, ethnicity), without forming the join.

    People are first counted per (crash, unit, ethnicity) and body styles
    reduced to distinct (crash, unit, style) triples; the sum of the counts
    over the meeting keys equals the number of joined rows. A unit with
    thousands of person rows therefore contributes one partially aggregated
    row per ethnicity instead of thousands of joined rows.
    """
    styles = (units.where(F.col("VEH_BODY_STYL_ID").isNotNull()
                          & ~F.col("VEH_BODY_STYL_ID").isin(list(BODY_STYLE_PLACEHOLDERS)))
              .select(*by, "CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID").transform(_by_unit, by).distinct())
    people = (persons.where(F.col("PRSN_ETHNICITY_ID").isNotNull()
                            & ~F.col("PRSN_ETHNICITY_ID").isin(list(ETHNICITY_PLACEHOLDERS)))
              .select(*by, "CRASH_ID", "UNIT_NBR", "PRSN_ETHNICITY_ID").transform(_by_unit, by)
              .groupBy(*by, "CRASH_ID", "UNIT_NBR", "PRSN_ETHNICITY_ID").agg(F.count(F.lit(1)).alias("_n")))
    return (styles.join(people, [*by, "CRASH_ID", "UNIT_NBR"])
            .groupBy(*by, F.col("VEH_BODY_STYL_ID").alias("body_style"),
                     F.col("PRSN_ETHNICITY_ID").alias("ethnicity"))
            .agg(F.sum("_n").cast("long").alias("person_count")))


def ethnicity_by_body_style(units: DataFrame, persons: DataFrame, position: int = 1) -> DataFrame:
    """Per body style, the ethnic group at frequency ``position``.

    People are counted as joined rows (repeats count) against the distinct
    (crash, unit, body style) triples. Placeholder body styles and
    ethnicities, and NULLs, are dropped. Styles with fewer groups vanish.
    """
    counted = ethnicity_counts_by_body_style(units, persons)
    return nth_per_group(counted, ["body_style"], [desc("person_count"), asc("ethnicity")], position)


ETHNICITY_BY_BODY_STYLE_SQL = """
WITH t AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units),
g AS (
  SELECT t.VEH_BODY_STYL_ID AS body_style, p.PRSN_ETHNICITY_ID AS ethnicity, count(*) AS person_count
  FROM t JOIN primary_person p ON t.CRASH_ID = p.CRASH_ID AND t.UNIT_NBR = p.UNIT_NBR
  WHERE t.VEH_BODY_STYL_ID NOT IN ('NA', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)', 'UNKNOWN')
    AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1, 2)
SELECT body_style, ethnicity, CAST(person_count AS BIGINT) AS person_count FROM (
  SELECT *, row_number() OVER (PARTITION BY body_style ORDER BY person_count DESC, ethnicity ASC) AS rn FROM g)
WHERE rn = 1
"""


# ---------------------------------------------------------------- alcohol zip codes

def alcohol_crash_zips(units: DataFrame, persons: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct alcohol-related crashes per driver zip code, every zip.

    People with a zip whose unit lists ``ALCOHOL`` in either contributing
    factor. A semi join keeps one row per person whatever the number of
    matching unit rows, so repeated unit rows never multiply the join.
    """
    alcohol = _alcohol_units(units).select(*by, "CRASH_ID", "UNIT_NBR")
    return (persons.where(F.col("DRVR_ZIP").isNotNull())
            .select(*by, "CRASH_ID", "UNIT_NBR", "DRVR_ZIP")
            .join(alcohol, [*by, "CRASH_ID", "UNIT_NBR"], "left_semi")
            .groupBy(*by, F.col("DRVR_ZIP").alias("zip"))
            .agg(F.count_distinct("CRASH_ID").alias("crash_count")))


ALCOHOL_CRASH_ZIPS_SQL = """
SELECT p.DRVR_ZIP AS zip, CAST(count(DISTINCT p.CRASH_ID) AS BIGINT) AS crash_count
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE p.DRVR_ZIP IS NOT NULL
  AND (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL'))
GROUP BY p.DRVR_ZIP
"""


def top_alcohol_zips(units: DataFrame, persons: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` driver zip codes with the most alcohol-related crashes.

    Ordered by crash count descending, then zip; ``position`` numbers them.
    No vehicle-type filter applies; a zip of ``NA`` is an ordinary zip.
    """
    return top_n(alcohol_crash_zips(units, persons), [desc("crash_count"), asc("zip")], n)


TOP_ALCOHOL_ZIPS_SQL = f"""
SELECT zip, crash_count, position FROM (
  SELECT zip, crash_count,
         CAST(row_number() OVER (ORDER BY crash_count DESC, zip ASC) AS INTEGER) AS position
  FROM ({ALCOHOL_CRASH_ZIPS_SQL}))
WHERE position <= 5
"""


# ---------------------------------------------------------------- insured_no_damage_crashes

def heavy_damage(scale_1: str = "VEH_DMAG_SCL_1_ID", scale_2: str = "VEH_DMAG_SCL_2_ID"):
    """Either damage scale above ``DAMAGED 4`` as text and not excluded."""
    def one(c):
        col = F.col(c)
        return (col > F.lit(DAMAGE_SCALE_THRESHOLD)) & ~col.isin(list(DAMAGE_SCALE_EXCLUDED))
    return one(scale_1) | one(scale_2)


def insured_no_damage_crashes(units: DataFrame, damages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Crashes with a ``NONE`` damaged-property row and an insured, damaged car.

    A unit qualifies when its body style contains ``CAR``, its financial
    responsibility type contains ``INSURANCE`` and a damage scale is above
    ``DAMAGED 4`` in text order (so ``NO DAMAGE`` passes). Both sides are
    reduced to distinct crash ids before they meet, so a crash with many
    rows never multiplies into pairs.
    """
    cars = (units.where(F.col("VEH_BODY_STYL_ID").contains("CAR")
                        & F.col("FIN_RESP_TYPE_ID").contains("INSURANCE") & heavy_damage())
            .select(*by, "CRASH_ID").distinct())
    none_reported = damages.where(F.col("DAMAGED_PROPERTY").contains("NONE")).select(*by, "CRASH_ID").distinct()
    return (cars.join(none_reported, [*by, "CRASH_ID"], "left_semi")
            .groupBy(*by).agg(F.count("CRASH_ID").alias("crash_count")))


INSURED_NO_DAMAGE_CRASHES_SQL = """
SELECT CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS crash_count
FROM units u
WHERE contains(u.VEH_BODY_STYL_ID, 'CAR') AND contains(u.FIN_RESP_TYPE_ID, 'INSURANCE')
  AND ((u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'INVALID VALUE'))
    OR (u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'INVALID VALUE')))
  AND u.CRASH_ID IN (SELECT CRASH_ID FROM damages WHERE contains(DAMAGED_PROPERTY, 'NONE'))
"""


# ---------------------------------------------------------------- top_colours

def units_per_colour(units: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (units.where(F.col("VEH_COLOR_ID") != "NA")
            .groupBy(*by, F.col("VEH_COLOR_ID").alias("colour"))
            .agg(F.count_distinct("CRASH_ID", "UNIT_NBR").alias("unit_count")))


def top_colours(units: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` colours with the most distinct units; ``NA`` and NULL excluded."""
    return top_n(units_per_colour(units), [desc("unit_count"), asc("colour")], n)


UNITS_PER_COLOUR_SQL = """
SELECT VEH_COLOR_ID AS colour,
       CAST(count(DISTINCT (CRASH_ID, UNIT_NBR)) FILTER (WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL) AS BIGINT) AS unit_count
FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY VEH_COLOR_ID
"""

TOP_COLOURS_SQL = f"""
SELECT colour, unit_count, position FROM (
  SELECT colour, unit_count,
         CAST(row_number() OVER (ORDER BY unit_count DESC, colour ASC) AS INTEGER) AS position
  FROM ({UNITS_PER_COLOUR_SQL}))
WHERE position <= 10
"""


# ---------------------------------------------------------------- top_offence_states

def citations_per_state(charges: DataFrame, units: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (crash, unit, citation) per non-numeric plate state.

    Charges meet units on crash and unit; numeric state codes are dropped,
    NULL and ``NA`` states stay. A state whose citations are all NULL keeps
    a count of 0. Both sides are reduced to distinct tuples before they
    meet, so repeated unit rows never multiply the charges of their unit.
    """
    citations = charges.select(*by, "CRASH_ID", "UNIT_NBR", "CITATION_NBR").transform(_by_unit, by).distinct()
    states = (units.select(*by, "CRASH_ID", "UNIT_NBR", "VEH_LIC_STATE_ID")
              .where(~is_numeric_code(F.col("VEH_LIC_STATE_ID"))).transform(_by_unit, by).distinct())
    # Distinct (crash, unit, citation) joined to distinct (crash, unit, state)
    # gives each (state, crash, unit, citation) once, and the equi-join keeps
    # no NULL crash or unit: counting non-NULL citations is the distinct count.
    return (citations.join(states, [*by, "CRASH_ID", "UNIT_NBR"])
            .groupBy(*by, F.col("VEH_LIC_STATE_ID").alias("state"))
            .agg(F.count("CITATION_NBR").alias("citation_count")))


def top_offence_states(charges: DataFrame, units: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` non-numeric plate states with the most distinct citations."""
    return top_n(citations_per_state(charges, units), [desc("citation_count"), asc("state")], n)


CITATIONS_PER_STATE_SQL = f"""
SELECT u.VEH_LIC_STATE_ID AS state,
       CAST(count(DISTINCT (c.CRASH_ID, c.UNIT_NBR, c.CITATION_NBR))
            FILTER (WHERE c.CRASH_ID IS NOT NULL AND c.UNIT_NBR IS NOT NULL AND c.CITATION_NBR IS NOT NULL) AS BIGINT)
         AS citation_count
FROM charges c JOIN units u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
WHERE NOT {NUMERIC_CODE_DUCKDB.format(c='u.VEH_LIC_STATE_ID')}
GROUP BY u.VEH_LIC_STATE_ID
"""

TOP_OFFENCE_STATES_SQL = f"""
SELECT state, citation_count, position FROM (
  SELECT state, citation_count,
         CAST(row_number() OVER (ORDER BY citation_count DESC, state ASC NULLS LAST) AS INTEGER) AS position
  FROM ({CITATIONS_PER_STATE_SQL}))
WHERE position <= 25
"""


# ---------------------------------------------------------------- top_speeding_makes

def licensed_speeding_units(charges: DataFrame, units: DataFrame, persons: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct unit tuples (crash, unit, make, colour, plate state) of units with a
    speeding charge against a licensed driver.

    Both conditions are existence tests, written as semi joins: the charge
    side is reduced to the (crash, unit) keys that have such a charge, and
    the units side keeps its distinct tuples whose key is among them. No
    charge is ever paired with a unit row, so a unit with many charges or
    many copies costs no more than one with few.
    """
    licensed = (persons.where(F.col("DRVR_LIC_TYPE_ID").isin(list(LICENSED_TYPES)))
                .select(*by, "CRASH_ID", "UNIT_NBR", "PRSN_NBR"))
    speeding = (charges.where(F.col("CHARGE").contains("SPEED"))
                .select(*by, "CRASH_ID", "UNIT_NBR", "PRSN_NBR")
                .join(licensed, [*by, "CRASH_ID", "UNIT_NBR", "PRSN_NBR"], "left_semi")
                .select(*by, "CRASH_ID", "UNIT_NBR"))
    vehicles = (units.select(*by, "CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")
                .transform(_by_unit, by).distinct())
    return vehicles.join(speeding, [*by, "CRASH_ID", "UNIT_NBR"], "left_semi")


def _semi_join_top_set(df: DataFrame, column: str, top: DataFrame, value: str) -> DataFrame:
    keep = top.select(F.col(value).alias("_top_value")).where(F.col("_top_value").isNotNull())
    return df.join(keep, F.col(column) == F.col("_top_value"), "left_semi")


def top_speeding_makes(charges: DataFrame, units: DataFrame, persons: DataFrame,
                       n_states: int = 25, n_colours: int = 10, n_makes: int = 5) -> DataFrame:
    """Makes with the most licensed drivers charged with speeding.

    Only units whose colour is among ``top_colours(n_colours)`` over all
    units and whose plate state is among ``top_offence_states(n_states)``
    over all charges count. One lazy plan: the two top sets (at most n rows
    each) are semi-joined instead of being collected.
    """
    rows = licensed_speeding_units(charges, units, persons)
    rows = _semi_join_top_set(rows, "VEH_COLOR_ID", top_colours(units, n_colours), "colour")
    rows = _semi_join_top_set(rows, "VEH_LIC_STATE_ID", top_offence_states(charges, units, n_states), "state")
    counted = (rows.groupBy(F.col("VEH_MAKE_ID").alias("make"))
               .agg(F.count_distinct("CRASH_ID", "UNIT_NBR").alias("unit_count")))
    return top_n(counted, [desc("unit_count"), asc("make")], n_makes)


TOP_SPEEDING_MAKES_SQL = f"""
WITH states AS (SELECT state FROM ({TOP_OFFENCE_STATES_SQL})),
colours AS (SELECT colour FROM ({TOP_COLOURS_SQL})),
rows AS (
  SELECT u.VEH_MAKE_ID AS make, u.CRASH_ID, u.UNIT_NBR
  FROM charges c
  JOIN units u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  JOIN primary_person p ON p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR
  WHERE contains(c.CHARGE, 'SPEED')
    AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
    AND u.VEH_COLOR_ID IN (SELECT colour FROM colours)
    AND u.VEH_LIC_STATE_ID IN (SELECT state FROM states WHERE state IS NOT NULL)),
counted AS (
  SELECT make, CAST(count(DISTINCT (CRASH_ID, UNIT_NBR)) AS BIGINT) AS unit_count FROM rows GROUP BY make)
SELECT make, unit_count, position FROM (
  SELECT make, unit_count,
         CAST(row_number() OVER (ORDER BY unit_count DESC, make ASC NULLS LAST) AS INTEGER) AS position
  FROM counted)
WHERE position <= 5
"""


# ---------------------------------------------------------------- runners over a folder

def _tables(spark: SparkSession, folder: str) -> CrashTables:
    return CrashTables.from_folder(spark, folder)


def run_crashes_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return crashes_by_gender(_tables(spark, folder).primary_person)


def run_units_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    return units_by_body_style(_tables(spark, folder).units)


def run_top_state_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return top_state_by_gender(_tables(spark, folder).primary_person)


def run_makes_by_injury_rank(spark: SparkSession, folder: str) -> DataFrame:
    return makes_by_injury_rank(_tables(spark, folder).units)


def run_ethnicity_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ethnicity_by_body_style(t.units, t.primary_person)


def run_alcohol_crash_zips(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return alcohol_crash_zips(t.units, t.primary_person)


def run_top_alcohol_zips(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return top_alcohol_zips(t.units, t.primary_person)


def run_insured_no_damage_crashes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return insured_no_damage_crashes(t.units, t.damages)


def run_top_colours(spark: SparkSession, folder: str) -> DataFrame:
    return top_colours(_tables(spark, folder).units)


def run_top_offence_states(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return top_offence_states(t.charges, t.units)


def run_top_speeding_makes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return top_speeding_makes(t.charges, t.units, t.primary_person)
