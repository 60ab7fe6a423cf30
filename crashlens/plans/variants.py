"""The exploratory versions of the crash questions.

These differ from the batch analyses on purpose: they first turn
missing-value tokens into NULL (``normalize_missing``), drop NULL group keys
and keep ties at every cut-off. Each is its own answer, not a replacement
for the batch one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.text import contains_any, normalize_missing
from crashlens.operators.ranking import asc, desc, nth_per_group, position_band, rank_within
from crashlens.schema import LICENSED_TYPES, MISSING_TOKENS, TEXT_COLUMNS, DAMAGE_SCALE_THRESHOLD
from crashlens.sources.tables import CrashTables

# Crash ids per output chunk when pair rows are generated.
PAIR_CHUNK = 4096


def normalized_sql(table: str) -> str:
    """DuckDB ``SELECT`` of ``table`` with missing-value tokens turned into NULL."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    parts = [f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}" for c in TEXT_COLUMNS[table]]
    return f"(SELECT * REPLACE ({', '.join(parts)}) FROM {table})"


# ---------------------------------------------------------------- normalize_missing

def run_normalize_missing(spark: SparkSession, folder: str) -> DataFrame:
    """``damages`` with missing-value tokens turned into NULL."""
    return normalize_missing(CrashTables.from_folder(spark, folder).damages)


NORMALIZE_MISSING_SQL = f"SELECT * FROM {normalized_sql('damages')}"


# ---------------------------------------------------------------- top_states_with_ties

def top_states_with_ties(persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """Every licence state tied for the most crashes involving ``gender``.

    Missing-value tokens are NULL first, so ``NA`` states drop out with the
    NULL ones. No matching person gives no rows.
    """
    counted = (normalize_missing(persons)
               .where((F.col("PRSN_GNDR_ID") == gender) & F.col("DRVR_LIC_STATE_ID").isNotNull())
               .groupBy(F.col("DRVR_LIC_STATE_ID").alias("state"))
               .agg(F.count_distinct("CRASH_ID").alias("crash_count")))
    return rank_within(counted, [desc("crash_count")], 1).drop("rank")


TOP_STATES_WITH_TIES_SQL = f"""
WITH g AS (
  SELECT DRVR_LIC_STATE_ID AS state, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crash_count
  FROM {normalized_sql('primary_person')} p
  WHERE PRSN_GNDR_ID = 'FEMALE' AND DRVR_LIC_STATE_ID IS NOT NULL
  GROUP BY DRVR_LIC_STATE_ID)
SELECT state, crash_count FROM g WHERE crash_count = (SELECT max(crash_count) FROM g)
"""


# ---------------------------------------------------------------- makes_by_injury_ordinal

def makes_by_injury_ordinal(units: DataFrame, start: int = 5, end: int = 15) -> DataFrame:
    """Makes at gap-free positions ``start..end`` by injuries on fatal units.

    Per non-NULL make the injury sum over units with a death (repeats
    included; an all-NULL sum is 0), numbered by sum descending, then make.
    """
    summed = (normalize_missing(units)
              .where((F.col("DEATH_CNT") > 0) & F.col("VEH_MAKE_ID").isNotNull())
              .groupBy(F.col("VEH_MAKE_ID").alias("make"))
              .agg(F.coalesce(F.sum("TOT_INJRY_CNT"), F.lit(0)).cast("long").alias("injury_count")))
    return position_band(summed, [desc("injury_count"), asc("make")], start, end)


MAKES_BY_INJURY_ORDINAL_SQL = f"""
SELECT make, injury_count, position FROM (
  SELECT make, injury_count,
         CAST(row_number() OVER (ORDER BY injury_count DESC, make ASC) AS INTEGER) AS position
  FROM (SELECT VEH_MAKE_ID AS make, CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS injury_count
        FROM {normalized_sql('units')} u
        WHERE DEATH_CNT > 0 AND VEH_MAKE_ID IS NOT NULL GROUP BY VEH_MAKE_ID))
WHERE position BETWEEN 5 AND 15
"""


# ---------------------------------------------------------------- ethnicity_by_body_style_all

def ethnicity_by_body_style_all(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per body style, its most frequent ethnicity, placeholders included.

    Only NULLs (after missing tokens become NULL) are dropped, so values
    such as ``UNKNOWN`` can win. Ties go to the smaller ethnicity.
    """
    styles = (normalize_missing(units.select("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID"))
              .dropna().distinct())
    people = (normalize_missing(persons.select("CRASH_ID", "UNIT_NBR", "PRSN_ETHNICITY_ID"))
              .where(F.col("PRSN_ETHNICITY_ID").isNotNull())
              .groupBy("CRASH_ID", "UNIT_NBR", "PRSN_ETHNICITY_ID").agg(F.count(F.lit(1)).alias("_n")))
    counted = (styles.join(people, ["CRASH_ID", "UNIT_NBR"])
               .groupBy(F.col("VEH_BODY_STYL_ID").alias("body_style"),
                        F.col("PRSN_ETHNICITY_ID").alias("ethnicity"))
               .agg(F.sum("_n").cast("long").alias("person_count")))
    return nth_per_group(counted, ["body_style"], [desc("person_count"), asc("ethnicity")], 1)


ETHNICITY_BY_BODY_STYLE_ALL_SQL = f"""
WITH t AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM {normalized_sql('units')} u
           WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND VEH_BODY_STYL_ID IS NOT NULL),
g AS (
  SELECT t.VEH_BODY_STYL_ID AS body_style, p.PRSN_ETHNICITY_ID AS ethnicity, count(*) AS person_count
  FROM t JOIN {normalized_sql('primary_person')} p ON t.CRASH_ID = p.CRASH_ID AND t.UNIT_NBR = p.UNIT_NBR
  WHERE p.PRSN_ETHNICITY_ID IS NOT NULL GROUP BY 1, 2)
SELECT body_style, ethnicity, CAST(person_count AS BIGINT) AS person_count FROM (
  SELECT *, row_number() OVER (PARTITION BY body_style ORDER BY person_count DESC, ethnicity ASC) AS rn FROM g)
WHERE rn = 1
"""


# ---------------------------------------------------------------- top_alcohol_zips_with_ties

def top_alcohol_zips_with_ties(units: DataFrame, persons: DataFrame, n: int = 5) -> DataFrame:
    """Zip codes with the most alcohol-related crashes, ties at the cut-off kept.

    Every zip whose count is at least the ``n``-th largest count. ``NA``
    zips are NULL after token normalisation and drop out.
    """
    alcohol = (normalize_missing(units.select("CRASH_ID", "UNIT_NBR", "CONTRIB_FACTR_1_ID",
                                              "CONTRIB_FACTR_2_ID"))
               .where(contains_any("ALCOHOL", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"))
               .select("CRASH_ID", "UNIT_NBR"))
    counted = (normalize_missing(persons.select("CRASH_ID", "UNIT_NBR", "DRVR_ZIP"))
               .where(F.col("DRVR_ZIP").isNotNull())
               .join(alcohol, ["CRASH_ID", "UNIT_NBR"], "left_semi")
               .groupBy(F.col("DRVR_ZIP").alias("zip"))
               .agg(F.count_distinct("CRASH_ID").alias("crash_count")))
    return rank_within(counted, [desc("crash_count")], n).drop("rank")


TOP_ALCOHOL_ZIPS_WITH_TIES_SQL = f"""
WITH a AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM {normalized_sql('units')} u
           WHERE contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')),
g AS (SELECT p.DRVR_ZIP AS zip, CAST(count(DISTINCT p.CRASH_ID) AS BIGINT) AS crash_count
      FROM a JOIN {normalized_sql('primary_person')} p ON a.CRASH_ID = p.CRASH_ID AND a.UNIT_NBR = p.UNIT_NBR
      WHERE p.DRVR_ZIP IS NOT NULL GROUP BY p.DRVR_ZIP)
SELECT zip, crash_count FROM (SELECT *, rank() OVER (ORDER BY crash_count DESC) AS r FROM g) WHERE r <= 5
"""


# ---------------------------------------------------------------- insured_no_damage_crash_ids

def _qualifying_units_v(units: DataFrame) -> DataFrame:
    scl1, scl2 = F.col("VEH_DMAG_SCL_1_ID"), F.col("VEH_DMAG_SCL_2_ID")
    damaged = ((scl1 > F.lit(DAMAGE_SCALE_THRESHOLD)) | (scl2 > F.lit(DAMAGE_SCALE_THRESHOLD))
               | (scl1 == "NO DAMAGE") | (scl2 > F.lit("NO DAMAGE")))
    return (normalize_missing(units).distinct()
            .where(F.col("VEH_BODY_STYL_ID").contains("CAR")
                   & F.col("FIN_RESP_TYPE_ID").contains("INSURANCE") & damaged))


def insured_no_damage_pair_counts(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Per crash id, the number of (qualifying unit row, ``NONE`` damages row) pairs.

    Both tables have missing tokens turned into NULL and exact copies
    removed. Counting each side per crash and multiplying replaces the
    many-to-many join: a crash with thousands of rows on each side costs two
    partial aggregates, not a product of rows in one task. NULL crash ids
    pair with each other.
    """
    u = _qualifying_units_v(units).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_units"))
    d = (normalize_missing(damages).distinct()
         .where(F.col("DAMAGED_PROPERTY").contains("NONE"))
         .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_damages")))
    return (u.join(d, u["CRASH_ID"].eqNullSafe(d["CRASH_ID"]))
            .select(u["CRASH_ID"].alias("crash_id"),
                    (F.col("_units") * F.col("_damages")).alias("pair_count")))


def insured_no_damage_crash_ids(units: DataFrame, damages: DataFrame) -> DataFrame:
    """One ``crash_id`` row per pair of qualifying unit and damages rows.

    The pair counts are cut into chunks of at most ``PAIR_CHUNK`` rows and
    the chunks spread over tasks before rows are generated, so a crash with
    a huge number of pairs is written by many tasks.
    """
    counts = insured_no_damage_pair_counts(units, damages)
    chunk = F.lit(PAIR_CHUNK).cast("long")
    chunks = counts.select(
        "crash_id", "pair_count",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.floor((F.col("pair_count") - 1) / chunk).cast("long"))).alias("_chunk"))
    size = F.least(chunk, F.col("pair_count") - F.col("_chunk") * chunk).cast("int")
    return (chunks.repartition("crash_id", "_chunk")
            .select(F.explode(F.array_repeat(F.col("crash_id"), size)).alias("crash_id")))


INSURED_NO_DAMAGE_CRASH_IDS_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM {normalized_sql('units')} x),
d AS (SELECT DISTINCT * FROM {normalized_sql('damages')} y)
SELECT u.CRASH_ID AS crash_id
FROM u JOIN d ON u.CRASH_ID IS NOT DISTINCT FROM d.CRASH_ID
WHERE contains(u.VEH_BODY_STYL_ID, 'CAR') AND contains(u.FIN_RESP_TYPE_ID, 'INSURANCE')
  AND (u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4' OR u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4'
       OR u.VEH_DMAG_SCL_1_ID = 'NO DAMAGE' OR u.VEH_DMAG_SCL_2_ID > 'NO DAMAGE')
  AND contains(d.DAMAGED_PROPERTY, 'NONE')
"""


# ---------------------------------------------------------------- top_speeding_makes_with_ties

def top_speeding_makes_with_ties(units: DataFrame, charges: DataFrame, persons: DataFrame,
                                 n_states: int = 25, n_colours: int = 10, n_makes: int = 10) -> DataFrame:
    """Makes with the most licensed speeding drivers, every cut-off keeping ties.

    After token normalisation: distinct non-NULL charge tuples and unit
    tuples; plate states ranked by rows of their join (numeric codes
    allowed), colours by unit tuples; the licensed drivers' keys; then
    distinct units per make for speeding charges inside both top sets.
    The join of unit and charge tuples is only ever counted, never formed:
    per key, unit tuples times charge tuples. The top sets can hold ties,
    so their size is not bounded by n; the semi joins are left to adaptive
    execution, which broadcasts them only when their measured size is small.
    """
    c = (normalize_missing(charges.select("CRASH_ID", "UNIT_NBR", "CHARGE", "PRSN_NBR"))
         .dropna().distinct())
    u = (normalize_missing(units.select("CRASH_ID", "UNIT_NBR", "VEH_COLOR_ID", "VEH_LIC_STATE_ID",
                                        "VEH_MAKE_ID"))
         .dropna().distinct())
    # Rows of the (units x charges) join per plate state, without forming it:
    # per unit key, unit tuples of the state times charge tuples of the key.
    charges_per_key = c.groupBy("CRASH_ID", "UNIT_NBR").agg(F.count(F.lit(1)).alias("_c"))
    units_per_key = (u.groupBy("CRASH_ID", "UNIT_NBR", "VEH_LIC_STATE_ID")
                     .agg(F.count(F.lit(1)).alias("_u")))
    state_rows = (units_per_key.join(charges_per_key, ["CRASH_ID", "UNIT_NBR"])
                  .groupBy(F.col("VEH_LIC_STATE_ID").alias("_state"))
                  .agg(F.sum(F.col("_u") * F.col("_c")).alias("_n")))
    states = rank_within(state_rows, [desc("_n")], n_states).select("_state")
    colours = rank_within(u.groupBy(F.col("VEH_COLOR_ID").alias("_colour"))
                          .agg(F.count(F.lit(1)).alias("_n")), [desc("_n")], n_colours).select("_colour")
    licensed = (normalize_missing(persons.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "DRVR_LIC_TYPE_ID"))
                .where(F.col("DRVR_LIC_TYPE_ID").isin(list(LICENSED_TYPES)))
                .select("CRASH_ID", "UNIT_NBR", "PRSN_NBR"))
    speeding_keys = (c.where(F.col("CHARGE").contains("SPEED"))
                     .join(licensed, ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"], "left_semi")
                     .select("CRASH_ID", "UNIT_NBR"))
    rows = (u.join(speeding_keys, ["CRASH_ID", "UNIT_NBR"], "left_semi")
            .join(colours, F.col("VEH_COLOR_ID") == F.col("_colour"), "left_semi")
            .join(states, F.col("VEH_LIC_STATE_ID") == F.col("_state"), "left_semi"))
    counted = (rows.groupBy(F.col("VEH_MAKE_ID").alias("make"))
               .agg(F.count_distinct("CRASH_ID", "UNIT_NBR").alias("unit_count")))
    return rank_within(counted, [desc("unit_count")], n_makes).drop("rank")


TOP_SPEEDING_MAKES_WITH_TIES_SQL = f"""
WITH c AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, CHARGE, PRSN_NBR FROM {normalized_sql('charges')} x
           WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND CHARGE IS NOT NULL AND PRSN_NBR IS NOT NULL),
u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_COLOR_ID, VEH_LIC_STATE_ID, VEH_MAKE_ID FROM {normalized_sql('units')} y
      WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND VEH_COLOR_ID IS NOT NULL
        AND VEH_LIC_STATE_ID IS NOT NULL AND VEH_MAKE_ID IS NOT NULL),
uc AS (SELECT u.*, c.CHARGE, c.PRSN_NBR FROM u JOIN c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR),
st AS (SELECT s FROM (SELECT VEH_LIC_STATE_ID AS s, rank() OVER (ORDER BY count(*) DESC) AS r
                      FROM uc GROUP BY VEH_LIC_STATE_ID) WHERE r <= 25),
co AS (SELECT s FROM (SELECT VEH_COLOR_ID AS s, rank() OVER (ORDER BY count(*) DESC) AS r
                      FROM u GROUP BY VEH_COLOR_ID) WHERE r <= 10),
l AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM {normalized_sql('primary_person')} z
      WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')),
g AS (SELECT uc.VEH_MAKE_ID AS make, CAST(count(DISTINCT (uc.CRASH_ID, uc.UNIT_NBR)) AS BIGINT) AS unit_count
      FROM uc JOIN l ON uc.CRASH_ID = l.CRASH_ID AND uc.UNIT_NBR = l.UNIT_NBR AND uc.PRSN_NBR = l.PRSN_NBR
      WHERE contains(uc.CHARGE, 'SPEED') AND uc.VEH_COLOR_ID IN (SELECT s FROM co)
        AND uc.VEH_LIC_STATE_ID IN (SELECT s FROM st)
      GROUP BY uc.VEH_MAKE_ID)
SELECT make, unit_count FROM (SELECT *, rank() OVER (ORDER BY unit_count DESC) AS r FROM g) WHERE r <= 10
"""


# ---------------------------------------------------------------- runners over a folder

def run_top_states_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    return top_states_with_ties(CrashTables.from_folder(spark, folder).primary_person)


def run_makes_by_injury_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    return makes_by_injury_ordinal(CrashTables.from_folder(spark, folder).units)


def run_ethnicity_by_body_style_all(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables.from_folder(spark, folder)
    return ethnicity_by_body_style_all(t.units, t.primary_person)


def run_top_alcohol_zips_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables.from_folder(spark, folder)
    return top_alcohol_zips_with_ties(t.units, t.primary_person)


def run_insured_no_damage_crash_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables.from_folder(spark, folder)
    return insured_no_damage_crash_ids(t.units, t.damages)


def run_top_speeding_makes_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables.from_folder(spark, folder)
    return top_speeding_makes_with_ties(t.units, t.charges, t.primary_person)
