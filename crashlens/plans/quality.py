"""Data-quality checks over the crash tables.

Duplicate profiles, repeated rows, conflicting unit versions, column fill,
orphaned references, coded-value classes and a validation split that sets
invalid unit rows aside with a reason. Profiles over several tables are one
aggregate per table combined by a union, so a run scans each table once per
check and never collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.codes import integer_part, is_numeric_code, zip_format
from crashlens.functions.time import day_start_micros
from crashlens.operators.ranking import asc, top_n
from crashlens.operators.versions import row_counts
from crashlens.schema import TABLE_COLUMNS, TABLES, TEXT_COLUMNS
from crashlens.sources.tables import CrashTables

# Nominal keys checked besides whole rows.
NOMINAL_KEYS = {"units": ("CRASH_ID", "UNIT_NBR"), "primary_person": ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")}
# How each dependent table refers to units.
UNIT_REFERENCES = {
    "primary_person": ("CRASH_ID", "UNIT_NBR"),
    "charges": ("CRASH_ID", "UNIT_NBR"),
    "damages": ("CRASH_ID",),
    "endorsements": ("CRASH_ID", "UNIT_NBR"),
    "restrictions": ("CRASH_ID", "UNIT_NBR"),
}


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


# ---------------------------------------------------------------- duplicates

def _summarise(groups: DataFrame, table: str, key_columns: str) -> DataFrame:
    return groups.agg(
        F.lit(table).alias("table_name"),
        F.lit(key_columns).alias("key_columns"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_count"),
    ).withColumn("surplus_rows", F.col("total_rows") - F.col("distinct_count"))


def duplicate_checks(df: DataFrame, table: str, keys: tuple[str, ...] | None = None) -> DataFrame:
    """Total, distinct and surplus rows of one table by whole row, and by ``keys`` if given.

    Distinct values compare NULL equal to NULL. One shuffle of the table:
    rows are grouped by every column (each task first merges its own
    copies); the key check regroups those distinct rows by the key, which
    gives the same distinct keys as the raw rows, so the table is read and
    shuffled once for both checks.
    """
    groups = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    checks = _summarise(groups, table, "*")
    if keys:
        by_key = groups.groupBy(*[_q(k) for k in keys]).agg(F.sum("_n").alias("_n"))
        checks = checks.unionByName(_summarise(by_key, table, ",".join(keys)))
    return checks


def duplicate_profile(tables: CrashTables) -> DataFrame:
    """Whole-row checks of the six tables plus the nominal keys of units and people."""
    return reduce(DataFrame.unionByName,
                  [duplicate_checks(tables.table(t), t, NOMINAL_KEYS.get(t)) for t in TABLES])


DUPLICATE_PROFILE_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '*' AS key_columns, CAST(count(*) AS BIGINT) AS total_rows, "
     f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_count, "
     f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS surplus_rows FROM {t}"
     for t in TABLES]
    + [f"SELECT '{t}', '{','.join(k)}', CAST(count(*) AS BIGINT), "
       f"CAST((SELECT count(*) FROM (SELECT DISTINCT {','.join(k)} FROM {t})) AS BIGINT), "
       f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {','.join(k)} FROM {t})) AS BIGINT) FROM {t}"
       for t, k in NOMINAL_KEYS.items()])


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Each whole row that occurs more than once, with its number of extra copies."""
    return (row_counts(df, "_n").where(F.col("_n") > 1)
            .withColumn("extra_copies", F.col("_n") - 1).drop("_n"))


DUPLICATE_ROWS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE, CITATION_NBR, LOAD_TS, CAST(count(*) - 1 AS BIGINT) AS extra_copies
FROM charges GROUP BY ALL HAVING count(*) > 1
"""


def duplicate_unit_keys(units: DataFrame) -> DataFrame:
    """Unit keys held by more than one row: row count, distinct versions, load-time span.

    Rows first collapse to distinct whole rows with their copy counts (a
    partial aggregate per task), then group by the unit key.
    """
    versions = row_counts(units, "_n")
    return (versions.groupBy("CRASH_ID", "UNIT_NBR")
            .agg(F.sum("_n").cast("long").alias("row_count"),
                 F.count(F.lit(1)).alias("version_count"),
                 F.min("LOAD_TS").alias("first_load_ts"),
                 F.max("LOAD_TS").alias("last_load_ts"))
            .where(F.col("row_count") > 1))


DUPLICATE_UNIT_KEYS_SQL = """
SELECT CRASH_ID, UNIT_NBR, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM units v
             WHERE v.CRASH_ID IS NOT DISTINCT FROM u.CRASH_ID AND v.UNIT_NBR IS NOT DISTINCT FROM u.UNIT_NBR)) AS BIGINT)
         AS version_count,
       min(LOAD_TS) AS first_load_ts, max(LOAD_TS) AS last_load_ts
FROM units u GROUP BY CRASH_ID, UNIT_NBR HAVING count(*) > 1
"""


def preview_rows(units: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` units rows by crash, unit, load time, make and body style."""
    cols = ["CRASH_ID", "UNIT_NBR", "LOAD_TS", "VEH_MAKE_ID", "VEH_BODY_STYL_ID"]
    ranked = top_n(units.select(*cols), [asc(c) for c in cols], n)
    return ranked.select("position", *cols)


PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CRASH_ID, UNIT_NBR, LOAD_TS, VEH_MAKE_ID, VEH_BODY_STYL_ID) AS INTEGER)
         AS position, CRASH_ID, UNIT_NBR, LOAD_TS, VEH_MAKE_ID, VEH_BODY_STYL_ID
FROM units
ORDER BY CRASH_ID NULLS LAST, UNIT_NBR NULLS LAST, LOAD_TS NULLS LAST, VEH_MAKE_ID NULLS LAST,
         VEH_BODY_STYL_ID NULLS LAST
LIMIT 5
"""


# ---------------------------------------------------------------- fill profile

def column_fill(df: DataFrame, table: str) -> DataFrame:
    """Rows, non-NULLs, exact ``NA`` values and blank texts per column of one table.

    One scan and one single-row aggregate per table (no shuffle of rows),
    turned into one row per column with ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = _q(field.name)
        aggs.append(F.count(c).alias(f"_nn{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count(F.when(c == "NA", 1)).alias(f"_na{i}"))
            aggs.append(F.count(F.when(c.rlike(r"^\s*$"), 1)).alias(f"_bl{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_na{i}"))
            aggs.append(F.lit(0).cast("long").alias(f"_bl{i}"))
    wide = df.agg(*aggs)
    pieces = ", ".join(
        f"'{f.name}', _nn{i}, _na{i}, _bl{i}" for i, f in enumerate(df.schema.fields))
    long = wide.selectExpr(
        "_rows", f"stack({len(df.schema.fields)}, {pieces}) AS (column_name, non_null_count, na_count, blank_count)")
    return long.select(F.lit(table).alias("table_name"), "column_name", F.col("_rows").alias("row_count"),
                       "non_null_count", "na_count", "blank_count")


def column_fill_profile(tables: CrashTables) -> DataFrame:
    """Fill profile of every column of the six crash tables."""
    return reduce(DataFrame.unionByName, [column_fill(tables.table(t), t) for t in TABLES])


def _column_fill_sql() -> str:
    parts = []
    for t in TABLES:
        for c in TABLE_COLUMNS[t]:
            text = c in TEXT_COLUMNS[t]
            na = f"count(*) FILTER (WHERE {c} = 'NA')" if text else "0"
            blank = f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))" if text else "0"
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
                         f"CAST(count({c}) AS BIGINT) AS non_null_count, CAST({na} AS BIGINT) AS na_count, "
                         f"CAST({blank} AS BIGINT) AS blank_count FROM {t}")
    return " UNION ALL ".join(parts)


COLUMN_FILL_PROFILE_SQL = _column_fill_sql()


# ---------------------------------------------------------------- orphans

def orphans(df: DataFrame, units: DataFrame, table: str, keys: tuple[str, ...]) -> DataFrame:
    """Rows of ``df`` whose reference to units matches no units row.

    A NULL in the reference never matches. ``orphan_keys`` counts distinct
    reference values (NULL counted as a value).
    """
    known = units.select(*keys).distinct()
    lost = df.select(*keys).join(known, list(keys), "left_anti")
    per_key = lost.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.lit(table).alias("table_name"),
                       F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
                       F.count(F.lit(1)).alias("orphan_keys"))


def orphan_rows(tables: CrashTables) -> DataFrame:
    """Orphaned rows and keys of each dependent table."""
    return reduce(DataFrame.unionByName,
                  [orphans(tables.table(t), tables.units, t, k) for t, k in UNIT_REFERENCES.items()])


ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS orphan_rows, "
    f"CAST(count(DISTINCT ({', '.join('d.' + k for k in keys)})) AS BIGINT) AS orphan_keys "
    f"FROM {t} d WHERE NOT EXISTS (SELECT 1 FROM units u WHERE "
    + " AND ".join(f"u.{k} = d.{k}" for k in keys) + ")"
    for t, keys in UNIT_REFERENCES.items())


# ---------------------------------------------------------------- coded values

def plate_state_codes(units: DataFrame) -> DataFrame:
    """Each distinct plate-state value: numeric code or label, and its row count."""
    counted = units.groupBy(F.col("VEH_LIC_STATE_ID").alias("state")).agg(F.count(F.lit(1)).alias("unit_rows"))
    return counted.select("state", is_numeric_code(F.col("state")).alias("is_numeric"),
                          integer_part(F.col("state")).alias("numeric_value"), "unit_rows")


PLATE_STATE_CODES_SQL = """
SELECT state,
       coalesce(regexp_matches(state, '^\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*$'), false)
         AND TRY_CAST(regexp_extract(state, '^\\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NOT NULL AS is_numeric,
       CASE WHEN regexp_matches(state, '^\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*$')
            THEN TRY_CAST(regexp_extract(state, '^\\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS numeric_value,
       unit_rows
FROM (SELECT VEH_LIC_STATE_ID AS state, CAST(count(*) AS BIGINT) AS unit_rows FROM units GROUP BY 1)
"""


def driver_zip_formats(persons: DataFrame) -> DataFrame:
    """Rows and distinct values per driver-zip format class."""
    return (persons.groupBy(zip_format(F.col("DRVR_ZIP")).alias("zip_format"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("DRVR_ZIP").alias("distinct_values")))


DRIVER_ZIP_FORMATS_SQL = """
SELECT zip_format, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT DRVR_ZIP) AS BIGINT) AS distinct_values
FROM (SELECT DRVR_ZIP, CASE
        WHEN DRVR_ZIP IS NULL THEN 'null'
        WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}') THEN 'five_digit'
        WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}-[0-9]{4}') THEN 'zip_plus_four'
        WHEN regexp_full_match(DRVR_ZIP, '\\s*([0-9]{5}|[0-9]{5}-[0-9]{4})\\s*') THEN 'padded'
        WHEN DRVR_ZIP = 'NA' THEN 'placeholder'
        ELSE 'other' END AS zip_format
      FROM primary_person)
GROUP BY zip_format
"""


# ---------------------------------------------------------------- validation

def invalid_unit_reason(units: DataFrame) -> Column:
    """The first rule a units row breaks, or NULL.

    ``unit_number``: UNIT_NBR NULL or below 1. ``negative_count``: injury or
    death count below 0. ``model_year``: model year outside 1900 to the
    crash year plus one. ``loaded_before_crash``: LOAD_TS before 00:00 UTC
    of the crash date. NULLs elsewhere break nothing.
    """
    year = F.col("VEH_MOD_YEAR")
    bad_year = (year < 1900) | (year > F.year("CRASH_DATE") + 1)
    early = F.unix_micros(F.col("LOAD_TS")) < day_start_micros(F.col("CRASH_DATE"))
    return (F.when(F.col("UNIT_NBR").isNull() | (F.col("UNIT_NBR") < 1), "unit_number")
            .when((F.col("TOT_INJRY_CNT") < 0) | (F.col("DEATH_CNT") < 0), "negative_count")
            .when(F.coalesce(bad_year, F.lit(False)), "model_year")
            .when(F.coalesce(early, F.lit(False)), "loaded_before_crash"))


def split_invalid_units(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: valid rows unchanged, and invalid rows with their reason."""
    reason = invalid_unit_reason(units)
    clean = units.where(reason.isNull())
    quarantined = (units.select("CRASH_ID", "UNIT_NBR", "LOAD_TS", reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))
    return clean, quarantined


def quarantine_invalid_units(units: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows to ``clean_path`` and set-aside rows to ``quarantine_path``.

    Both outputs are parquet tables written by ordinary Spark jobs (a failed
    task is retried; a failed job leaves no ``_SUCCESS`` marker). Returns
    the quarantine table as written.
    """
    clean, quarantined = split_invalid_units(units)
    clean.write.mode("errorifexists").parquet(clean_path)
    quarantined.write.mode("errorifexists").parquet(quarantine_path)
    return units.sparkSession.read.parquet(quarantine_path)


QUARANTINE_REASON_SQL = """CASE
    WHEN UNIT_NBR IS NULL OR UNIT_NBR < 1 THEN 'unit_number'
    WHEN TOT_INJRY_CNT < 0 OR DEATH_CNT < 0 THEN 'negative_count'
    WHEN coalesce(VEH_MOD_YEAR < 1900 OR VEH_MOD_YEAR > year(CRASH_DATE) + 1, false) THEN 'model_year'
    WHEN coalesce(epoch_us(LOAD_TS) < epoch_us(CAST(CRASH_DATE AS TIMESTAMP)), false) THEN 'loaded_before_crash'
  END"""

QUARANTINE_INVALID_UNITS_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, LOAD_TS, reason
FROM (SELECT CRASH_ID, UNIT_NBR, LOAD_TS, {QUARANTINE_REASON_SQL} AS reason FROM units)
WHERE reason IS NOT NULL
"""


# ---------------------------------------------------------------- clean units table

def dedup_units_table(units: DataFrame, out_path: str) -> DataFrame:
    """Write units without exact duplicate rows as a parquet table and return it.

    Every column is compared (NULL equal to NULL, text exactly), so
    corrected versions of a unit all stay. The hash aggregate drops each
    task's local copies before the shuffle.
    """
    units.distinct().write.mode("errorifexists").parquet(out_path)
    return units.sparkSession.read.parquet(out_path)


DEDUP_UNITS_TABLE_SQL = "SELECT DISTINCT * FROM units"


# ---------------------------------------------------------------- runners over a folder

def _t(spark: SparkSession, folder: str) -> CrashTables:
    return CrashTables.from_folder(spark, folder)


def run_duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_profile(_t(spark, folder))


def run_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_rows(_t(spark, folder).charges)


def run_duplicate_unit_keys(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_unit_keys(_t(spark, folder).units)


def run_preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return preview_rows(_t(spark, folder).units)


def run_column_fill_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_fill_profile(_t(spark, folder))


def run_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_rows(_t(spark, folder))


def run_plate_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    return plate_state_codes(_t(spark, folder).units)


def run_driver_zip_formats(spark: SparkSession, folder: str) -> DataFrame:
    return driver_zip_formats(_t(spark, folder).primary_person)


def run_quarantine_invalid_units(spark: SparkSession, folder: str) -> DataFrame:
    from crashlens.session import work_path

    root = work_path(spark, "quarantine")
    return quarantine_invalid_units(_t(spark, folder).units, f"{root}/clean_units", f"{root}/quarantine")


def run_dedup_units_table(spark: SparkSession, folder: str) -> DataFrame:
    from crashlens.session import work_path

    return dedup_units_table(_t(spark, folder).units, work_path(spark, "dedup_units"))
