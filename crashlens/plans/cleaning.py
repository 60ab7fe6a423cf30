"""Clean versions of the six crash tables whose links hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.text import normalize_missing
from crashlens.operators.versions import distinct_rows, newest_first
from crashlens.plans.quality import QUARANTINE_REASON_SQL, UNIT_REFERENCES, invalid_unit_reason
from crashlens.plans.variants import normalized_sql
from crashlens.schema import TABLES, UNIT_KEY
from crashlens.session import work_path
from crashlens.sources.tables import CrashTables

COUNTS = "table_name string, input_rows long, repeated_rows long, invalid_rows long, superseded_rows long, orphan_rows long, clean_rows long"


def judged_units(units: DataFrame) -> DataFrame:
    """Each distinct row with the ``reason`` it is invalid for, or NULL, and whether it is its unit's ``current`` valid version.

    All rows of a unit are brought together first, so that they move between tasks once for all three steps.
    """
    judged = distinct_rows(units.repartition(*UNIT_KEY)).withColumn("reason", invalid_unit_reason(units))
    versions = Window.partitionBy(*UNIT_KEY, F.col("reason").isNull()).orderBy(*newest_first(units, "LOAD_TS"))
    return judged.withColumn("current", F.col("reason").isNull() & (F.row_number().over(versions) == 1))


def linked_rows(rows: DataFrame, units: DataFrame, keys: list[str]) -> DataFrame:
    """Each distinct row and whether ``units`` has its key (``linked``); the rows move between tasks once."""
    known = units.select(keys).distinct().withColumn("_known", F.lit(True))
    joined = distinct_rows(rows.repartition(*keys)).join(known, keys, "left")
    return joined.select(*rows.columns, F.col("_known").isNotNull().alias("linked"))


def clean_crash_tables(tables: CrashTables, out_root: str) -> DataFrame:
    """Write clean tables and quarantine tables; return what was removed from each table, and why.

    Missing-value tokens become NULL and repeated rows go. Units that break a
    validation rule are set aside with their reason, and of the rest only each
    unit's current version stays. Rows of other tables are set aside when no
    clean unit has their key.

    Under ``out_root``, which must be new, ``clean/<table>.parquet`` can be read
    with ``CrashTables.from_folder``, ``quarantine/`` holds what was set aside and
    ``distinct/`` the rows before the split with what was found about each, so that
    the split only reads them. Rows are counted in the written tables, which
    takes their file footers only.
    """
    spark = tables.units.sparkSession

    def written(df: DataFrame, stage: str, name: str) -> DataFrame:
        path = f"{out_root}/{stage}/{name}.parquet"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    rows, units = [], None
    for name in TABLES:  # units come first
        raw = tables.table(name)
        present = normalize_missing(raw)
        if name == "units":
            distinct = written(judged_units(present), "distinct", name)
            invalid = written(distinct.where("reason IS NOT NULL").drop("current"), "quarantine", name).count()
            units = written(distinct.where("current").select(raw.columns), "clean", name)
            clean = units.count()
            removed = (invalid, distinct.count() - invalid - clean, 0)
        else:
            distinct = written(linked_rows(present, units, list(UNIT_REFERENCES[name])), "distinct", name)
            clean = written(distinct.where("linked").select(raw.columns), "clean", name).count()
            removed = (0, 0, written(distinct.where("NOT linked").select(raw.columns), "quarantine", name).count())
        n_input, n_distinct = raw.count(), distinct.count()
        rows.append((name, n_input, n_input - n_distinct, *removed, clean))
    return spark.createDataFrame(rows, COUNTS).coalesce(1)


def _clean_tables_sql() -> str:
    parts = ["""
SELECT 'units' AS table_name, (SELECT count(*) FROM units) AS input_rows,
       (SELECT count(*) FROM units) - count(*) AS repeated_rows, count(reason) AS invalid_rows,
       count(*) - count(reason) - (SELECT count(*) FROM clean_units) AS superseded_rows, 0 AS orphan_rows,
       (SELECT count(*) FROM clean_units) AS clean_rows
FROM judged"""]
    for name, keys in UNIT_REFERENCES.items():
        same = " AND ".join(f"u.{k} = d.{k}" for k in keys)
        parts.append(f"""
SELECT '{name}', (SELECT count(*) FROM {name}), (SELECT count(*) FROM {name}) - count(*), 0, 0,
       count(*) FILTER (NOT known), count(*) FILTER (known)
FROM (SELECT EXISTS (SELECT 1 FROM clean_units u WHERE {same}) AS known FROM (SELECT DISTINCT * FROM {normalized_sql(name)} x) d)""")
    return f"""
WITH judged AS (SELECT *, {QUARANTINE_REASON_SQL} AS reason FROM (SELECT DISTINCT * FROM {normalized_sql('units')} x)),
clean_units AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM judged WHERE reason IS NULL)
{' UNION ALL '.join(parts)}
"""


CLEAN_CRASH_TABLES_SQL = _clean_tables_sql()


def run_clean_crash_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the tables of a folder into the shared work folder."""
    return clean_crash_tables(CrashTables.from_folder(spark, folder), work_path(spark, "clean_tables"))
