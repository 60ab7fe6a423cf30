"""What later deliveries of a vehicle unit changed, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.versions import latest_versions
from crashlens.schema import UNIT_COLUMNS, UNIT_KEY
from crashlens.sources.tables import CrashTables

VERSION_KEY = (*UNIT_KEY, "LOAD_TS")


def unit_change_log(units: DataFrame) -> DataFrame:
    """One row per column whose value a unit's new version changed, with the old and the new value as text.

    A unit has one version per LOAD_TS, chosen like the current one in
    ``latest_unit_versions``; a version without LOAD_TS comes first. Repeated
    and losing rows are gone before versions are compared, so a unit brings at
    most one row per delivery to the task that orders them.
    """
    versions = latest_versions(units, VERSION_KEY, "LOAD_TS")
    compared = [c for c in units.columns if c not in VERSION_KEY]
    values = F.struct(*[F.col(f"`{c}`").cast("string").alias(f"_c{i}") for i, c in enumerate(compared)])
    by_time = Window.partitionBy(*UNIT_KEY).orderBy(F.col("LOAD_TS").asc_nulls_first())
    pairs = (versions.select(*VERSION_KEY, values.alias("new"))
             .withColumn("old", F.lag("new").over(by_time)).where("old IS NOT NULL"))
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old._c{i}").alias("old_value"),
                                 F.col(f"new._c{i}").alias("new_value")) for i, c in enumerate(compared)])
    changed = F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return pairs.select(*VERSION_KEY, F.explode(changed).alias("change")).select(*VERSION_KEY, "change.*")


def _change_log_sql() -> str:
    compared = [c for c in UNIT_COLUMNS if c not in VERSION_KEY]
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in UNIT_COLUMNS)
    before = ", ".join(f"lag({c}) OVER w AS old_{c}" for c in compared)
    changes = " UNION ALL ".join(
        f"SELECT CRASH_ID, UNIT_NBR, LOAD_TS, '{c}' AS column_name, CAST(old_{c} AS VARCHAR) AS old_value, "
        f"CAST({c} AS VARCHAR) AS new_value FROM pairs WHERE version > 1 AND old_{c} IS DISTINCT FROM {c}" for c in compared)
    return f"""
WITH versions AS (
    SELECT * FROM units QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, LOAD_TS ORDER BY {order}) = 1),
pairs AS (
    SELECT *, {before}, row_number() OVER w AS version FROM versions
    WINDOW w AS (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS ASC NULLS FIRST))
{changes}
"""


UNIT_CHANGE_LOG_SQL = _change_log_sql()


def run_unit_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return unit_change_log(CrashTables.from_folder(spark, folder).units)
