"""Approximate counts and quantiles with stated error bounds.

At very large scale an exact distinct count per group shuffles every
(group, value) pair; a HyperLogLog sketch per group (``hll_sketch_agg``)
shuffles one bounded sketch per task and group instead, and a quantile
sketch does the same for ages. The precision chosen for each sketch keeps
the error far inside the bound each answer promises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.ranking import asc, desc, top_n
from crashlens.sources.tables import CrashTables

# log2 of the register count of the per-group distinct-count sketches: a
# relative standard error near 0.8%, so the promised 5% bound is six
# standard errors away. Each sketch is at most 16 KiB.
DISTINCT_SKETCH_LG_K = 14
# log2 of the register count of the top-colour sketches, whose bound is 1%:
# a relative standard error near 0.1%. The sketch stays sparse (small) for
# groups with few distinct units and is at most 1 MiB for a large one.
TOP_SKETCH_LG_K = 20
# Quantile sketch accuracy: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def _estimate(column: str):
    """Estimated distinct non-NULL values of ``column`` in a group (0 when none)."""
    sketch = F.hll_sketch_agg(F.col(column), DISTINCT_SKETCH_LG_K)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def approx_crashes_by_state(persons: DataFrame) -> DataFrame:
    """Estimated distinct crashes per driver-licence state, NULL as a group."""
    return (persons.groupBy(F.col("DRVR_LIC_STATE_ID").alias("state"))
            .agg(_estimate("CRASH_ID").alias("crash_estimate")))


def approx_distinct_vins_by_make(units: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL VINs per make (0 when a make has none)."""
    return (units.groupBy(F.col("VEH_MAKE_ID").alias("make"))
            .agg(_estimate("VIN").alias("vin_estimate")))


def approx_top_colours(units: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most common colours by estimated distinct units.

    Each task builds one HyperLogLog sketch per colour over hashed
    (crash, unit) pairs, so only sketches cross the network; ``position``
    follows the estimate, then the colour.
    """
    unit_hash = F.xxhash64("CRASH_ID", "UNIT_NBR")
    estimated = (units.where(F.col("VEH_COLOR_ID") != "NA")
                 .where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())
                 .groupBy(F.col("VEH_COLOR_ID").alias("colour"))
                 .agg(F.hll_sketch_estimate(F.hll_sketch_agg(unit_hash, TOP_SKETCH_LG_K))
                      .cast("double").alias("unit_estimate")))
    return top_n(estimated, [desc("unit_estimate"), asc("colour")], n)


def approx_driver_age_quantiles(persons: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of age per driver-licence state.

    Uses every row with an age (repeats count); ``row_count`` is exact and
    the quantiles are ages that occur in the group.
    """
    aged = persons.where(F.col("PRSN_AGE").isNotNull())
    q = F.percentile_approx("PRSN_AGE", [0.5, 0.9], QUANTILE_ACCURACY)
    return (aged.groupBy(F.col("DRVR_LIC_STATE_ID").alias("state"))
            .agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
            .select("state", "row_count", F.col("_q")[0].cast("int").alias("age_p50"),
                    F.col("_q")[1].cast("int").alias("age_p90")))


def run_approx_crashes_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return approx_crashes_by_state(CrashTables.from_folder(spark, folder).primary_person)


def run_approx_distinct_vins_by_make(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_vins_by_make(CrashTables.from_folder(spark, folder).units)


def run_approx_top_colours(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_colours(CrashTables.from_folder(spark, folder).units)


def run_approx_driver_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_driver_age_quantiles(CrashTables.from_folder(spark, folder).primary_person)
