"""How many crashes each month will show once late reports are in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.time import utc_date
from crashlens.sources.tables import CrashTables

AS_OF = dt.date(2025, 1, 1)


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def nowcast_monthly_crashes(units: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Crashes known of each month at ``as_of`` (the first day of a month), how many to expect, and how many came.

    Past months tell how much a count still grows between one month of age and
    the next (the chain-ladder method). A month's known count is multiplied by
    the growth that older months had from its age on. Only the crashes' months
    and delays are counted per crash; all else works on one row for each pair.
    """
    crashes = units.groupBy("CRASH_ID").agg(F.min("CRASH_DATE").alias("day"), F.min("LOAD_TS").alias("loaded"))
    delay = F.greatest(_month_number(utc_date(F.col("loaded"))) - _month_number(F.col("day")), F.lit(0))
    counted = (crashes.groupBy(F.trunc("day", "month").alias("month"), delay.alias("delay")).agg(F.count(F.lit(1)).alias("crashes"))
               .where(F.col("month") < F.lit(as_of)))
    age = F.lit(as_of.year * 12 + as_of.month - 1) - _month_number(F.col("month"))
    months = (counted.groupBy("month").agg(F.collect_list(F.struct("delay", "crashes")).alias("delays"), F.sum("crashes").alias("final_count"))
              .withColumn("age", age))

    def known(by_delay: Column) -> Column:
        """Crashes of the month with at most this delay."""
        return F.aggregate(F.filter("delays", lambda d: d["delay"] <= by_delay), F.lit(0).cast("long"), lambda n, d: n + d["crashes"])

    grown = (months.where("age > 0").withColumn("d", F.explode(F.sequence(F.lit(0), F.col("age") - 1)))
             .groupBy("d").agg(F.sum(known(F.col("d") + 1)).alias("after"), F.sum(known(F.col("d"))).alias("before")))
    growth = F.coalesce(F.try_divide("after", "before"), F.lit(1.0))
    still_to_come = grown.select(F.col("d").alias("age"), F.product(growth).over(Window.orderBy(F.desc("d"))).alias("factor"))
    return months.join(still_to_come, "age", "left").select(
        "month", known(F.col("age")).alias("known_count"),
        (known(F.col("age")) * F.coalesce("factor", F.lit(1.0))).alias("estimated_count"), "final_count")


NOWCAST_MONTHLY_CRASHES_SQL = f"""
WITH crashes AS (
  SELECT CAST(date_trunc('month', min(CRASH_DATE)) AS DATE) AS month, CAST(date_trunc('month', min(LOAD_TS)) AS DATE) AS loaded
  FROM units GROUP BY CRASH_ID),
delays AS (
  SELECT month, greatest(date_diff('month', month, loaded), 0) AS delay, date_diff('month', month, DATE '{AS_OF}') - 1 AS age
  FROM crashes WHERE month < DATE '{AS_OF}'),
growth AS (
  SELECT d, count(*) FILTER (WHERE delay <= d + 1) / nullif(count(*) FILTER (WHERE delay <= d), 0) AS g
  FROM delays JOIN range(0, 1200) r(d) ON age >= d + 1 GROUP BY d),
months AS (SELECT month, age, count(*) FILTER (WHERE delay <= age) AS known_count, count(*) AS final_count FROM delays GROUP BY month, age)
SELECT month, known_count,
       known_count * coalesce((SELECT product(coalesce(g, 1)) FROM growth WHERE d >= age), 1.0) AS estimated_count, final_count
FROM months
"""


def run_nowcast_monthly_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return nowcast_monthly_crashes(CrashTables.from_folder(spark, folder).units)
