"""Ranks across sorted ranges equal those of one window."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crashlens.operators.ranges import ranked
from crashlens.operators.ranking import asc, desc


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Small tables would otherwise end up in a single range."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("group", [[], ["g"]])
def test_equal_to_one_window(spark, group):
    """Two thirds of the rows share one value, so its run crosses boundaries; groups and values may be NULL."""
    rows = spark.range(6000).selectExpr("id", "IF(id % 5 = 0, NULL, id % 3) AS g",
                                        "CASE WHEN id % 3 > 0 THEN 7 WHEN id % 7 > 0 THEN id % 40 END AS v")
    got = ranked(rows, [desc("v")], group)
    want = rows.withColumn("rank", F.rank().over(Window.partitionBy(*group).orderBy(desc("v"))))
    assert got.drop("position").exceptAll(want).isEmpty() and got.count() == 6000
    total = ranked(rows, [desc("v"), asc("id")], group).drop("rank")
    assert total.exceptAll(rows.withColumn("position", F.row_number().over(
        Window.partitionBy(*group).orderBy(desc("v"), asc("id"))))).isEmpty()


def test_every_position_is_used_once(spark):
    rows = spark.range(1000).selectExpr("1 AS v")
    assert sorted(r.position for r in ranked(rows, [desc("v")]).collect()) == list(range(1, 1001))
    assert ranked(rows.limit(0), [desc("v")]).count() == 0
