"""Expected rows worked out by hand for small made-up tables."""

from __future__ import annotations

import datetime as dt

from crashlens.plans import breakdowns, history, quality

DAY1, DAY2, DAY3 = (dt.datetime(2024, 1, d, 12) for d in (1, 2, 3))
SCHEMA = "CRASH_ID long, UNIT_NBR int, VEH_MAKE_ID string, DEATH_CNT int, CRASH_DATE date, LOAD_TS timestamp"
DATE = dt.date(2023, 12, 31)
# Made-up rows: unit 1 is repeated, then corrected twice; on day 2 two versions compete and the smaller row wins.
UNITS = [
    (1, 1, "FORD", 0, DATE, DAY1),
    (1, 1, "FORD", 0, DATE, DAY1),
    (1, 1, "HONDA", None, DATE, DAY2),
    (1, 1, "KIA", 5, DATE, DAY2),
    (1, 1, "HONDA", 2, dt.date(2024, 1, 1), DAY3),
    (1, 2, "FORD", 0, DATE, DAY1),
    (1, 2, "FORD", 0, DATE, DAY3),
]


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_unit_change_log(spark):
    assert rows(history.unit_change_log(spark.createDataFrame(UNITS, SCHEMA))) == [
        (1, 1, DAY2, "DEATH_CNT", "0", None),
        (1, 1, DAY2, "VEH_MAKE_ID", "FORD", "HONDA"),
        (1, 1, DAY3, "CRASH_DATE", "2023-12-31", "2024-01-01"),
        (1, 1, DAY3, "DEATH_CNT", None, "2"),
    ]


def test_duplicate_unit_keys(spark):
    assert rows(quality.duplicate_unit_keys(spark.createDataFrame(UNITS, SCHEMA))) == [
        (1, 1, 5, 4, DAY1, DAY3),
        (1, 2, 2, 2, DAY1, DAY3),
    ]


def test_duplicate_checks(spark):
    assert rows(quality.duplicate_checks(spark.createDataFrame(UNITS, SCHEMA), "units", ("CRASH_ID", "UNIT_NBR"))) == [
        ("units", "*", 7, 6, 1),
        ("units", "CRASH_ID,UNIT_NBR", 7, 2, 5),
    ]


def test_crash_summary(spark):
    """Made-up crashes: a corrected unit, repeated people and citations, texts that differ in case; crash 9 has no unit."""
    jan = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    units = spark.createDataFrame(
        [(1, 1, 2, 0, jan[1], DAY1), (1, 1, 3, None, jan[1], DAY2), (1, 2, None, None, jan[0], DAY1), (2, 1, None, None, jan[2], DAY1)],
        "CRASH_ID long, UNIT_NBR int, TOT_INJRY_CNT int, DEATH_CNT int, CRASH_DATE date, LOAD_TS timestamp")
    persons = spark.createDataFrame([(1, 1, 1), (1, 1, 1), (1, 1, 2), (1, 2, 1), (9, 1, 1)], "CRASH_ID long, UNIT_NBR int, PRSN_NBR int")
    charges = spark.createDataFrame([(1, "A"), (1, "A"), (1, "B"), (1, None)], "CRASH_ID long, CITATION_NBR string")
    damages = spark.createDataFrame([(1, "FENCE"), (1, "fence"), (1, "FENCE"), (1, None)], "CRASH_ID long, DAMAGED_PROPERTY string")
    assert rows(breakdowns.crash_summary(units, persons, charges, damages)) == [
        (1, jan[0], 2, 3, 3, None, 2, 2),
        (2, jan[2], 1, 0, None, None, 0, 0),
    ]


def test_orphans(spark):
    units = spark.createDataFrame(UNITS, SCHEMA)
    persons = spark.createDataFrame([(1, 1), (1, 9), (1, 9), (9, 1)], "CRASH_ID long, UNIT_NBR int")
    assert rows(quality.orphans(persons, units, "primary_person", ("CRASH_ID", "UNIT_NBR"))) == [("primary_person", 3, 2)]
    assert rows(quality.orphans(persons, units, "damages", ("CRASH_ID",))) == [("damages", 1, 1)]
    assert rows(quality.orphans(persons.where("CRASH_ID = 1 AND UNIT_NBR = 1"), units, "charges", ("CRASH_ID", "UNIT_NBR"))) == [("charges", 0, 0)]


def test_column_fill(spark):
    damages = spark.createDataFrame([(1, "NA"), (1, "NA "), (2, ""), (2, " \t"), (3, None), (3, "FENCE")],
                                    "CRASH_ID long, DAMAGED_PROPERTY string")
    assert rows(quality.column_fill(damages, "damages")) == [
        ("damages", "CRASH_ID", 6, 6, 0, 0),
        ("damages", "DAMAGED_PROPERTY", 6, 5, 1, 2),
    ]


def test_colour_share_by_body_style(spark):
    """Unit 1.2 has two colours, so the shares of its style add up to more than 1."""
    units = spark.createDataFrame(
        [(1, 1, "VAN", "RED"), (1, 1, "VAN", "RED"), (1, 2, "VAN", "BLU"), (1, 2, "VAN", "RED"), (2, 1, None, "RED"),
         (2, 2, "VAN", "NA"), (2, 3, "VAN", None)], "CRASH_ID long, UNIT_NBR int, VEH_BODY_STYL_ID string, VEH_COLOR_ID string")
    assert rows(breakdowns.colour_share_by_body_style(units)) == [
        ("VAN", "BLU", 1, 0.5), ("VAN", "RED", 2, 1.0), (None, "RED", 1, 1.0)]
