"""Column helpers and the current-version rule on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crashlens.functions.codes import integer_part, is_numeric_code, zip_format
from crashlens.functions.text import normalize_missing
from crashlens.functions.time import lag_days, utc_date
from crashlens.operators.versions import latest_versions


def test_numeric_codes(spark):
    values = ["98", "98.0", " 5", "+7", "-3", "007", "TX", "tx", "NA", "98.", ".5", "1e2", "99999999999", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: (r.n, r.i) for r in df.select("v", is_numeric_code(F.col("v")).alias("n"),
                                               integer_part(F.col("v")).alias("i")).collect()}
    assert got["98"] == (True, 98) and got["98.0"] == (True, 98) and got[" 5"] == (True, 5)
    assert got["+7"] == (True, 7) and got["-3"] == (True, -3) and got["007"] == (True, 7)
    for text in ("TX", "tx", "NA", "98.", ".5", "1e2", "99999999999", ""):
        assert got[text] == (False, None), text
    assert got[None] == (False, None)


def test_zip_formats(spark):
    values = {"07501": "five_digit", "70014-0382": "zip_plus_four", " 70014": "padded",
              "70014-0382 ": "padded", "NA": "placeholder", "7501": "other", "ABCDE": "other", None: "null"}
    df = spark.createDataFrame([(v,) for v in values], "z string")
    got = {r.z: r.f for r in df.select("z", zip_format(F.col("z")).alias("f")).collect()}
    assert got == values


def test_normalize_missing_is_exact(spark):
    # Made-up values: tokens that mean missing, and look-alikes that must stay.
    values = ["", "NA", "N/A", "n/a", "<NA>", "#N/A", "NULL", "null", "None", "NaN", "-nan", "1.#QNAN",
              "NONE", "none", " NA", "NA ", "Texas"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = dict(normalize_missing(df).collect())
    kept = {"NONE", "none", " NA", "NA ", "Texas"}
    for i, v in enumerate(values):
        assert got[i] == (v if v in kept else None), v
    assert normalize_missing(df).dtypes == df.dtypes


def test_utc_days_ignore_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Chicago", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            # 2024-03-01 23:30 UTC, written as epoch microseconds so the
            # instant does not depend on the session zone.
            micros = int(dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
            row = (spark.range(1)
                   .select(F.timestamp_micros(F.lit(micros)).alias("ts"), F.lit(dt.date(2024, 1, 30)).alias("d"))
                   .select(utc_date(F.col("ts")).alias("day"), lag_days(F.col("ts"), F.col("d")).alias("lag"))
                   .first())
            assert row.day == dt.date(2024, 3, 1), tz
            assert abs(row.lag - (31 + 23.5 / 24)) < 1e-9, tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_latest_version_rules(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    # Made-up versions of three unit keys.
    rows = [
        (1, 1, "a", t1), (1, 1, "b", t2), (1, 1, "b", t2),          # newest load wins; copies collapse
        (2, 1, "z", t2), (2, 1, None, t2), (2, 1, "c", t2),        # tie on LOAD_TS: smallest row, NULL first
        (3, 1, "x", None), (3, 1, "y", t1),                        # NULL LOAD_TS loses
    ]
    df = spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, V string, LOAD_TS timestamp")
    got = sorted(tuple(r) for r in latest_versions(df, ["CRASH_ID", "UNIT_NBR"], "LOAD_TS").collect())
    assert got == [(1, 1, "b", t2), (2, 1, None, t2), (3, 1, "y", t1)]
    assert latest_versions(df, ["CRASH_ID", "UNIT_NBR"], "LOAD_TS").columns == df.columns


def test_zip_with_a_final_line_break_is_padded(spark):
    zips = spark.createDataFrame([("75001\n",), ("75001-1234\n",), ("75001",)], "zip string")
    assert [r[0] for r in zips.select(zip_format(F.col("zip"))).collect()] == ["padded", "padded", "five_digit"]
