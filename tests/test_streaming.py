"""Streaming jobs on a small made-up feed end with the batch answers, also across a restart."""

from __future__ import annotations

import datetime as dt

from crashlens.plans import analyses as A
from crashlens.plans import breakdowns as B
from crashlens.session import CLUSTER_SETTINGS
from crashlens.streaming import jobs, sinks

UNITS_SCHEMA = ("CRASH_ID long, UNIT_NBR int, VEH_COLOR_ID string, CONTRIB_FACTR_1_ID string, "
                "CONTRIB_FACTR_2_ID string, CRASH_DATE date, LOAD_TS timestamp")
PERSONS_SCHEMA = "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, PRSN_GNDR_ID string, DRVR_ZIP string"
DAY = dt.date(2024, 1, 1)


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day)


# Made-up feed in three slices of load time: copies, a late correction,
# a row loaded after 31 days, and NULL colours and factors.
SLICES = [
    [(1, 1, "RED", "ALCOHOL", None, DAY, ts(0, 1)), (1, 1, "RED", "ALCOHOL", None, DAY, ts(0, 1)),
     (2, 1, "BLK", None, None, DAY, ts(0, 2))],
    [(3, 1, None, "NA", "HAD BEEN DRINKING - ALCOHOL", DAY, ts(2)), (1, 2, "RED", None, None, DAY, ts(3))],
    [(1, 1, "WHI", "ALCOHOL", None, DAY, ts(40)), (4, 1, "RED", None, "ALCOHOL", DAY, ts(41))],
]
PERSONS = [(1, 1, 1, "MALE", "75001"), (1, 2, 1, "FEMALE", "75001"), (3, 1, 1, "MALE", "07501"),
           (4, 1, 1, "MALE", None), (9, 9, 1, "MALE", "11111")]


def land(spark, folder, rows):
    spark.createDataFrame(rows, UNITS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def feed(spark, folder):
    schema = spark.createDataFrame([], UNITS_SCHEMA).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_answers_across_restart(spark, tmp_path):
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   CLUSTER_SETTINGS["spark.sql.streaming.stateStore.providerClass"])
    try:
        landing = str(tmp_path / "landing")
        persons = spark.createDataFrame(PERSONS, PERSONS_SCHEMA)
        now = {"availableNow": True}
        outs = {n: str(tmp_path / n) for n in ("dedup", "zips", "colours", "daily", "latest")}
        for part in (SLICES[:2], SLICES[2:]):
            for rows in part:
                land(spark, landing, rows)
            f = feed(spark, landing)
            jobs.await_all([jobs.start_dedup_units(f, outs["dedup"], now),
                            jobs.start_alcohol_zips(f, persons, outs["zips"], now),
                            jobs.start_top_colours(f, outs["colours"], 10, now),
                            jobs.start_latest_units(f, outs["latest"], now)]
                           + jobs.start_daily_crash_counts(f, outs["daily"], now))
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)

    units = spark.createDataFrame([r for s in SLICES for r in s], UNITS_SCHEMA)
    assert sorted(jobs.read_dedup_units(spark, outs["dedup"]).collect()) == sorted(units.distinct().collect())
    assert sorted(jobs.read_alcohol_zips(spark, outs["zips"]).collect()) == \
        sorted(A.alcohol_crash_zips(units, persons).collect())
    assert sorted(jobs.read_top_colours(spark, outs["colours"]).collect()) == \
        sorted(A.top_colours(units).select("colour", "unit_count", "position").collect())
    assert sorted(jobs.read_latest_units(spark, outs["latest"]).collect()) == \
        sorted(B.latest_unit_versions(units).collect())
    daily = {r.crash_date: (r.crash_count, r.unit_rows, r.late_rows)
             for r in jobs.read_daily_crash_counts(spark, outs["daily"]).collect()}
    assert daily == {DAY: (3, 5, 2)}
    assert jobs.read_late_units(spark, outs["daily"]).count() == 2


def test_latest_units_with_compaction(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "latest")
    for part in (SLICES[:2], SLICES[2:]):
        for rows in part:
            land(spark, landing, rows)
        jobs.await_all([jobs.start_latest_units(feed(spark, landing), out, {"availableNow": True},
                                                compact_every=2)])
    units = spark.createDataFrame([r for s in SLICES for r in s], UNITS_SCHEMA)
    assert sorted(jobs.read_latest_units(spark, out).collect()) == sorted(B.latest_unit_versions(units).collect())
    assert spark.read.parquet(out + "/snapshots").select("batch").distinct().count() >= 1


def test_rows_out_of_order_are_kept_and_late_copies_dropped(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "dedup")
    for rows in (SLICES[2], SLICES[0], SLICES[0]):
        land(spark, landing, rows)
        jobs.await_all([jobs.start_dedup_units(feed(spark, landing), out, {"availableNow": True})])
    assert jobs.read_dedup_units(spark, out).count() == 4


def test_unfinished_and_repeated_writes_are_not_read(spark, tmp_path):
    root = str(tmp_path / "table")
    assert sinks.read_committed(spark, root) is None and sinks.newest_batch(spark, root) is None
    rows = spark.range(100)
    rows.limit(25).write.parquet(f"{root}/batch=0/attempt=a0")  # what a stopped write may leave
    for batch in (0, 0, 1):
        sinks.write_attempt(rows, root, batch)
    rows.limit(5).write.parquet(f"{root}/batch=2/attempt=a0")
    assert sinks.read_committed(spark, root).count() == 200
    assert sinks.read_committed(spark, root, after=0).count() == sinks.read_newest(spark, root).count() == 100
