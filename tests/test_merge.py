"""The batch merge: order, resume and re-apply on small made-up batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from crashlens.plans import merge
from crashlens.plans.merge import apply_batches, last_commit, merge_batches, newest_rows, read_target

SCHEMA = "CRASH_ID long, UNIT_NBR int, VEH_COLOR_ID string, LOAD_TS timestamp, load_date date"
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def ts(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12)


# Made-up unit versions: a NULL-LOAD_TS batch, a correction, an older copy
# arriving in a later batch, and a tie on LOAD_TS.
ROWS = [
    (1, 1, "RED", None, None),
    (1, 1, "BLU", ts(1), D1), (2, 1, "BLK", ts(1), D1),
    (1, 1, "GRN", ts(2), D2), (2, 1, "BLK", ts(1), D2),
    (3, 1, "WHI", ts(3), D3), (3, 1, "SIL", ts(3), D3),
]
EXPECTED = [(1, 1, "GRN", ts(2)), (2, 1, "BLK", ts(1)), (3, 1, "SIL", ts(3))]


def target_rows(df):
    return sorted(tuple(r) for r in df.select("CRASH_ID", "UNIT_NBR", "VEH_COLOR_ID", "LOAD_TS").collect())


def test_merge_in_one_run(spark, tmp_path):
    batches = spark.createDataFrame(ROWS, SCHEMA)
    assert target_rows(merge_batches(batches, "load_date", str(tmp_path / "t"))) == EXPECTED


def test_stop_resume_and_reapply(spark, tmp_path):
    batches = spark.createDataFrame(ROWS, SCHEMA)
    root = str(tmp_path / "t")
    merge_batches(batches, "load_date", root, batches_per_commit=1, max_commits=2)
    commit, last, _, null_batch = last_commit(spark, root)
    assert (commit, last, null_batch) == (2, str(D1), False)
    assert target_rows(read_target(spark, root)) == [(1, 1, "BLU", ts(1)), (2, 1, "BLK", ts(1))]
    assert target_rows(merge_batches(batches, "load_date", root, batches_per_commit=1)) == EXPECTED
    assert last_commit(spark, root)[0] == 4
    again = apply_batches(batches, "load_date", [D1, None], root, 5)
    assert target_rows(newest_rows(spark, [*last_commit(spark, root)[2], again])) == EXPECTED
    # Nothing new to apply: the target stays as it is.
    assert target_rows(merge_batches(batches, "load_date", root)) == EXPECTED


def test_late_rows_of_earlier_batches_are_applied(spark, tmp_path):
    """Rows of the first day and of the NULL batch arrive after both were passed."""
    root = str(tmp_path / "t")
    early = [r for r in ROWS if r[4] == D2]
    merge_batches(spark.createDataFrame(early, SCHEMA), "load_date", root)
    merge_batches(spark.createDataFrame([*early, ROWS[1]], SCHEMA), "load_date", root)
    late = [*ROWS, (7, 1, "TAN", ts(1), D1), (8, 1, "TAN", None, None)]
    merged = merge_batches(spark.createDataFrame(late, SCHEMA), "load_date", root, batches_per_commit=1)
    assert target_rows(merged) == [*EXPECTED, (7, 1, "TAN", ts(1)), (8, 1, "TAN", None)]


def test_corrected_rows_of_a_delivered_batch_are_applied(spark, tmp_path):
    """The first day comes again with as many rows as before, one of them corrected."""
    root, first = str(tmp_path / "t"), [(1, 1, "BLU", ts(1), D1), (2, 1, "BLK", ts(1), D1)]
    merge_batches(spark.createDataFrame(first, SCHEMA), "load_date", root)
    corrected = merge_batches(spark.createDataFrame([first[0], (2, 1, "RED", ts(2), D1)], SCHEMA), "load_date", root)
    assert target_rows(corrected) == [(1, 1, "BLU", ts(1)), (2, 1, "RED", ts(2))]


def test_a_stop_inside_a_run_keeps_the_finished_commits(spark, tmp_path, monkeypatch):
    """The run fails while it records its fourth batch; the three before it stay, each as its own changes."""
    batches, root, record = spark.createDataFrame(ROWS, SCHEMA), str(tmp_path / "t"), merge.record_commit

    def stopped(spark, target_root, commit, *rest):
        if commit == 4:
            raise RuntimeError("stopped")
        record(spark, target_root, commit, *rest)

    monkeypatch.setattr(merge, "record_commit", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        merge_batches(batches, "load_date", root, batches_per_commit=1)
    commit, last, folders, _ = last_commit(spark, root)
    assert (commit, last) == (3, str(D2))
    assert [spark.read.parquet(f).count() for f in folders] == [1, 2, 2]
    assert target_rows(read_target(spark, root)) == EXPECTED[:2]
    monkeypatch.undo()
    assert target_rows(merge_batches(batches, "load_date", root, batches_per_commit=1)) == EXPECTED
    assert last_commit(spark, root)[0] == 4


def test_a_backfill_writes_the_target_once(spark, tmp_path):
    days = [dt.date(2024, 1, day) for day in range(1, 14)]
    rows = [(1, day.day % 3, dt.datetime(2024, 1, day.day), day) for day in days]
    batches = spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, LOAD_TS timestamp, load_date date")
    target = merge_batches(batches, "load_date", str(tmp_path), batches_per_commit=1)
    assert sorted(r.LOAD_TS.day for r in target.collect()) == [11, 12, 13]
    assert len([name for name in os.listdir(tmp_path) if name.startswith("snapshot-")]) == 1
