"""Driver groups, released people and expected monthly counts agree with their DuckDB statements."""

from __future__ import annotations

import datetime as dt

import pytest

from crashlens.plans import drivers as D
from crashlens.plans import nowcast as N
from tests.oracle import assert_same

CASES = [
    (D.run_fault_ratio_by_driver_group, D.FAULT_RATIO_BY_DRIVER_GROUP_SQL),
    (D.run_anonymous_person_release, D.ANONYMOUS_PERSON_RELEASE_SQL),
    (N.run_nowcast_monthly_crashes, N.NOWCAST_MONTHLY_CRASHES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, run, sql):
    path = request.getfixturevalue(folder)
    assert_same(run(spark, path), path, sql)


def test_growth_of_older_months_is_expected_of_newer_ones(spark):
    """Made-up crashes: half of March and April came a month late, so May is expected to double."""
    def crash(n, month, loaded):
        return n, dt.date(2024, month, 5), dt.datetime(2024, loaded, 20)
    rows = [crash(1, 3, 3), crash(2, 3, 4), crash(3, 4, 4), crash(4, 4, 5), crash(5, 5, 5), crash(6, 5, 9), crash(7, 6, 6)]
    got = N.nowcast_monthly_crashes(spark.createDataFrame(rows, "CRASH_ID long, CRASH_DATE date, LOAD_TS timestamp"), dt.date(2024, 6, 1))
    assert sorted((r.month.month, *r[1:]) for r in got.collect()) == [(3, 2, 2.0, 2), (4, 2, 2.0, 2), (5, 1, 2.0, 2)]


def test_few_people_are_withheld_or_coarsened(spark, tmp_path):
    """Made-up people: ten of one age, nine within its band, and one alone."""
    ages = [31] * 10 + list(range(30, 39)) + [70]
    rows = [(i, 1, 1, "MALE", None, age, "75001", "KILLED", dt.datetime(2024, 1, 1)) for i, age in enumerate(ages)]
    people = spark.createDataFrame(rows * 2, "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, PRSN_GNDR_ID string, PRSN_ETHNICITY_ID string, "
                                             "PRSN_AGE int, DRVR_ZIP string, PRSN_INJRY_SEV_ID string, LOAD_TS timestamp")
    released, withheld = D.release_people(people, f"{tmp_path}/out")
    assert sorted((r.level, r.age_from, r.zip) for r in released.collect()) == [(1, 31, "75001")] * 11
    assert withheld == 9
    released, withheld = D.release_people(people, f"{tmp_path}/fewer", fewest=2)
    assert {(r.level, r.age_from, r.age_to, r.zip) for r in released.collect()} == {(1, 31, 31, "75001"), (2, 30, 39, "750")} and withheld == 1
