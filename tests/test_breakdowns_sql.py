"""The breakdowns agree with their DuckDB statements on real and odd tables."""

from __future__ import annotations

import pytest

from crashlens.plans import breakdowns as B
from tests.oracle import assert_same

CASES = [
    (B.run_crashes_by_gender_all, B.CRASHES_BY_GENDER_ALL_SQL),
    (B.run_units_by_body_style_all, B.UNITS_BY_BODY_STYLE_ALL_SQL),
    (B.run_state_ranking_by_gender, B.STATE_RANKING_BY_GENDER_SQL),
    (B.run_speeding_units_by_make_and_state, B.SPEEDING_UNITS_BY_MAKE_AND_STATE_SQL),
    (B.run_colour_share_by_body_style, B.COLOUR_SHARE_BY_BODY_STYLE_SQL),
    (B.run_monthly_alcohol_crashes, B.MONTHLY_ALCOHOL_CRASHES_SQL),
    (B.run_load_lag_profile, B.LOAD_LAG_PROFILE_SQL),
    (B.run_crash_size_distribution, B.CRASH_SIZE_DISTRIBUTION_SQL),
    (B.run_latest_unit_versions, B.LATEST_UNIT_VERSIONS_SQL),
    (B.run_injuries_by_make_and_style, B.INJURIES_BY_MAKE_AND_STYLE_SQL),
    (B.run_crash_summary, B.CRASH_SUMMARY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, run, sql):
    path = request.getfixturevalue(folder)
    assert_same(run(spark, path), path, sql)
