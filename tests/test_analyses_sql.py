"""The batch analyses agree with their DuckDB statements on real and odd tables."""

from __future__ import annotations

import pytest

from crashlens.plans import analyses as A
from tests.oracle import assert_same

CASES = [
    (A.run_crashes_by_gender, A.CRASHES_BY_GENDER_SQL),
    (A.run_units_by_body_style, A.UNITS_BY_BODY_STYLE_SQL),
    (A.run_top_state_by_gender, A.TOP_STATE_BY_GENDER_SQL),
    (A.run_makes_by_injury_rank, A.MAKES_BY_INJURY_RANK_SQL),
    (A.run_ethnicity_by_body_style, A.ETHNICITY_BY_BODY_STYLE_SQL),
    (A.run_alcohol_crash_zips, A.ALCOHOL_CRASH_ZIPS_SQL),
    (A.run_top_alcohol_zips, A.TOP_ALCOHOL_ZIPS_SQL),
    (A.run_insured_no_damage_crashes, A.INSURED_NO_DAMAGE_CRASHES_SQL),
    (A.run_top_colours, A.TOP_COLOURS_SQL),
    (A.run_top_offence_states, A.TOP_OFFENCE_STATES_SQL),
    (A.run_top_speeding_makes, A.TOP_SPEEDING_MAKES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, run, sql):
    path = request.getfixturevalue(folder)
    assert_same(run(spark, path), path, sql)
