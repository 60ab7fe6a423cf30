"""The exploratory variants agree with their DuckDB statements on real and odd tables."""

from __future__ import annotations

import pytest

from crashlens.plans import variants as V
from tests.oracle import assert_same

CASES = [
    (V.run_normalize_missing, V.NORMALIZE_MISSING_SQL),
    (V.run_top_states_with_ties, V.TOP_STATES_WITH_TIES_SQL),
    (V.run_makes_by_injury_ordinal, V.MAKES_BY_INJURY_ORDINAL_SQL),
    (V.run_ethnicity_by_body_style_all, V.ETHNICITY_BY_BODY_STYLE_ALL_SQL),
    (V.run_top_alcohol_zips_with_ties, V.TOP_ALCOHOL_ZIPS_WITH_TIES_SQL),
    (V.run_insured_no_damage_crash_ids, V.INSURED_NO_DAMAGE_CRASH_IDS_SQL),
    (V.run_top_speeding_makes_with_ties, V.TOP_SPEEDING_MAKES_WITH_TIES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, run, sql):
    path = request.getfixturevalue(folder)
    assert_same(run(spark, path), path, sql)
