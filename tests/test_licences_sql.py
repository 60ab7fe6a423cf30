"""Licence-code and alcohol-share breakdowns agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from crashlens.plans import licences as L
from tests.oracle import assert_same

CASES = [
    (L.run_licence_codes_of_speeding_units, L.LICENCE_CODES_OF_SPEEDING_UNITS_SQL),
    (L.run_alcohol_share_by_make, L.ALCOHOL_SHARE_BY_MAKE_SQL),
    (L.run_helmet_use_by_injury, L.HELMET_USE_BY_INJURY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, run, sql):
    path = request.getfixturevalue(folder)
    assert_same(run(spark, path), path, sql)
