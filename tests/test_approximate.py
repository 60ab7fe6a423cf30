"""Approximate answers stay inside their error bounds against exact brute-force counts."""

from __future__ import annotations

import pytest

from crashlens.plans import approximate as X
from tests.oracle import duckdb_rows


def _by_key(rows):
    return {r[0]: r[1:] for r in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_crashes_by_state_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = _by_key(X.run_approx_crashes_by_state(spark, path).collect())
    _, exact = duckdb_rows(path, "SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) FROM primary_person GROUP BY 1")
    assert set(got) == {r[0] for r in exact}
    for state, n in exact:
        assert abs(got[state][0] - n) <= 0.05 * n, (state, got[state], n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_vins_by_make_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = _by_key(X.run_approx_distinct_vins_by_make(spark, path).collect())
    _, exact = duckdb_rows(path, "SELECT VEH_MAKE_ID, count(DISTINCT VIN) FROM units GROUP BY 1")
    assert set(got) == {r[0] for r in exact}
    for make, n in exact:
        assert abs(got[make][0] - n) <= 0.05 * n, (make, got[make], n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_colours_within_one_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = X.run_approx_top_colours(spark, path).collect()
    _, exact = duckdb_rows(path, "SELECT VEH_COLOR_ID, count(DISTINCT (CRASH_ID, UNIT_NBR)) FROM units "
                                 "WHERE VEH_COLOR_ID <> 'NA' GROUP BY 1")
    exact = dict(exact)
    assert len(rows) == min(10, len(exact))
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    reported = {r.colour for r in rows}
    for r in rows:
        assert abs(r.unit_estimate - exact[r.colour]) <= 0.01 * exact[r.colour]
    m = min(exact[c] for c in reported)
    assert all(n <= 1.02 * m for c, n in exact.items() if c not in reported)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_age_quantiles_within_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = _by_key(X.run_approx_driver_age_quantiles(spark, path).collect())
    _, ages = duckdb_rows(path, "SELECT DRVR_LIC_STATE_ID, list(PRSN_AGE) FROM primary_person "
                                "WHERE PRSN_AGE IS NOT NULL GROUP BY 1")
    assert set(got) == {r[0] for r in ages}
    for state, values in ages:
        row_count, p50, p90 = got[state]
        assert row_count == len(values)
        for q, v in ((0.5, p50), (0.9, p90)):
            assert v in values
            below = sum(1 for a in values if a < v)
            at_most = sum(1 for a in values if a <= v)
            assert below <= (q + 0.01) * len(values) and at_most >= (q - 0.01) * len(values)
