"""The report comparisons, the cleaning job and the change log agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from crashlens.plans import cleaning, comparisons, history
from tests.oracle import assert_same

CASES = [
    (cleaning.run_clean_crash_tables, cleaning.CLEAN_CRASH_TABLES_SQL),
    (comparisons.run_late_correction_impact, comparisons.LATE_CORRECTION_IMPACT_SQL),
    (comparisons.run_compare_report_versions, comparisons.COMPARE_REPORT_VERSIONS_SQL),
    (history.run_unit_change_log, history.UNIT_CHANGE_LOG_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, run, sql):
    path = request.getfixturevalue(folder)
    assert_same(run(spark, path), path, sql)
