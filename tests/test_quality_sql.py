"""The data-quality checks agree with their DuckDB statements on real and odd tables."""

from __future__ import annotations

import pytest

from crashlens.plans import quality as Q
from tests.oracle import assert_same

CASES = [
    (Q.run_duplicate_profile, Q.DUPLICATE_PROFILE_SQL),
    (Q.run_duplicate_rows, Q.DUPLICATE_ROWS_SQL),
    (Q.run_duplicate_unit_keys, Q.DUPLICATE_UNIT_KEYS_SQL),
    (Q.run_preview_rows, Q.PREVIEW_ROWS_SQL),
    (Q.run_column_fill_profile, Q.COLUMN_FILL_PROFILE_SQL),
    (Q.run_orphan_rows, Q.ORPHAN_ROWS_SQL),
    (Q.run_plate_state_codes, Q.PLATE_STATE_CODES_SQL),
    (Q.run_driver_zip_formats, Q.DRIVER_ZIP_FORMATS_SQL),
    (Q.run_quarantine_invalid_units, Q.QUARANTINE_INVALID_UNITS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, run, sql):
    path = request.getfixturevalue(folder)
    assert_same(run(spark, path), path, sql)
