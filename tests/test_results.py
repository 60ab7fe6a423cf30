"""Edge helpers return bounded Python values, and cached bundles answer the same."""

from __future__ import annotations

import pytest

from crashlens.plans import analyses as A
from crashlens.plans.results import fetch_list, fetch_scalar
from crashlens.sources.tables import CrashTables


def test_scalar_and_list(spark, sf0001):
    t = CrashTables.from_folder(spark, sf0001)
    n = fetch_scalar(A.crashes_by_gender(t.primary_person))
    assert isinstance(n, int) and n > 0
    top = A.top_colours(t.units, 3).orderBy("position")
    assert len(fetch_list(top, "colour")) == 3
    with pytest.raises(ValueError):
        fetch_list(t.units, "CRASH_ID", limit=5)
    assert fetch_scalar(t.units.limit(0)) is None


def test_persisted_bundle_gives_same_answers(spark, sf0001):
    plain = CrashTables.from_folder(spark, sf0001)
    cached = CrashTables.from_folder(spark, sf0001)
    cached.units, cached.primary_person
    cached.persist()
    try:
        a = sorted(A.top_alcohol_zips(plain.units, plain.primary_person).collect())
        b = sorted(A.top_alcohol_zips(cached.units, cached.primary_person).collect())
        assert a == b
    finally:
        cached.unpersist()
