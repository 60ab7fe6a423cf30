"""Plan shape of every batch query: no Python UDFs, no pair-producing joins, pruned scans."""

from __future__ import annotations

import pytest

from crashlens.plans import analyses as A
from crashlens.plans import approximate as X
from crashlens.plans import breakdowns as B
from crashlens.plans import quality as Q
from crashlens.plans import licences as L
from crashlens.plans import variants as V

RUNNERS = [getattr(m, n) for m in (A, V, B, X, Q, L) for n in dir(m)
           if n.startswith("run_") and n not in ("run_quarantine_invalid_units", "run_dedup_units_table")]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", RUNNERS, ids=[r.__name__ for r in RUNNERS])
def test_no_udf_or_pair_join(spark, sf0001, run):
    plan = physical_plan(run(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_building_a_plan_runs_no_job(spark, sf0001):
    from crashlens.sources.tables import CrashTables

    t = CrashTables.from_folder(spark, sf0001)
    u, p, c, d = t.units, t.primary_person, t.charges, t.damages
    t.endorsements, t.restrictions
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup())
    A.top_speeding_makes(c, u, p)
    V.top_speeding_makes_with_ties(u, c, p)
    V.insured_no_damage_crash_ids(u, d)
    B.crash_summary(u, p, c, d)
    Q.column_fill_profile(t)
    assert len(tracker.getJobIdsForGroup()) == before


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = physical_plan(A.run_top_alcohol_zips(spark, sf0001))
    assert "ReadSchema: struct<CRASH_ID:bigint,UNIT_NBR:int,CONTRIB_FACTR_1_ID:string,CONTRIB_FACTR_2_ID:string>" in plan
    assert "VEH_MAKE_ID" not in plan
