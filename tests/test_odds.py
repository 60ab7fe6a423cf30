"""The odds ratios equal those of an exact solution, and cleaning clean tables removes nothing."""

from __future__ import annotations

import numpy as np

from crashlens.plans import cleaning, odds
from crashlens.plans.breakdowns import latest_unit_versions
from crashlens.sources.tables import CrashTables


def exact_odds(rows) -> dict[tuple[str, str], tuple[int, float]]:
    """Newton's method on one line per unit."""
    held = [{(kind, r[c]) for kind, c in odds.TERM_COLUMNS if r[c] not in (None, "NA")} for r in rows]
    terms = sorted(set().union(*held))
    x = np.array([[1.0] + [float(t in h) for t in terms] for h in held])
    y = np.array([float(r["DEATH_CNT"] > 0) for r in rows])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (p - y) + w)
    return {t: (int(n), float(np.exp(c))) for t, n, c in zip(terms, x[:, 1:].sum(axis=0), w[1:])}


def test_odds_match_exact_solution(spark, sf001):
    units = CrashTables.from_folder(spark, sf001).units
    want = exact_odds(latest_unit_versions(units).where("DEATH_CNT IS NOT NULL").collect())
    got = {(r["kind"], r["value"]): (r["unit_count"], r["odds_ratio"]) for r in odds.unit_death_odds(units).collect()}
    assert got.keys() == want.keys()
    assert all(got[t][0] == want[t][0] for t in want)
    assert max(abs(got[t][1] / want[t][1] - 1) for t in want) < 0.001


def test_odds_without_units(spark, sf0001):
    units = CrashTables.from_folder(spark, sf0001).units.limit(0)
    assert odds.unit_death_odds(units).columns == ["kind", "value", "unit_count", "odds_ratio"]
    assert odds.unit_death_odds(units).count() == 0


def test_cleaning_clean_tables_removes_nothing(spark, odd, tmp_path):
    first = cleaning.clean_crash_tables(CrashTables.from_folder(spark, odd), str(tmp_path / "first"))
    again = cleaning.clean_crash_tables(CrashTables.from_folder(spark, str(tmp_path / "first" / "clean")), str(tmp_path / "again"))
    clean = {r["table_name"]: r["clean_rows"] for r in first.collect()}
    assert [tuple(r) for r in again.collect()] == [(name, n, 0, 0, 0, 0, n) for name, n in clean.items()]
