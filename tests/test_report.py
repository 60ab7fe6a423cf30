"""The report jobs agree with DuckDB and fail clearly on a bad manifest."""

from __future__ import annotations

import os

import pytest

from crashlens.plans import report as R
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_crash_report_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(R.run_crash_report(spark, path), path, R.CRASH_REPORT_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_crash_report_with_ties_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(R.run_crash_report_with_ties(spark, path), path, R.CRASH_REPORT_WITH_TIES_SQL)


def test_missing_table_is_named(spark, sf0001, tmp_path):
    manifest = R.parquet_manifest(sf0001)
    manifest["Restrict"] = os.path.join(str(tmp_path), "nowhere", "restrict.csv")
    with pytest.raises(ValueError, match="Restrict.*nowhere"):
        R.tables_from_manifest(spark, manifest)


def test_manifest_must_list_every_table(spark, sf0001):
    manifest = R.parquet_manifest(sf0001)
    del manifest["Endorse"]
    with pytest.raises(ValueError, match="Endorse"):
        R.tables_from_manifest(spark, manifest)


def test_command_line_writes_the_report(spark, sf0001, tmp_path):
    manifest = tmp_path / "tables.yaml"
    entries = R.parquet_manifest(sf0001)
    manifest.write_text("INPUT_FILENAME:\n" + "".join(f"  {k}: {v}\n" for k, v in entries.items()))
    out = str(tmp_path / "report")
    R.main(["--manifest", str(manifest), "--out", out])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    expected = sorted(tuple(r) for r in R.crash_report(R.tables_from_manifest(spark, entries)).collect())
    assert written == expected and len(written) > 8


def test_a_bad_row_in_an_unused_table_is_named(spark, sf0001, tmp_path):
    manifest = R.parquet_manifest(sf0001)
    bad = tmp_path / "restrict.csv"  # made up: the second row has no number for a crash
    bad.write_text("CRASH_ID,UNIT_NBR,DRVR_LIC_RESTRIC_ID\n1,1,NONE\nnone,1,NONE\n")
    with pytest.raises(ValueError, match="Restrict.*restrict.csv"):
        R.tables_from_manifest(spark, manifest | {"Restrict": str(bad)})


def test_large_answers_have_the_same_positions(spark):
    rows = spark.range(3000).selectExpr("'a' AS analysis", "CAST(id AS string) AS label", "CAST(NULL AS string) AS detail", "id % 7 AS value")
    few = spark.createDataFrame([("b", None, None, None), ("b", "x", "y", 3)], "analysis string, label string, detail string, value long")
    assert sorted(map(repr, R.assemble_large([rows, few]).collect())) == sorted(map(repr, R.assemble([rows, few]).collect()))
