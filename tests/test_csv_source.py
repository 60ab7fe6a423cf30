"""The CSV scan keeps every value: NULL versus empty text, quotes, line breaks, zeros, spaces."""

from __future__ import annotations

import datetime as dt

import pytest

from crashlens.sources.csv import read_csv
from crashlens.sources.manifest import read_manifest

# Made-up charge rows for the test, covering the awkward cases of the format.
CHARGES_CSV = (
    'CRASH_ID,UNIT_NBR,PRSN_NBR,CHARGE,CITATION_NBR,LOAD_TS,EXTRA\n'
    '1,1,1,SPEEDING,C1,2024-01-02T03:04:05.123456Z,x\n'
    '1,1,1,SPEEDING,C1,2024-01-02T03:04:05.123456Z,x\n'
    '2,1,1,"FAIL TO CONTROL SPEED, UNSAFE","",2024-02-01T00:00:00Z,\n'
    '3,2,1,"said ""stop""\nthen left",,2024-03-01T12:00:00Z,y\n'
    '4294967297,1,2, NA ,007,2024-03-01T12:00:00.5Z,\n'
    '5,1,1,DWI – ALCOHOL,NA,,z\n'
)


@pytest.fixture()
def charges_csv(tmp_path):
    path = tmp_path / "charges.csv"
    path.write_text(CHARGES_CSV, encoding="utf-8")
    return str(path)


def test_types_and_values(spark, charges_csv):
    df = read_csv(spark, charges_csv)
    assert df.dtypes == [("CRASH_ID", "bigint"), ("UNIT_NBR", "int"), ("PRSN_NBR", "int"),
                         ("CHARGE", "string"), ("CITATION_NBR", "string"), ("LOAD_TS", "timestamp"),
                         ("EXTRA", "string")]
    rows = sorted(tuple(r) for r in df.collect())
    assert len(rows) == 6
    assert rows[0] == rows[1]
    assert rows[2][3] == "FAIL TO CONTROL SPEED, UNSAFE" and rows[2][4] == "" and rows[2][6] is None
    assert rows[3][3] == 'said "stop"\nthen left' and rows[3][4] is None
    assert rows[5][0] == 4294967297 and rows[5][3] == " NA " and rows[5][4] == "007"
    assert rows[5][5] == dt.datetime(2024, 3, 1, 12, 0, 0, 500000)
    assert rows[4][3] == "DWI – ALCOHOL" and rows[4][4] == "NA" and rows[4][5] is None


def test_missing_file_names_path(spark, tmp_path):
    with pytest.raises(ValueError, match="nope.csv"):
        read_csv(spark, str(tmp_path / "nope.csv"))


def test_manifest_paths_resolve_next_to_it(tmp_path):
    (tmp_path / "conf").mkdir()
    manifest = tmp_path / "conf" / "tables.yaml"
    manifest.write_text("INPUT_FILENAME:\n  Units: ../data/units.csv\n  Charges: /abs/charges.csv\n")
    got = read_manifest(str(manifest))
    assert got["Units"].endswith("data/units.csv") and "conf" not in got["Units"].split("/")[-2:]
    assert got["Charges"] == "/abs/charges.csv"


def test_single_line_mode_reads_the_same_rows(spark, tmp_path):
    # Made-up rows without line breaks inside fields.
    path = tmp_path / "plain.csv"
    path.write_text('CRASH_ID,CHARGE,CITATION_NBR\n1,"SPEEDING, 10 OVER",""\n2,DWI,\n', encoding="utf-8")
    a = sorted(tuple(r) for r in read_csv(spark, str(path)).collect())
    b = sorted(tuple(r) for r in read_csv(spark, str(path), multi_line=False).collect())
    assert a == b == [(1, "SPEEDING, 10 OVER", ""), (2, "DWI", None)]


def test_files_with_another_column_order_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CRASH_ID,CHARGE,CITATION_NBR\n1,A,B\n")
    (tmp_path / "b.csv").write_text("CRASH_ID,CITATION_NBR,CHARGE\n2,B,A\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(tmp_path)).collect()


def test_a_large_file_is_shared_among_tasks(spark, tmp_path):
    # Made-up rows; the second file has a line break inside a field.
    lines = [f'{i},"SPEEDING, {i} OVER",' for i in range(5000)]
    (tmp_path / "plain.csv").write_text("\n".join(["CRASH_ID,CHARGE,CITATION_NBR", *lines, ""]), encoding="utf-8")
    (tmp_path / "broken.csv").write_text("\n".join(["CRASH_ID,CHARGE,CITATION_NBR", *lines, '5000,"a\r""b",x', ""]), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        plain, broken = (read_csv(spark, str(tmp_path / name)) for name in ("plain.csv", "broken.csv"))
        assert plain.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, plain.collect())) == [(i, f"SPEEDING, {i} OVER", None) for i in range(5000)]
        assert sorted(map(tuple, broken.collect()))[-1] == (5000, 'a\r"b', "x") and broken.count() == 5001
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
