"""Generated crash tables: the analyses agree with their DuckDB statements on every example.

Hypothesis builds small tables from narrow value pools, so ties, NULLs,
placeholders, numeric plate codes, repeated rows and dangling references
turn up in most examples. The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.plans import analyses as A
from crashlens.plans import breakdowns as B
from crashlens.plans import variants as V
from crashlens.schema import DECLARED_TYPES, TABLE_COLUMNS
from tests.oracle import assert_same

POOLS = {
    "CRASH_ID": st.integers(1, 4),
    "UNIT_NBR": st.integers(1, 3),
    "PRSN_NBR": st.integers(1, 2),
    "VEH_COLOR_ID": st.sampled_from(["RED", "BLK", "NA", None, "wht", "99"]),
    "VEH_LIC_STATE_ID": st.sampled_from(["TX", "OK", "98", "98.0", " 5", "NA", None, "tx"]),
    "VEH_MAKE_ID": st.sampled_from(["FORD", "KIA", "NA", None, "HONDA"]),
    "VEH_BODY_STYL_ID": st.sampled_from(["PASSENGER CAR, 4-DOOR", "MOTORCYCLE", "POLICE CAR", "NA",
                                         "UNKNOWN", None]),
    "CONTRIB_FACTR_1_ID": st.sampled_from(["UNDER INFLUENCE - ALCOHOL", "NA", None, "SPEEDING"]),
    "CONTRIB_FACTR_2_ID": st.sampled_from(["HAD BEEN DRINKING", "ALCOHOL", "NA", None]),
    "VEH_DMAG_SCL_1_ID": st.sampled_from(["DAMAGED 5", "DAMAGED 4", "NO DAMAGE", "INVALID VALUE", "NA", None]),
    "VEH_DMAG_SCL_2_ID": st.sampled_from(["DAMAGED 7 HIGHEST", "DAMAGED 2", "NA", None]),
    "FIN_RESP_TYPE_ID": st.sampled_from(["LIABILITY INSURANCE", "SURETY BOND", "NA", None]),
    "DEATH_CNT": st.sampled_from([0, 1, 2, None]),
    "TOT_INJRY_CNT": st.sampled_from([0, 1, 3, None]),
    "PRSN_GNDR_ID": st.sampled_from(["MALE", "FEMALE", "NA", None, "male"]),
    "PRSN_ETHNICITY_ID": st.sampled_from(["GROUP_A", "GROUP_B", "UNKNOWN", "NA", None]),
    "DRVR_LIC_STATE_ID": st.sampled_from(["Texas", "Ohio", "NA", None, "Texas "]),
    "DRVR_LIC_TYPE_ID": st.sampled_from(["DRIVER LICENSE", "COMMERCIAL DRIVER LIC.", "UNLICENSED", "NA"]),
    "DRVR_ZIP": st.sampled_from(["75001", "07501", "NA", None, "75001-0001"]),
    "CHARGE": st.sampled_from(["SPEEDING", "UNSAFE SPEED", "DWI", None]),
    "CITATION_NBR": st.sampled_from(["C1", "C2", "C3", None]),
    "DAMAGED_PROPERTY": st.sampled_from(["NONE", "NONE1", "none", "FENCE", "", None]),
}
ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "date": pa.date32(),
               "timestamp": pa.timestamp("us", tz="UTC")}
FIXED = {"CRASH_DATE": dt.date(2024, 1, 1), "LOAD_TS": dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)}


def table_rows(name: str, size: int):
    fields = {c: POOLS.get(c, st.just(FIXED.get(c))) for c in TABLE_COLUMNS[name]}
    return st.lists(st.fixed_dictionaries(fields), min_size=0, max_size=size)


def write_table(folder: str, name: str, rows: list[dict]) -> None:
    schema = pa.schema([(c, ARROW_TYPES.get(DECLARED_TYPES[c].simpleString(), pa.string())
                         if c in DECLARED_TYPES else pa.string()) for c in TABLE_COLUMNS[name]])
    columns = {c: [r[c] for r in rows] for c in TABLE_COLUMNS[name]}
    pq.write_table(pa.table(columns, schema=schema), os.path.join(folder, f"{name}.parquet"))


CASES = [
    (A.run_top_offence_states, A.TOP_OFFENCE_STATES_SQL),
    (A.run_top_speeding_makes, A.TOP_SPEEDING_MAKES_SQL),
    (A.run_makes_by_injury_rank, A.MAKES_BY_INJURY_RANK_SQL),
    (A.run_top_alcohol_zips, A.TOP_ALCOHOL_ZIPS_SQL),
    (A.run_insured_no_damage_crashes, A.INSURED_NO_DAMAGE_CRASHES_SQL),
    (A.run_ethnicity_by_body_style, A.ETHNICITY_BY_BODY_STYLE_SQL),
    (V.run_top_speeding_makes_with_ties, V.TOP_SPEEDING_MAKES_WITH_TIES_SQL),
    (V.run_insured_no_damage_crash_ids, V.INSURED_NO_DAMAGE_CRASH_IDS_SQL),
    (V.run_makes_by_injury_ordinal, V.MAKES_BY_INJURY_ORDINAL_SQL),
    (B.run_latest_unit_versions, B.LATEST_UNIT_VERSIONS_SQL),
    (B.run_state_ranking_by_gender, B.STATE_RANKING_BY_GENDER_SQL),
]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                 HealthCheck.too_slow])
@given(units=table_rows("units", 14), persons=table_rows("primary_person", 10),
       charges=table_rows("charges", 10), damages=table_rows("damages", 6))
def test_generated_tables_match_sql(spark, units, persons, charges, damages):
    folder = tempfile.mkdtemp(prefix="crashlens-generated-")
    for name, rows in (("units", units), ("primary_person", persons), ("charges", charges),
                       ("damages", damages), ("endorsements", []), ("restrictions", [])):
        write_table(folder, name, rows)
    for run, sql in CASES:
        assert_same(run(spark, folder), folder, sql)
