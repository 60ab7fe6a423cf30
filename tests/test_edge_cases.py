"""Hand-checked answers on small made-up crash tables, and invariants of the answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.plans import variants as V

UNITS_SCHEMA = ("CRASH_ID long, UNIT_NBR int, VEH_BODY_STYL_ID string, VEH_MAKE_ID string, VEH_COLOR_ID string, "
                "VEH_LIC_STATE_ID string, DEATH_CNT int, TOT_INJRY_CNT int, CONTRIB_FACTR_1_ID string, "
                "CONTRIB_FACTR_2_ID string, VEH_DMAG_SCL_1_ID string, VEH_DMAG_SCL_2_ID string, "
                "FIN_RESP_TYPE_ID string")
CAR4 = "PASSENGER CAR, 4-DOOR"
OTHER = "OTHER  (EXPLAIN IN NARRATIVE)"
# Made-up rows: duplicates, NULLs, placeholders, numeric plate codes and ties on purpose.
UNITS = [
    (1, 1, CAR4, "FORD", "RED", "TX", 1, 2, "ALCOHOL", None, "DAMAGED 5", "NA", "LIABILITY INSURANCE"),
    (1, 1, CAR4, "FORD", "RED", "TX", 1, 2, "ALCOHOL", None, "DAMAGED 5", "NA", "LIABILITY INSURANCE"),
    (1, 2, "MOTORCYCLE", "HONDA", "BLK", "TX", 1, 3, "NA", "NA", "DAMAGED 6", "NA", "LIABILITY INSURANCE"),
    (1, 3, "POLICE MOTORCYCLE", "HONDA", "BLK", "OK", 0, 5, "NA", "NA", "DAMAGED 2", "NA", "NA"),
    (1, 3, "POLICE MOTORCYCLE", "HONDA", "BLK", "OK", 0, 5, "NA", "NA", "DAMAGED 2", "NA", "NA"),
    (2, 1, CAR4, "KIA", "RED", "98", 1, 3, None, "ALCOHOL", "NO DAMAGE", "NA", "LIABILITY INSURANCE"),
    (3, 1, CAR4, "AUDI", "NA", "TX", 2, 0, "ALCOHOL", "NA", "INVALID VALUE", "DAMAGED 4", "LIABILITY INSURANCE"),
    (4, 1, "POLICE CAR", "FORD", "WHI", None, 0, 0, "NA", "NA", "NA", "DAMAGED 7 HIGHEST", "LIABILITY INSURANCE"),
    (5, 1, "UNKNOWN", "KIA", "RED", "OK", 0, 1, "ALCOHOL", "NA", "DAMAGED 5", "NA", "NA"),
    (5, 1, "UNKNOWN", "KIA", "RED", "OK", 0, 1, "ALCOHOL", "NA", "DAMAGED 6", "NA", "NA"),
    (6, 1, None, "AUDI", None, "TX", 0, 0, None, None, None, None, None),
]
PERSONS_SCHEMA = ("CRASH_ID long, UNIT_NBR int, PRSN_NBR int, PRSN_GNDR_ID string, PRSN_ETHNICITY_ID string, "
                  "DRVR_LIC_STATE_ID string, DRVR_LIC_TYPE_ID string, DRVR_ZIP string")
PERSONS = [
    (1, 1, 1, "MALE", "GROUP_A", "Texas", "DRIVER LICENSE", "75001"),
    (1, 2, 1, "MALE", "GROUP_B", "Texas", "COMMERCIAL DRIVER LIC.", "75002"),
    (1, 3, 1, "FEMALE", "UNKNOWN", "Texas", "UNLICENSED", "75002"),
    (2, 1, 1, "FEMALE", "GROUP_B", "Ohio", "DRIVER LICENSE", "07501"),
    (3, 1, 1, "MALE", "GROUP_B", "Texas", "DRIVER LICENSE", None),
    (4, 1, 1, "FEMALE", "GROUP_A", "Ohio", "DRIVER LICENSE", "75001"),
    (5, 1, 1, "FEMALE", "GROUP_A", "Texas", "DRIVER LICENSE", "75001"),
    (6, 1, 1, "NA", "NA", "NA", "NA", "NA"),
]
CHARGES_SCHEMA = "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, CHARGE string, CITATION_NBR string"
CHARGES = [
    (1, 1, 1, "SPEEDING", "C1"), (1, 1, 1, "SPEEDING", "C1"), (1, 1, 1, "UNSAFE SPEED", "C2"),
    (1, 2, 1, "SPEEDING", None), (1, 3, 1, "SPEEDING", "C3"), (2, 1, 1, "SPEEDING", "C4"),
    (3, 1, 1, "SPEEDING", "C5"), (4, 1, 1, "SPEEDING", "C6"), (5, 1, 1, "NO INSURANCE", "C7"),
]
DAMAGES = [(1, "NONE"), (1, "NONE"), (2, "NONE1"), (3, "NONE"), (5, "FENCE"), (6, None)]


@pytest.fixture(scope="module")
def t(spark):
    class Tables:
        units = spark.createDataFrame(UNITS, UNITS_SCHEMA)
        persons = spark.createDataFrame(PERSONS, PERSONS_SCHEMA)
        charges = spark.createDataFrame(CHARGES, CHARGES_SCHEMA)
        damages = spark.createDataFrame(DAMAGES, "CRASH_ID long, DAMAGED_PROPERTY string")
    return Tables


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_crashes_by_gender_counts_crashes(t):
    assert A.crashes_by_gender(t.persons, "MALE").first()["crash_count"] == 2
    assert A.crashes_by_gender(t.persons, "nobody").first()["crash_count"] == 0


def test_units_by_body_style_counts_distinct_rows(t):
    assert A.units_by_body_style(t.units, "MOTORCYCLE").first()["unit_count"] == 2


def test_units_by_body_style_pattern(t):
    """One style ends with CAR; a NULL style matches no pattern."""
    assert A.units_by_body_style(t.units, "CAR$", regex=True).first()["unit_count"] == 1
    assert A.units_by_body_style(t.units, "", regex=True).first()["unit_count"] == 8


def test_top_state_tie_goes_to_smaller_state(t):
    assert rows(A.top_state_by_gender(t.persons, "FEMALE"), "state", "crash_count") == [("Ohio", 2)]
    assert A.top_state_by_gender(t.persons, "nobody").count() == 0


def test_injury_rank_counts_duplicates_and_leaves_gaps(t):
    got = rows(A.makes_by_injury_rank(t.units, 1, 4), "make", "injury_count", "rank")
    assert got == [("AUDI", 0, 4), ("FORD", 4, 1), ("HONDA", 3, 2), ("KIA", 3, 2)]
    assert A.makes_by_injury_rank(t.units, 3, 3).count() == 0


def test_ethnicity_by_body_style_drops_placeholders(t):
    got = rows(A.ethnicity_by_body_style(t.units, t.persons, 1), "body_style", "ethnicity", "person_count")
    assert got == [("MOTORCYCLE", "GROUP_B", 1), (CAR4, "GROUP_B", 2), ("POLICE CAR", "GROUP_A", 1)]


def test_alcohol_zips_keep_leading_zero(t):
    got = rows(A.top_alcohol_zips(t.units, t.persons, 5), "zip", "crash_count", "position")
    assert got == [("07501", 1, 2), ("75001", 2, 1)]


def test_insured_no_damage_counts_text_order(t):
    assert A.insured_no_damage_crashes(t.units, t.damages).first()["crash_count"] == 2


def test_top_colours_and_offence_states(t):
    assert rows(A.top_colours(t.units, 10), "colour", "unit_count") == [("BLK", 2), ("RED", 3), ("WHI", 1)]
    got = [(r.state, r.citation_count, r.position) for r in
           A.top_offence_states(t.charges, t.units, 25).orderBy("position").collect()]
    assert got == [("TX", 3, 1), ("OK", 2, 2), (None, 1, 3)]


def test_top_speeding_makes(t):
    got = rows(A.top_speeding_makes(t.charges, t.units, t.persons, 25, 10, 5), "make", "unit_count")
    assert got == [("FORD", 1), ("HONDA", 1)]


def test_variants(t):
    assert rows(V.top_states_with_ties(t.persons, "FEMALE"), "state", "crash_count") == [("Ohio", 2), ("Texas", 2)]
    assert rows(V.makes_by_injury_ordinal(t.units, 3, 3), "make", "injury_count", "position") == [("KIA", 3, 3)]
    got = rows(V.ethnicity_by_body_style_all(t.units, t.persons), "body_style", "ethnicity", "person_count")
    assert got == [("MOTORCYCLE", "GROUP_B", 1), (CAR4, "GROUP_B", 2), ("POLICE CAR", "GROUP_A", 1),
                   ("POLICE MOTORCYCLE", "UNKNOWN", 1), ("UNKNOWN", "GROUP_A", 1)]
    assert rows(V.top_alcohol_zips_with_ties(t.units, t.persons, 1), "zip", "crash_count") == [("75001", 2)]
    assert rows(V.insured_no_damage_crash_ids(t.units, t.damages), "crash_id") == [(1,), (2,), (3,)]
    got = rows(V.top_speeding_makes_with_ties(t.units, t.charges, t.persons, 25, 10, 10), "make", "unit_count")
    assert got == [("FORD", 1), ("HONDA", 1), ("KIA", 1)]


def test_zero_and_oversized_n(t):
    assert A.top_colours(t.units, 0).count() == 0
    assert A.top_colours(t.units, 1000).count() == 3


def test_empty_tables(spark, t):
    units = t.units.limit(0)
    persons = t.persons.limit(0)
    assert A.crashes_by_gender(persons).first()["crash_count"] == 0
    assert A.top_alcohol_zips(units, persons).count() == 0
    assert A.insured_no_damage_crashes(units, t.damages).first()["crash_count"] == 0


def test_duplicated_units_change_only_injury_sums(t):
    doubled = t.units.unionByName(t.units)
    for fn in (lambda u: A.units_by_body_style(u), lambda u: A.top_colours(u),
               lambda u: A.top_alcohol_zips(u, t.persons), lambda u: A.ethnicity_by_body_style(u, t.persons),
               lambda u: A.insured_no_damage_crashes(u, t.damages),
               lambda u: A.top_speeding_makes(t.charges, u, t.persons)):
        assert sorted(fn(doubled).collect()) == sorted(fn(t.units).collect())
    once = {r.make: r.injury_count for r in A.injuries_per_make_in_fatal_units(t.units).collect()}
    twice = {r.make: r.injury_count for r in A.injuries_per_make_in_fatal_units(doubled).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}


def test_top_n_is_subset_of_ties(t):
    top = {r.zip for r in A.top_alcohol_zips(t.units, t.persons, 1).collect()}
    ties = {r.zip for r in V.top_alcohol_zips_with_ties(t.units, t.persons, 1).collect()}
    assert top <= ties


def test_pair_rows_spread_for_a_hot_crash(spark):
    # Made-up hot crash: 300 qualifying unit rows and 40 damage rows give 12,000 pairs.
    units = spark.createDataFrame(
        [(7, i, CAR4, "FORD", "RED", "TX", 0, 0, None, None, "DAMAGED 6", None, "INSURANCE") for i in range(300)],
        UNITS_SCHEMA)
    damages = spark.createDataFrame([(7, f"NONE {i}") for i in range(40)], "CRASH_ID long, DAMAGED_PROPERTY string")
    out = V.insured_no_damage_crash_ids(units, damages)
    assert out.count() == 12_000
    assert out.agg(F.countDistinct("crash_id")).first()[0] == 1


def test_row_order_and_partitioning_change_nothing(spark, sf0001):
    from crashlens.sources.tables import CrashTables
    from crashlens.plans import breakdowns as B

    plain = CrashTables.from_folder(spark, sf0001)
    shuffled = plain.map(lambda df: df.repartition(13).sortWithinPartitions(F.rand(7)))
    for fn in (lambda t: A.top_speeding_makes(t.charges, t.units, t.primary_person),
               lambda t: V.top_speeding_makes_with_ties(t.units, t.charges, t.primary_person),
               lambda t: B.latest_unit_versions(t.units),
               lambda t: A.ethnicity_by_body_style(t.units, t.primary_person)):
        assert sorted(fn(plain).collect()) == sorted(fn(shuffled).collect())
