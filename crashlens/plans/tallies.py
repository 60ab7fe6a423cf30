"""Counts behind the crash report that can be added up and kept current.

Every answer of the report comes from counts per label: crashes per licence
state, injuries per make, units per colour and so on. No count mixes rows of
different crashes, so the tallies of two sets of crashes add up, and when a
crash gets new rows only its own share changes:

    new tallies = old tallies - share of the changed crashes before + their share now

``tallies`` counts, ``tally_changes`` gives such differences for one or many
later deliveries at once, and ``report_rows`` turns tallies into the report.

The makes of speeding drivers need one thing more, since they depend on which
colours and plate states are common at the time: units are tallied per make and
per set of (colour, state) pairs that their rows name.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.codes import is_numeric_code
from crashlens.plans import analyses as A
from crashlens.session import session_settings, stored
from crashlens.sources.tables import CrashTables

TALLIED_TABLES = ("units", "primary_person", "charges", "damages")
# What most answers read of units beside their crash and number.
UNIT_FACTS = ("VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_MAKE_ID", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID",
              "FIN_RESP_TYPE_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID")
# What the counts read of each table beside the crash.
COUNTED_COLUMNS = {
    "units": ("UNIT_NBR", *UNIT_FACTS, "DEATH_CNT", "TOT_INJRY_CNT"),
    "primary_person": ("UNIT_NBR", "PRSN_NBR", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP"),
    "charges": ("UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR"),
    "damages": ("DAMAGED_PROPERTY",),
}
LOOKS = "array<struct<colour: string, state: string>>"
TALLY_KEY = ("measure", "label", "detail", "looks")
# Adaptive execution merges shuffle partitions up to this size, counted as compressed. Sorted for a join, the rows of a
# crash can take more than thirty times as much memory, so the usual 64 MB would ask for gigabytes in one task.
SMALL_PARTITIONS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}
SCALARS = ("crashes_by_gender", "units_by_body_style", "insured_no_damage_crashes")


def _tally(name: str, counted: DataFrame, by: Sequence[str], amount: str, label: str | None = None, detail: str | None = None,
           looks: str | None = None, known: str | None = None) -> DataFrame:
    def text(c: str | None, kind: str = "string") -> Column:
        return (F.col(c) if c else F.lit(None)).cast(kind)
    return counted.select(*by, F.lit(name).alias("measure"), text(label).alias("label"), text(detail).alias("detail"),
                          text(looks, LOOKS).alias("looks"), F.col(amount).cast("long").alias("amount"),
                          F.col(known or amount).cast("long").alias("known"))


def counted_columns(name: str, rows: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The rows of a table without what no count reads, for steps that move them; columns in ``also`` stay.

    Motorcycles are counted as distinct whole rows, so they keep every column;
    in other units the columns that no count reads become NULL.
    """
    kept = {"CRASH_ID", *COUNTED_COLUMNS[name], *also}
    if name != "units":
        return rows.select([c for c in rows.columns if c in kept])
    whole = F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE")
    return rows.select([F.col(c) if c in kept else F.when(whole, F.col(c)).alias(c) for c in rows.columns])


def tallies(tables: CrashTables, by: Sequence[str] = ()) -> DataFrame:
    """``measure``, ``label``, ``detail``, ``looks``, ``amount`` and ``known`` (0 for a sum of NULLs only), for each value of ``by``.

    ``units`` is read three times: for its fatal units, its motorcycles (both
    count repeated or whole rows) and once for a narrow copy, which serves all
    other counts.
    """
    units, persons, charges, damages = (tables.table(name) for name in TALLIED_TABLES)
    facts = stored(units.select(*by, "CRASH_ID", "UNIT_NBR", *UNIT_FACTS), "unit_facts")
    men = persons.where("PRSN_GNDR_ID = 'MALE'").groupBy(*by).agg(F.count_distinct("CRASH_ID").alias("n"))
    motorcycles = units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE")).distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    injuries = (units.where("DEATH_CNT > 0").groupBy(*by, "VEH_MAKE_ID")
                .agg(F.coalesce(F.sum("TOT_INJRY_CNT"), F.lit(0)).alias("n"), F.count("TOT_INJRY_CNT").alias("known")))
    look = F.when((F.col("VEH_COLOR_ID") != "NA") & F.col("VEH_LIC_STATE_ID").isNotNull() & ~is_numeric_code(F.col("VEH_LIC_STATE_ID")),
                  F.struct(F.col("VEH_COLOR_ID").alias("colour"), F.col("VEH_LIC_STATE_ID").alias("state")))
    speeding = (A.licensed_speeding_units(charges, facts, persons, by).groupBy(*by, "CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID")
                .agg(F.sort_array(F.collect_set(look)).alias("looks")).where(F.size("looks") > 0)
                .groupBy(*by, "VEH_MAKE_ID", "looks").agg(F.count(F.lit(1)).alias("n")))
    return reduce(DataFrame.unionAll, [
        _tally("crashes_by_gender", men, by, "n"),
        _tally("units_by_body_style", motorcycles, by, "n"),
        _tally("top_state_by_gender", A.crashes_per_state_for_gender(persons, "FEMALE", by), by, "crash_count", "state"),
        _tally("makes_by_injury_rank", injuries, by, "n", "VEH_MAKE_ID", known="known"),
        _tally("ethnicity_by_body_style", A.ethnicity_counts_by_body_style(facts, persons, by), by, "person_count", "body_style", "ethnicity"),
        _tally("top_alcohol_zips", A.alcohol_crash_zips(facts, persons, by), by, "crash_count", "zip"),
        _tally("insured_no_damage_crashes", A.insured_no_damage_crashes(facts, damages, by), by, "crash_count"),
        _tally("top_speeding_makes", speeding, by, "n", "VEH_MAKE_ID", looks="looks"),
        _tally("colours", A.units_per_colour(facts, by), by, "unit_count", "colour"),
        _tally("states", A.citations_per_state(charges, facts, by), by, "citation_count", "state"),
    ])


def stored_tallies(tables: CrashTables, by: Sequence[str] = ()) -> DataFrame:
    """:func:`tallies`, counted once and stored.

    With shuffle partitions enough for the tables, no task needs more memory on larger ones.
    """
    with session_settings(tables.table("units").sparkSession, SMALL_PARTITIONS):
        return stored(tallies(tables, by), "tallies")


def tally_changes(tables: CrashTables, edition: str, after=None) -> tuple[DataFrame, list]:
    """How each edition later than ``after`` changes the tallies, and the new editions in order.

    Every table has the column ``edition`` (never NULL): a row belongs to that
    edition and all later ones. Only crashes with rows in new editions are
    counted: as they were before, and anew for each edition that brought rows of
    them. These rows are stored once for all counts. Only the list of editions
    reaches the driver.
    """
    def newer(e: Column) -> Column:
        return F.lit(True) if after is None else e > F.lit(after)

    named = [tables.table(name).select("CRASH_ID", F.col(edition).alias("_edition")) for name in TALLIED_TABLES]
    crashes = reduce(DataFrame.unionAll, named).groupBy("CRASH_ID").agg(F.sort_array(F.collect_set("_edition")).alias("_all"))
    last_known = F.slice(F.filter("_all", lambda e: ~newer(e)), -1, 1)
    changed = stored(crashes.where(F.exists("_all", newer)).select("CRASH_ID", F.concat(last_known, F.filter("_all", newer)).alias("_states")),
                     "changed_crashes")
    editions = sorted(r[0] for r in changed.select(F.explode("_states").alias("e")).where(newer(F.col("e"))).distinct().collect())

    def in_each_state(rows: DataFrame) -> DataFrame:
        """The rows of a crash once for each of its states that holds them; ``_until`` is the edition of the next state."""
        spread = rows.join(changed, "CRASH_ID").select(*rows.columns, "_states", F.posexplode("_states").alias("_at", "_state"))
        until = F.get("_states", F.col("_at") + 1)
        return (spread.where(F.col(edition) <= F.col("_state"))
                .withColumn("_until", F.struct(until.alias("edition")))  # structs are equal also where they hold NULL
                .drop("_states", "_at", edition))

    states = CrashTables(None, None, **{
        name: stored(in_each_state(counted_columns(name, tables.table(name), [edition])), f"changed_{name}") for name in TALLIED_TABLES})
    shares = stored_tallies(states, ["_state", "_until"])
    now = shares.where(newer(F.col("_state"))).select(F.col("_state").alias(edition), *TALLY_KEY, "amount", "known")
    before = shares.where("_until.edition IS NOT NULL").select(
        F.col("_until.edition").alias(edition), *TALLY_KEY, -F.col("amount"), -F.col("known"))
    return now.unionAll(before), editions


def totals(changes: DataFrame, edition: str, editions: list, earlier: DataFrame | None = None) -> DataFrame:
    """The tallies as of each of ``editions``: all changes up to it, on top of the ``earlier`` tallies.

    A set of looks that no unit has any more is dropped.
    """
    every = F.array(*map(F.lit, editions))
    parts = changes.withColumn(edition, F.explode(F.filter(every, lambda e: e >= F.col(edition))))
    if earlier is not None:
        parts = parts.unionByName(earlier.withColumn(edition, F.explode(every)))
    scalars = (parts.sparkSession.range(1).select(F.explode(every).alias(edition), F.explode(F.array(*map(F.lit, SCALARS))).alias("measure"))
               .withColumns({c: F.lit(None).cast("string") for c in ("label", "detail")} | {"looks": F.lit(None).cast(LOOKS)})
               .withColumns({c: F.lit(0).cast("long") for c in ("amount", "known")}))  # these have a row even if nothing was ever counted
    total = parts.unionByName(scalars).groupBy(edition, *TALLY_KEY).agg(F.sum("amount").alias("amount"), F.sum("known").alias("known"))
    return total.where("looks IS NULL OR amount > 0")
