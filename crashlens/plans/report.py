"""The crash report jobs: eight answers as one table.

``crash_report`` is the batch job. It locates the six crash tables through a
manifest, loads all of them (the licence endorsement and restriction tables
feed no answer but must be readable), computes the eight answers as one plan
and writes them as one table with the columns

    analysis, position, label, detail, value

A scalar answer is one row with position 1 and no label. Other answers give
one row per result row: label is the state, make, body style or zip, detail
the ethnicity where there is one. Within an analysis, position numbers rows
by value descending (NULL last), then label, then detail, ascending, NULL
last.

``crash_report_with_ties`` is the exploratory version: missing-value tokens
become NULL first and every cut-off keeps ties.

Run as a job (ship the package with ``--py-files``)::

    spark-submit --py-files crashlens.zip crashlens/plans/report.py \
        --manifest tables.yaml --out /shared/report
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.text import normalize_missing
from crashlens.operators.ranges import ranked
from crashlens.operators.ranking import asc, desc
from crashlens.plans import analyses as A
from crashlens.plans import variants as V
from crashlens.plans.results import print_table
from crashlens.plans.tallies import stored_tallies
from crashlens.schema import MANIFEST_NAMES, TABLES
from crashlens.session import work_path
from crashlens.sources.manifest import load_manifest_tables, read_manifest
from crashlens.sources.tables import CrashTables

PRINTED_ROWS = 200
UNUSED_NAMES = ("Endorse", "Restrict")
REPORT_COLUMNS = ("analysis", "position", "label", "detail", "value")


def answer(name: str, df: DataFrame, value: str, label: str | None = None,
           detail: str | None = None) -> DataFrame:
    """One analysis result in report layout, without positions."""
    def text(c):
        return F.col(c).cast("string") if c else F.lit(None).cast("string")
    return df.select(F.lit(name).alias("analysis"), text(label).alias("label"),
                     text(detail).alias("detail"), F.col(value).cast("long").alias("value"))


def row_order() -> list[Column]:
    return [F.desc_nulls_last("value"), F.asc_nulls_last("label"), F.asc_nulls_last("detail")]


def assemble(answers: list[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Union the answers and number rows within each analysis, for each value of ``by``.

    For answers of a handful of rows each; see :func:`assemble_large`.
    """
    rows = reduce(DataFrame.unionByName, answers)
    w = Window.partitionBy(*by, "analysis").orderBy(*row_order())
    return rows.withColumn("position", F.row_number().over(w)).select(*by, *REPORT_COLUMNS)


def assemble_large(answers: list[DataFrame]) -> DataFrame:
    """The same for answers that grow with the data: no task sees all rows of an answer."""
    rows = ranked(reduce(DataFrame.unionByName, answers), row_order(), ["analysis"])
    return rows.withColumn("position", F.col("position").cast("int")).select(*REPORT_COLUMNS)


def answers_from_tallies(tallied: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The eight answers with their default arguments, for each value of ``by``.

    Works on one row for each label, so the cut-offs are cheap however many crashes were counted.
    """
    measure, value = F.col("measure"), F.when((F.col("measure") != "makes_by_injury_rank") | (F.col("known") > 0), F.col("amount"))
    group = Window.partitionBy(*by, "measure", F.when(measure == "ethnicity_by_body_style", F.col("label")))
    ranked_rows = (tallied.where("looks IS NULL AND measure <> 'top_speeding_makes'").withColumn("value", value)
                   .withColumn("place", F.row_number().over(group.orderBy(*row_order())))
                   .withColumn("rank", F.rank().over(group.orderBy(F.desc_nulls_last("value")))))
    places = {"top_state_by_gender": 1, "ethnicity_by_body_style": 1, "top_alcohol_zips": 5, "colours": 10, "states": 25}
    kept = F.when(measure == "makes_by_injury_rank", F.col("rank").between(5, 15))
    for name, most in places.items():
        kept = kept.when(measure == name, F.col("place") <= most)
    best = ranked_rows.where(kept.otherwise(True))

    units = tallied.where("measure = 'top_speeding_makes'")
    looks = units.select(*by, "label", "looks", "amount", F.explode("looks").alias("look")).select("*", "look.*")
    for column, name in (("colour", "colours"), ("state", "states")):
        looks = looks.join(best.where(measure == name).select(*by, F.col("label").alias(column)), [*by, column], "left_semi")
    makes = looks.select(*by, "label", "looks", "amount").distinct().groupBy(*by, "label").agg(F.sum("amount").alias("value"))
    first = Window.partitionBy(*by).orderBy(desc("value"), asc("label"))
    makes = makes.withColumn("place", F.row_number().over(first)).where("place <= 5")
    return (best.where(~measure.isin("colours", "states")).select(*by, measure.alias("analysis"), "label", "detail", "value")
            .unionAll(makes.select(*by, F.lit("top_speeding_makes"), "label", F.lit(None).cast("string"), "value")))


def crash_report(tables: CrashTables) -> DataFrame:
    """The eight answers of the batch job with their default arguments."""
    return assemble([answers_from_tallies(stored_tallies(tables))])


def answers_with_ties(tables: CrashTables) -> list[DataFrame]:
    """The eight exploratory answers, on token-normalised tables, in the order of the questions."""
    t = tables.map(normalize_missing)
    u, p, c, d = t.units, t.primary_person, t.charges, t.damages
    pairs = V.insured_no_damage_pair_counts(u, d)
    return [
        answer("crashes_by_gender", A.crashes_by_gender(p, "MALE"), "crash_count"),
        answer("units_by_body_style", A.units_by_body_style(u, "MOTORCYCLE"), "unit_count"),
        answer("top_states_with_ties", V.top_states_with_ties(p, "FEMALE"), "crash_count", "state"),
        answer("makes_by_injury_ordinal", V.makes_by_injury_ordinal(u, 5, 15), "injury_count", "make"),
        answer("ethnicity_by_body_style_all", V.ethnicity_by_body_style_all(u, p), "person_count",
               "body_style", "ethnicity"),
        answer("top_alcohol_zips_with_ties", V.top_alcohol_zips_with_ties(u, p, 5), "crash_count", "zip"),
        answer("insured_no_damage_crash_ids", pairs, "pair_count", "crash_id"),
        answer("top_speeding_makes_with_ties", V.top_speeding_makes_with_ties(u, c, p, 25, 10, 10),
               "unit_count", "make"),
    ]


def crash_report_with_ties(tables: CrashTables) -> DataFrame:
    """The exploratory answers as one table."""
    return assemble_large(answers_with_ties(tables))


def tables_from_manifest(spark: SparkSession, manifest: str | Mapping[str, str]) -> CrashTables:
    """Load every table a manifest lists and bundle the six crash tables.

    Every row is loaded: a CSV file is parsed once, into a typed parquet table
    in the shared work folder that all answers then read. Parquet tables stay
    where they are, and those that no answer reads are read through once. A
    file that is missing or cannot be read fails here with the table's name and
    location.
    """
    entries = read_manifest(manifest) if isinstance(manifest, str) else dict(manifest)
    loaded = load_manifest_tables(spark, entries)
    for name, df in loaded.items():
        is_parquet, path = entries[name].rstrip("/").endswith(".parquet"), work_path(spark, f"loaded_{name}")
        try:
            if not is_parquet:
                df.write.parquet(path)
                loaded[name] = spark.read.parquet(path)
            elif name in UNUSED_NAMES:
                df.write.format("noop").mode("overwrite").save()
        except Exception as exc:
            raise ValueError(f"cannot load table {name!r} from {entries[name]}: {exc}") from exc
    missing = [name for name in MANIFEST_NAMES if name not in loaded]
    if missing:
        raise ValueError(f"manifest lists no location for tables {missing}")
    return CrashTables(spark, None, **{MANIFEST_NAMES[n]: df for n, df in loaded.items() if n in MANIFEST_NAMES})


def parquet_manifest(folder: str) -> dict[str, str]:
    """A manifest for a folder holding ``<table>.parquet`` files."""
    by_table = {t: n for n, t in MANIFEST_NAMES.items()}
    return {by_table[t]: f"{folder.rstrip('/')}/{t}.parquet" for t in TABLES}


def write_report(report: DataFrame, out_path: str) -> DataFrame:
    """Write a report as a new parquet table and return the table as written.

    The location must not exist yet: an earlier report is never replaced.
    """
    report.write.mode("errorifexists").parquet(out_path)
    return report.sparkSession.read.parquet(out_path)


def run_crash_report_job(spark: SparkSession, manifest: str | Mapping[str, str], out_path: str) -> DataFrame:
    return write_report(crash_report(tables_from_manifest(spark, manifest)), out_path)


def run_crash_report(spark: SparkSession, folder: str) -> DataFrame:
    """The batch report over a folder of parquet tables, written to the shared work folder."""
    return run_crash_report_job(spark, parquet_manifest(folder), work_path(spark, "crash_report"))


def run_crash_report_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """The exploratory report over a folder of parquet tables, written to the shared work folder."""
    return write_report(crash_report_with_ties(CrashTables.from_folder(spark, folder)),
                        work_path(spark, "crash_report_with_ties"))


def _report_sql(parts: list[tuple[str, str, str | None, str | None, str]]) -> str:
    selects = []
    for name, sql, label, detail, value in parts:
        lab = f"CAST({label} AS VARCHAR)" if label else "CAST(NULL AS VARCHAR)"
        det = f"CAST({detail} AS VARCHAR)" if detail else "CAST(NULL AS VARCHAR)"
        selects.append(f"SELECT '{name}' AS analysis, {lab} AS label, {det} AS detail, "
                       f"CAST({value} AS BIGINT) AS value FROM ({sql})")
    union = " UNION ALL ".join(selects)
    return ("SELECT analysis, CAST(row_number() OVER (PARTITION BY analysis ORDER BY value DESC NULLS LAST, "
            "label ASC NULLS LAST, detail ASC NULLS LAST) AS INTEGER) AS position, label, detail, value "
            f"FROM ({union})")


CRASH_REPORT_SQL = _report_sql([
    ("crashes_by_gender", A.CRASHES_BY_GENDER_SQL, None, None, "crash_count"),
    ("units_by_body_style", A.UNITS_BY_BODY_STYLE_SQL, None, None, "unit_count"),
    ("top_state_by_gender", A.TOP_STATE_BY_GENDER_SQL, "state", None, "crash_count"),
    ("makes_by_injury_rank", A.MAKES_BY_INJURY_RANK_SQL, "make", None, "injury_count"),
    ("ethnicity_by_body_style", A.ETHNICITY_BY_BODY_STYLE_SQL, "body_style", "ethnicity", "person_count"),
    ("top_alcohol_zips", A.TOP_ALCOHOL_ZIPS_SQL, "zip", None, "crash_count"),
    ("insured_no_damage_crashes", A.INSURED_NO_DAMAGE_CRASHES_SQL, None, None, "crash_count"),
    ("top_speeding_makes", A.TOP_SPEEDING_MAKES_SQL, "make", None, "unit_count"),
])

CRASH_REPORT_WITH_TIES_SQL = _report_sql([
    ("crashes_by_gender", A.CRASHES_BY_GENDER_SQL, None, None, "crash_count"),
    ("units_by_body_style",
     f"SELECT count(*) AS unit_count FROM (SELECT DISTINCT * FROM {V.normalized_sql('units')} x "
     "WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE'))", None, None, "unit_count"),
    ("top_states_with_ties", V.TOP_STATES_WITH_TIES_SQL, "state", None, "crash_count"),
    ("makes_by_injury_ordinal", V.MAKES_BY_INJURY_ORDINAL_SQL, "make", None, "injury_count"),
    ("ethnicity_by_body_style_all", V.ETHNICITY_BY_BODY_STYLE_ALL_SQL, "body_style", "ethnicity", "person_count"),
    ("top_alcohol_zips_with_ties", V.TOP_ALCOHOL_ZIPS_WITH_TIES_SQL, "zip", None, "crash_count"),
    ("insured_no_damage_crash_ids",
     f"SELECT crash_id, count(*) AS n FROM ({V.INSURED_NO_DAMAGE_CRASH_IDS_SQL}) GROUP BY crash_id",
     "crash_id", None, "n"),
    ("top_speeding_makes_with_ties", V.TOP_SPEEDING_MAKES_WITH_TIES_SQL, "make", None, "unit_count"),
])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Answer the crash questions as one report table.")
    parser.add_argument("--manifest", required=True, help="YAML manifest naming the six table files")
    parser.add_argument("--out", required=True, help="new location for the report table (parquet)")
    parser.add_argument("--with-ties", action="store_true",
                        help="the exploratory answers: missing tokens as NULL, ties kept")
    args = parser.parse_args(argv)
    from crashlens.session import build_session

    spark = build_session("crash-report")
    tables = tables_from_manifest(spark, read_manifest(args.manifest))
    if args.with_ties:  # these answers scan the tables many times
        tables.persist(("units", "primary_person", "charges"))
    report = crash_report_with_ties(tables) if args.with_ties else crash_report(tables)
    written = write_report(report, args.out).orderBy("analysis", "position")
    tables.unpersist()
    print_table(written, PRINTED_ROWS)
    if written.count() > PRINTED_ROWS:
        print(f"These are the first {PRINTED_ROWS} rows; all are in {args.out}")


if __name__ == "__main__":
    main()
