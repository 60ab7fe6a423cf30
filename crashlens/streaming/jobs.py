"""Structured Streaming versions of the crash answers.

Every job reads one or more feeds of crash rows (streaming DataFrames whose
rows arrive in LOAD_TS order), keeps its progress in a checkpoint folder and
writes its answer to a table under ``out_root``:

* Row outputs (deduplicated units, late rows) use the parquet file sink,
  which commits each micro-batch exactly once.
* Aggregated answers run Spark's stateful operators (de-duplication, then a
  grouped count) in complete mode; each micro-batch hands the small
  aggregated table to ``foreachBatch``, which writes it as a new version of
  the answer table (``crashlens.streaming.sinks``: write-once folders, the
  newest version is the answer). A replayed micro-batch writes the same
  rows again as another attempt of the same version.
* The current-version table writes each micro-batch's winners per key as a
  small change set and folds them into periodic snapshots; readers fold the
  newest snapshot with the changes since.

Exact distinct counts need state for every distinct (group, crash) pair;
on a cluster that state belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which spills to local
disk and snapshots to the checkpoint folder.

``start_*`` functions start queries and return them; pass
``trigger={"availableNow": True}`` to process what has arrived and stop.
``read_*`` functions read the answer tables.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crashlens.functions.codes import is_numeric_code
from crashlens.functions.text import contains_any
from crashlens.functions.time import MICROS_PER_DAY, day_start_micros
from crashlens.operators.ranking import asc, desc, top_n
from crashlens.operators.versions import latest_versions
from crashlens.plans.report import answers_from_tallies, assemble
from crashlens.plans.tallies import tally_changes, totals
from crashlens.schema import UNIT_KEY
from crashlens.streaming import sinks
from crashlens.sources.tables import CrashTables

LATE_AFTER_DAYS = 31


def _start(df: DataFrame, checkpoint: str, mode: str, trigger: dict | None,
           batch: Callable[[DataFrame, int], None] | None = None, path: str | None = None,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    if batch is not None:
        return writer.foreachBatch(batch).start()
    return writer.format("parquet").start(path)


def _new_version(root: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch: int) -> None:
        sinks.write_attempt(batch, root, epoch, one_file=True)
    return write


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# ---------------------------------------------------------------- de-duplication

def start_dedup_units(units: DataFrame, out_root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct whole unit row to ``<out_root>/units`` once.

    A new row is kept and a copy dropped however late either arrives, so the
    state holds every distinct row seen; on a cluster it belongs in the
    RocksDB state store.
    """
    return _start(units.dropDuplicates(), f"{out_root}/_checkpoint", "append", trigger, path=f"{out_root}/units")


def read_dedup_units(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/units")


# ---------------------------------------------------------------- current versions

def start_latest_units(units: DataFrame, out_root: str, trigger: dict | None = None,
                       compact_every: int = 20) -> StreamingQuery:
    """Keep the current version of every unit, keyed by crash and unit.

    The rule (greatest LOAD_TS, then the smallest row) picks a maximum, so it
    can be applied in any grouping: each micro-batch writes only its own
    winners per key to ``<out_root>/changes`` (no state store, work bounded
    by the micro-batch), and every ``compact_every`` micro-batches the newest
    snapshot and the changes since are folded into a new snapshot under
    ``<out_root>/snapshots``. Readers (:func:`read_latest_units`) fold the
    newest snapshot with the changes after it. Both folders are write-once;
    a replayed micro-batch writes another attempt that readers ignore.
    """
    changes = f"{out_root}/changes"

    def apply(batch: DataFrame, epoch: int) -> None:
        sinks.write_attempt(latest_versions(batch, UNIT_KEY, "LOAD_TS"), changes, epoch)
        if compact_every and (epoch + 1) % compact_every == 0:
            compact_latest_units(batch.sparkSession, out_root)

    return _start(units, f"{out_root}/_checkpoint", "append", trigger, batch=apply)


def _latest_with_upto(spark: SparkSession, out_root: str) -> tuple[DataFrame, int]:
    newest = sinks.newest_batch(spark, f"{out_root}/changes")
    if newest is None:
        raise ValueError(f"no finished batch under {out_root}/changes")
    snapshot = sinks.newest_batch(spark, f"{out_root}/snapshots")
    rows = sinks.read_committed(spark, f"{out_root}/changes", after=-1 if snapshot is None else snapshot[0])
    if snapshot is not None:
        folded = spark.read.parquet(snapshot[1])
        rows = folded if rows is None else folded.unionByName(rows)
    return latest_versions(rows, UNIT_KEY, "LOAD_TS"), newest[0]


def compact_latest_units(spark: SparkSession, out_root: str) -> None:
    """Fold the newest snapshot and the changes since into a new snapshot."""
    current, upto = _latest_with_upto(spark, out_root)
    sinks.write_attempt(current, f"{out_root}/snapshots", upto)


def read_latest_units(spark: SparkSession, out_root: str) -> DataFrame:
    """The current version of every unit seen so far."""
    return _latest_with_upto(spark, out_root)[0]


# ---------------------------------------------------------------- grouped answers

def start_top_colours(units: DataFrame, out_root: str, n: int = 10,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the top ``n`` colours by distinct units in ``<out_root>/top_colours``."""
    pairs = (units.where(F.col("VEH_COLOR_ID") != "NA")
             .select(F.col("VEH_COLOR_ID").alias("colour"), "CRASH_ID", "UNIT_NBR")
             .where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())
             .dropDuplicates())
    counts = pairs.groupBy("colour").agg(F.count(F.lit(1)).alias("unit_count"))
    path = f"{out_root}/top_colours"

    def write(batch: DataFrame, epoch: int) -> None:
        sinks.write_attempt(top_n(batch, [desc("unit_count"), asc("colour")], n), path, epoch, one_file=True)

    return _start(counts, f"{out_root}/_checkpoint", "complete", trigger, batch=write)


def read_top_colours(spark: SparkSession, out_root: str) -> DataFrame:
    return sinks.read_newest(spark, f"{out_root}/top_colours").select("colour", "unit_count", "position")


def start_alcohol_zips(units: DataFrame, persons: DataFrame, out_root: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Distinct alcohol-related crashes per driver zip as unit rows arrive.

    Each micro-batch of alcohol-related units meets the complete person
    table (a stream-static join); (zip, crash) pairs are de-duplicated in
    state, so a crash counts once however many of its rows arrive.
    """
    alcohol = (units.where(contains_any("ALCOHOL", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"))
               .select("CRASH_ID", "UNIT_NBR"))
    people = persons.where(F.col("DRVR_ZIP").isNotNull()).select("CRASH_ID", "UNIT_NBR", "DRVR_ZIP").distinct()
    pairs = (alcohol.join(people, ["CRASH_ID", "UNIT_NBR"])
             .select(F.col("DRVR_ZIP").alias("zip"), "CRASH_ID").dropDuplicates())
    counts = pairs.groupBy("zip").agg(F.count(F.lit(1)).alias("crash_count"))
    return _start(counts, f"{out_root}/_checkpoint", "complete", trigger,
                  batch=_new_version(f"{out_root}/alcohol_zips"))


def read_alcohol_zips(spark: SparkSession, out_root: str) -> DataFrame:
    return sinks.read_newest(spark, f"{out_root}/alcohol_zips").select("zip", "crash_count")


def start_offence_states(charges: DataFrame, units: DataFrame, out_root: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Distinct citations per non-numeric plate state as charge rows arrive.

    Charges meet the distinct (crash, unit, plate state) tuples of the
    complete units table, so repeated unit rows never multiply a charge;
    (state, crash, unit, citation) tuples are de-duplicated in state and counted when none is NULL, so a
    state whose citations are all NULL keeps a count of 0.
    """
    states = (units.select("CRASH_ID", "UNIT_NBR", "VEH_LIC_STATE_ID")
              .where(~is_numeric_code(F.col("VEH_LIC_STATE_ID"))).distinct())
    joined = (charges.select("CRASH_ID", "UNIT_NBR", "CITATION_NBR")
              .join(states, ["CRASH_ID", "UNIT_NBR"])
              .select(F.col("VEH_LIC_STATE_ID").alias("state"), "CRASH_ID", "UNIT_NBR", "CITATION_NBR")
              .dropDuplicates())
    complete = F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull() & F.col("CITATION_NBR").isNotNull()
    counts = joined.groupBy("state").agg(F.count(F.when(complete, 1)).alias("citation_count"))
    return _start(counts, f"{out_root}/_checkpoint", "complete", trigger,
                  batch=_new_version(f"{out_root}/offence_states"))


def read_offence_states(spark: SparkSession, out_root: str) -> DataFrame:
    return sinks.read_newest(spark, f"{out_root}/offence_states").select("state", "citation_count")


def start_crashes_by_gender(persons: DataFrame, out_root: str, trigger: dict | None = None) -> StreamingQuery:
    """Distinct crashes per gender value as person rows arrive."""
    pairs = persons.select(F.col("PRSN_GNDR_ID").alias("gender"), "CRASH_ID").dropDuplicates()
    counts = pairs.groupBy("gender").agg(F.count("CRASH_ID").alias("crash_count"))
    return _start(counts, f"{out_root}/_checkpoint", "complete", trigger,
                  batch=_new_version(f"{out_root}/crashes_by_gender"))


def read_crashes_by_gender(spark: SparkSession, out_root: str) -> DataFrame:
    return sinks.read_newest(spark, f"{out_root}/crashes_by_gender").select("gender", "crash_count")


# ---------------------------------------------------------------- daily counts with late rows

def on_time(units: DataFrame):
    """True when LOAD_TS is before 00:00 UTC of CRASH_DATE plus 31 days; NULLs are late."""
    deadline = day_start_micros(F.col("CRASH_DATE")) + F.lit(LATE_AFTER_DAYS * MICROS_PER_DAY)
    return F.coalesce(F.unix_micros(F.col("LOAD_TS")) < deadline, F.lit(False))


def start_daily_crash_counts(units: DataFrame, out_root: str,
                             trigger: dict | None = None) -> list[StreamingQuery]:
    """Daily crash and unit counts over on-time rows; late rows recorded apart.

    Two queries on the feed: late rows go unchanged to ``<out_root>/late_units``
    (file sink), and one aggregation counts, per crash date, on-time rows,
    distinct on-time crashes (a de-duplicated branch) and late rows, written
    to ``<out_root>/daily_counts``.
    """
    flagged = units.withColumn("_on_time", on_time(units))
    late = flagged.where(~F.col("_on_time")).drop("_on_time")
    late_q = _start(late, f"{out_root}/_checkpoint_late", "append", trigger, path=f"{out_root}/late_units")
    rows = flagged.select("CRASH_DATE", F.col("_on_time").cast("int").alias("_row"),
                          (~F.col("_on_time")).cast("int").alias("_late"),
                          F.lit(None).cast("long").alias("_crash"))
    crashes = (flagged.where(F.col("_on_time")).select("CRASH_DATE", "CRASH_ID").dropDuplicates()
               .select("CRASH_DATE", F.lit(0).alias("_row"), F.lit(0).alias("_late"),
                       F.col("CRASH_ID").alias("_crash")))
    counts = (rows.unionByName(crashes).groupBy(F.col("CRASH_DATE").alias("crash_date"))
              .agg(F.count("_crash").alias("crash_count"),
                   F.sum("_row").cast("long").alias("unit_rows"),
                   F.sum("_late").cast("long").alias("late_rows")))
    count_q = _start(counts, f"{out_root}/_checkpoint_counts", "complete", trigger,
                     batch=_new_version(f"{out_root}/daily_counts"))
    return [late_q, count_q]


def read_daily_crash_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return sinks.read_newest(spark, f"{out_root}/daily_counts").select("crash_date", "crash_count", "unit_rows",
                                                                 "late_rows")


def read_late_units(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/late_units")


# ---------------------------------------------------------------- the report

_REPORT_LOCK = threading.Lock()
REFRESH_ATTEMPTS = 5
CRASH_BUCKETS = 16  # of the landed tables; a busy feed with millions of crashes wants some hundreds
FOLD_AFTER = 50  # landed folders of a feed before they are written together as one


def start_crash_report(feeds: dict[str, DataFrame], out_root: str, trigger: dict | None = None,
                       refresh_seconds: float = 60.0) -> list[StreamingQuery]:
    """Keep the crash report current as units, people, charges and damages arrive.

    Each feed lands, micro-batch by micro-batch, in a table of its own under
    ``<out_root>/tables/<name>``, and :func:`refresh_report` brings the report up
    to date. Micro-batches that land within ``refresh_seconds`` of each other
    share one refresh; it runs when that time is over, also if the feeds have
    gone quiet by then, and once at the start for rows that landed before a stop.
    A refresh that fails is tried again after the same time; when it has failed
    ``REFRESH_ATTEMPTS`` times in a row, the queries are stopped, so that a stale
    report does not go unnoticed. After a run with ``availableNow``,
    :func:`refresh_report` brings the report up to date at once.
    """
    spark = next(iter(feeds.values())).sparkSession
    schemas = {name: df.schema for name, df in feeds.items()}
    waiting: list[threading.Timer] = []
    queries: list[StreamingQuery] = []
    failures = 0
    lock = threading.Lock()

    def wait_for_refresh() -> None:
        with lock:
            if not waiting:
                waiting.append(threading.Timer(refresh_seconds, refresh))
                waiting[0].daemon = True
                waiting[0].start()

    def refresh() -> None:
        nonlocal failures
        with lock:
            waiting.clear()
        try:
            refresh_report(spark, out_root, schemas)
            failures = 0
        except Exception:
            failures += 1
            if failures < REFRESH_ATTEMPTS:
                wait_for_refresh()
                return
            for query in queries:
                query.stop()
            raise

    def land(name: str):
        def write(batch: DataFrame, epoch: int) -> None:
            bucket = F.pmod(F.xxhash64("CRASH_ID"), F.lit(CRASH_BUCKETS)).cast("int")
            sinks.write_attempt(batch.withColumn("bucket", bucket), f"{out_root}/tables/{name}", epoch, partition_by=["bucket"])
            wait_for_refresh()
        return write

    if any(sinks.newest_batch(spark, f"{out_root}/tables/{name}") for name in feeds):
        refresh_report(spark, out_root, schemas)
    queries += [_start(df, f"{out_root}/_checkpoint_{name}", "append", trigger, batch=land(name)) for name, df in feeds.items()]
    return queries


def _landed(spark: SparkSession, out_root: str, name: str, schema: StructType, upto: int) -> tuple[DataFrame, DataFrame, int]:
    """Rows of a feed that the report already counts (batches up to ``upto``), those that landed since, and the newest batch."""
    folded_root, single_root = f"{out_root}/folded/{name}", f"{out_root}/tables/{name}"
    folded = sinks.finished_folders(spark, folded_root)
    single = sinks.finished_folders(spark, single_root, after=max(folded, default=-1))
    rows = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])

    def read(root: str, paths: list[str]) -> DataFrame:
        if not paths:
            return spark.createDataFrame([], rows)
        return spark.read.option("basePath", root).schema(rows).parquet(*paths).select(rows.names)

    counted = [p for b, p in single.items() if b <= upto]
    if len(counted) >= FOLD_AFTER:
        sinks.write_attempt(read(single_root, counted), folded_root, upto, partition_by=["bucket"])
        return _landed(spark, out_root, name, schema, upto)
    old = read(folded_root, list(folded.values())).unionAll(read(single_root, counted))
    return old, read(single_root, [p for b, p in single.items() if b > upto]), max(single, default=upto)


def refresh_report(spark: SparkSession, out_root: str, schemas: dict[str, StructType]) -> None:
    """Bring the report up to date with all rows that have landed.

    Only crashes with new rows are counted, once without and once with these
    rows; the difference goes into the tallies behind the report. Their earlier
    rows are read from the buckets that hold them. A last small record says which
    batches a report counts, so a refresh that stops halfway is done again.
    """
    with _REPORT_LOCK:
        progress = sinks.newest_batch(spark, f"{out_root}/progress")
        done = {} if progress is None else {r["feed"]: r["upto"] for r in spark.read.parquet(progress[1]).collect()}
        landed = {name: _landed(spark, out_root, name, schema, done.get(name, -1)) for name, schema in schemas.items()}
        upto = {name: newest for name, (_, _, newest) in landed.items()}
        if upto == done:
            return
        touched = [r[0] for r in reduce(DataFrame.unionAll, (new.select("bucket") for _, new, _ in landed.values())).distinct().collect()]
        tables = {name: old.where(F.col("bucket").isin(touched)).withColumn("is_new", F.lit(0)).unionAll(new.withColumn("is_new", F.lit(1)))
                  .drop("bucket") for name, (old, new, _) in landed.items()}
        changes, _ = tally_changes(CrashTables(spark, None, **tables), "is_new", after=0)
        earlier = None if progress is None else spark.read.parquet(sinks.finished_folders(spark, f"{out_root}/tallies")[progress[0]])
        version = time.time_ns()
        sinks.write_attempt(totals(changes, "is_new", [1], earlier).drop("is_new"), f"{out_root}/tallies", version)
        tallied = spark.read.parquet(sinks.newest_batch(spark, f"{out_root}/tallies")[1])
        sinks.write_attempt(assemble([answers_from_tallies(tallied)]), f"{out_root}/report", version, one_file=True)
        sinks.write_attempt(spark.createDataFrame(list(upto.items()), "feed string, upto long"), f"{out_root}/progress", version, one_file=True)


def read_crash_report(spark: SparkSession, out_root: str) -> DataFrame:
    return sinks.read_newest(spark, f"{out_root}/report")
