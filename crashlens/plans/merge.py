"""Merge batches of unit rows into a target table keyed by crash and unit.

A batch row inserts its key, or replaces the target row when it is the
newer version under the rule of ``latest_unit_versions`` (greatest LOAD_TS,
then the smallest row); otherwise it is ignored. Because that rule picks a
maximum, applying a batch twice changes nothing, and the final target does
not depend on how batches are grouped into commits.

Layout under ``target_root``:

* ``changes-<commit>-<run>/`` - the rows of a commit's own batches (parquet).
* ``snapshot-<commit>-<run>/`` - the whole target, written at the end of each run, so
  that a backfill of many batches picks the newest versions only once.
* ``_progress/commit=<commit>/attempt=<id>/`` - one small row per finished
  commit: the batches it applied, with what they held, and the folders that make up the target.

Nothing is overwritten or deleted: every write goes to a new folder.

A commit first writes its rows, then its progress row. A stop before the
progress row is written leaves the commit unfinished; the next run starts
again from the first batch that commit held, into a new folder. Readers take
the newest version of each key from the folders named by the newest progress row.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.versions import latest_versions
from crashlens.schema import UNIT_KEY

PROGRESS = "_progress"
BATCHES_PER_COMMIT = 100  # matters for backfills; a daily run has one batch


PROGRESS_SCHEMA = ("last_batch string, null_batch boolean, folders array<string>, "
                   "applied array<struct<batch: string, content: string>>, commit int, attempt string")


def _progress(spark: SparkSession, target_root: str) -> DataFrame:
    """Finished commits; none when the target does not exist yet. Any other error is raised."""
    try:
        return spark.read.schema(PROGRESS_SCHEMA).parquet(f"{target_root}/{PROGRESS}")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PROGRESS_SCHEMA)


def batch_contents(batches: DataFrame, batch_col: str) -> dict:
    """Row count and hash sum of each batch: equal for the same rows in any order, and hardly ever for others."""
    hashes = F.sum(F.xxhash64(*(F.col(f"`{c}`") for c in batches.columns)).cast("decimal(38,0)"))
    return dict(batches.groupBy(batch_col).agg(F.concat_ws(":", F.count(F.lit(1)), hashes)).collect())


def applied_contents(spark: SparkSession, target_root: str) -> dict[str | None, str]:
    """What each batch held when it was last applied."""
    applied = _progress(spark, target_root).select("commit", F.explode("applied").alias("a"))
    return dict(applied.groupBy("a.batch").agg(F.max_by("a.content", "commit")).collect())


def last_commit(spark: SparkSession, target_root: str) -> tuple[int, str | None, list[str], bool] | None:
    """``(commit, last_batch, folders, last_is_null_batch)`` of the newest finished commit, if any."""
    row = (_progress(spark, target_root).orderBy(F.col("commit").desc(), F.col("attempt"))
           .select("commit", "last_batch", "folders", "null_batch").first())
    return None if row is None else (row["commit"], row["last_batch"], row["folders"], row["null_batch"])


def _is_snapshot(folder: str) -> bool:
    return folder.rsplit("/", 1)[-1].startswith("snapshot-")


def newest_rows(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """The newest version of each key in a snapshot and the changes after it."""
    rows = spark.read.parquet(*folders)
    return rows if [_is_snapshot(f) for f in folders] == [True] else latest_versions(rows, UNIT_KEY, "LOAD_TS")


def read_target(spark: SparkSession, target_root: str) -> DataFrame:
    """The target table as of the newest finished commit."""
    done = last_commit(spark, target_root)
    if done is None:
        raise ValueError(f"no finished commit under {target_root}")
    return newest_rows(spark, done[2])


def _batch_filter(batch_col: str, batch_ids: Sequence) -> F.Column:
    col = F.col(batch_col)
    values = [b for b in batch_ids if b is not None]
    cond = col.isin(values) if values else F.lit(False)
    if any(b is None for b in batch_ids):
        cond = cond | col.isNull()
    return cond


def _write(rows: DataFrame, target_root: str, kind: str, commit: int) -> str:
    folder = f"{target_root}/{kind}-{commit:06d}-{uuid.uuid4().hex[:8]}"
    rows.write.mode("errorifexists").parquet(folder)
    return folder


def apply_batches(batches: DataFrame, batch_col: str, batch_ids: Sequence, target_root: str, commit: int) -> str:
    """Write the rows of the named batches and return their folder; the target so far is not read."""
    return _write(batches.where(_batch_filter(batch_col, batch_ids)).drop(batch_col), target_root, "changes", commit)


def record_commit(spark: SparkSession, target_root: str, commit: int, batches: dict, folders: list[str]) -> None:
    """Record a finished commit: its batches, in order, with what they held, and the target's folders."""
    names = [None if b is None else str(b) for b in batches]
    row = [(names[-1], names[-1] is None, folders, list(zip(names, batches.values())))]
    (spark.createDataFrame(row, PROGRESS_SCHEMA.split(", commit")[0]).coalesce(1).write.mode("errorifexists")
     .parquet(f"{target_root}/{PROGRESS}/commit={commit}/attempt=a{uuid.uuid4().hex}"))


def _sort_key(batch_id):
    return (batch_id is not None, batch_id)


def merge_batches(batches: DataFrame, batch_col: str, target_root: str,
                  batches_per_commit: int = BATCHES_PER_COMMIT, max_commits: int | None = None) -> DataFrame:
    """Apply every batch that is new or has changed, in batch order, and return the target.

    ``batches`` holds unit rows with a ``batch_col`` (for example the load
    date); the NULL batch sorts first. A batch that a finished commit applied
    with the rows it has now is skipped, so re-running after a stop resumes from
    the first unfinished batch. A batch that has since got more or corrected rows
    is applied again, which is harmless.
    ``batches_per_commit`` groups consecutive batches into one commit, the most
    that a stop can undo; ``max_commits`` stops early, as a scheduler's time
    budget would.

    Only the batch ids with their row counts and hash sums reach the driver.
    """
    spark = batches.sparkSession
    known = applied_contents(spark, target_root)
    contents = batch_contents(batches, batch_col)
    pending = [b for b in sorted(contents, key=_sort_key) if known.get(None if b is None else str(b)) != contents[b]]
    done = last_commit(spark, target_root)
    commit, folders = (0, []) if done is None else (done[0], done[2])
    starts = range(0, len(pending), batches_per_commit)[:max_commits]
    for start in starts:
        chunk = pending[start:start + batches_per_commit]
        commit += 1
        folders = [*folders, apply_batches(batches, batch_col, chunk, target_root, commit)]
        if start == starts[-1]:
            folders = [_write(newest_rows(spark, folders), target_root, "snapshot", commit)]
        record_commit(spark, target_root, commit, {b: contents[b] for b in chunk}, folders)
    if not folders:
        raise ValueError("there were no batches to apply and no earlier commit")
    return newest_rows(spark, folders)
