"""Session helpers and the shared work folder.

Jobs that write tables or keep streaming progress need a folder every
executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; the helpers here read it from the session. Only a
local-mode session that names no folder gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Settings for large clusters: start with many shuffle partitions and let
# adaptive execution merge them to ~256 MiB each, read files in 256 MiB
# splits, and keep streaming state in RocksDB (spills to local disk,
# snapshots to the checkpoint folder) instead of executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "crashlens", master: str | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with settings that suit the crash jobs.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time and splits skewed join partitions; the session time zone is
    UTC so that timestamps print the way the feed delivers them. All day
    arithmetic in the library is independent of the session time zone.
    ``cluster=True`` adds :data:`CLUSTER_SETTINGS`; ``conf`` overrides both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if cluster:
        settings.update(CLUSTER_SETTINGS)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    """Run what is inside with these settings, then bring back those from before."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none, so that callers pass an explicit
    location instead of writing somewhere only one machine can see.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and _is_local(spark):
        # A single-machine session (tests, a laptop) with no checkpoint folder
        # gets a fresh one of its own; on a cluster that would not be shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crashlens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder shared by all "
            "executors or pass an explicit output location")
    return root.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/crashlens/{name}-{uuid.uuid4().hex[:12]}"



def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Steps that use it more than once, or that come after it, then start from
    files that every executor can read.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
