"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from crashlens.session import CLUSTER_SETTINGS, checkpoint_root, work_path


def test_checkpoint_root_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured.rstrip("/")


def test_work_paths_are_fresh(spark):
    a, b = work_path(spark, "report"), work_path(spark, "report")
    assert a != b and a.startswith(checkpoint_root(spark)) and "/report-" in a


def test_cluster_settings_use_rocksdb_state():
    assert CLUSTER_SETTINGS["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
