"""Load the crash tables named in a manifest from CSV into typed parquet tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.manifest import read_located_table, read_manifest


def load_crash_tables(spark: SparkSession, manifest: str | Mapping[str, str], out_root: str) -> DataFrame:
    """Load every manifest entry into ``<out_root>/<name>`` and summarise the loads.

    Each CSV is read with its header and the declared column types (unknown
    columns are kept as text) and written as a parquet table, so later
    queries read typed, columnar data. A missing or unreadable file fails
    with the table's name and path. Returns one row per manifest entry:
    ``name``, ``row_count`` (data rows loaded) and ``column_count``, counted
    from the written tables.
    """
    entries = read_manifest(manifest) if isinstance(manifest, str) else dict(manifest)
    if not entries:
        raise ValueError("the manifest lists no tables")
    summaries = []
    for name, location in entries.items():
        df = read_located_table(spark, name, location)
        target = f"{out_root.rstrip('/')}/{name}"
        try:
            df.write.mode("errorifexists").parquet(target)
        except Exception as exc:
            raise ValueError(f"cannot load table {name!r} from {location}: {exc}") from exc
        written = spark.read.parquet(target)
        summaries.append(written.agg(F.lit(name).alias("name"),
                                     F.count(F.lit(1)).alias("row_count"),
                                     F.lit(len(written.columns)).cast("int").alias("column_count")))
    return reduce(DataFrame.unionByName, summaries)
