"""Table manifests: a name-to-location map for the crash tables.

A manifest is a YAML file whose ``INPUT_FILENAME`` mapping names each table
(``Units``, ``Primary_Person``, ``Charges``, ``Damages``, ``Endorse``,
``Restrict``) and its file. Relative locations are resolved against the
manifest's own folder. A plain dict with the same mapping works too.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.csv import read_csv


def read_manifest(path: str) -> dict[str, str]:
    """Name-to-location map from a manifest file; errors name the file."""
    import yaml

    try:
        with open(path, encoding="utf-8") as handle:
            doc = yaml.safe_load(handle) or {}
    except Exception as exc:
        raise ValueError(f"cannot read manifest {path}: {exc}") from exc
    entries = doc.get("INPUT_FILENAME") if isinstance(doc, Mapping) else None
    if not isinstance(entries, Mapping) or not entries:
        raise ValueError(f"manifest {path} has no INPUT_FILENAME mapping")
    base = os.path.dirname(os.path.abspath(path))
    resolved = {}
    for name, location in entries.items():
        location = str(location)
        if "://" not in location and not os.path.isabs(location):
            location = os.path.join(base, location)
        resolved[str(name)] = location
    return resolved


def read_located_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read one manifest entry: CSV (with declared types) or parquet by suffix.

    Any failure is raised as a ``ValueError`` naming the table and location.
    """
    try:
        if location.rstrip("/").endswith(".parquet"):
            return spark.read.parquet(location)
        return read_csv(spark, location)
    except Exception as exc:
        raise ValueError(f"cannot load table {name!r} from {location}: {exc}") from exc


def load_manifest_tables(spark: SparkSession, manifest: str | Mapping[str, str]) -> dict[str, DataFrame]:
    """Every table listed in a manifest, by manifest name, unused ones included."""
    entries = read_manifest(manifest) if isinstance(manifest, str) else dict(manifest)
    return {name: read_located_table(spark, name, loc) for name, loc in entries.items()}
