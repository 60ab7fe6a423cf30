"""Reading the crash tables: parquet folders, CSV files and manifests."""

from crashlens.sources.csv import read_csv
from crashlens.sources.manifest import load_manifest_tables, read_manifest
from crashlens.sources.tables import CrashTables, read_table

__all__ = ["CrashTables", "load_manifest_tables", "read_csv", "read_manifest", "read_table"]
