"""Header-bearing CSV files read into typed tables without losing values.

Format handled: comma separators; fields holding commas, quotes or line
breaks are double-quoted with inner quotes doubled; an unquoted empty field
is NULL and a quoted empty field is the empty string; timestamps are
ISO-8601. Text is kept exactly as written (leading zeros, ``NA``, case and
surrounding spaces).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.schema import DECLARED_TYPES

# Unquoted empty fields come back as this marker and then as NULL; a quoted
# empty field stays the empty string. A field holding only a NUL character
# would also read as NULL.
_NULL_MARKER = "\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    "enforceSchema": "false",  # fail when a file of a folder has other columns or another order
    "encoding": "UTF-8",
}


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of a CSV file (reads one line)."""
    return spark.read.options(header="true", multiLine="true", quote='"', escape='"').csv(path).columns


def declared_schema(columns: list[str], declared: dict[str, T.DataType] | None = None) -> T.StructType:
    """Schema for ``columns`` in file order: declared types where known, else text."""
    declared = DECLARED_TYPES if declared is None else declared
    return T.StructType([T.StructField(c, declared.get(c, T.StringType()), True) for c in columns])


def holds_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field may go on in the next line; many tasks share the reading of a large file.

    The line where such a field begins has an odd number of quotes.
    """
    quotes = F.length(F.regexp_replace("value", '[^"]', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str,
             declared: dict[str, T.DataType] | None = None, multi_line: bool = True) -> DataFrame:
    """Read one header-bearing CSV file (or folder of such files) as a typed table.

    Types come from ``declared`` by column name; columns it does not know
    are kept as text. Reading with a schema skips the inference pass over
    the data, so the file is scanned once per query rather than twice.
    Malformed lines fail the read instead of turning into NULLs.

    Quoted fields may hold line breaks. A first pass looks for them: without
    any, many tasks share a large file; otherwise each file is parsed by one
    task from its start, so a large table with line breaks should arrive as
    many files. Feeds whose fields never hold line breaks can pass
    ``multi_line=False`` to save that pass.
    """
    try:
        columns = csv_header(spark, path)
    except Exception as exc:
        raise ValueError(f"cannot read CSV header from {path}: {exc}") from exc
    schema = declared_schema(columns, declared)
    # Reading by line skips blank lines, which are rows of a table with one column.
    whole_files = multi_line and (len(columns) == 1 or holds_line_breaks(spark, path))
    options = dict(CSV_READ_OPTIONS, multiLine=str(whole_files).lower())
    return spark.read.options(**options).schema(schema).csv(path)
