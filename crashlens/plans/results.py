"""Delivering small answers at the edge of a program.

Analyses return lazy DataFrames. When a caller wants a Python value, these
helpers run one bounded action: a scalar from a one-row answer, a list of
labels, or a printed table. Each is limited, so a mistaken call on a large
DataFrame never pulls it whole to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_LIMIT = 1000


def fetch_scalar(df: DataFrame, column: str | None = None):
    """The value of ``column`` (default: the first column) in the first row, or None."""
    column = column or df.columns[0]
    row = df.select(column).limit(1).first()
    return None if row is None else row[0]


def fetch_list(df: DataFrame, column: str | None = None, limit: int = DEFAULT_LIMIT) -> list:
    """Values of ``column`` in the DataFrame's order, at most ``limit`` of them.

    Raises when the answer holds more rows than ``limit``, rather than
    silently returning part of it.
    """
    column = column or df.columns[0]
    rows = df.select(column).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"answer has more than {limit} rows; raise the limit or write it as a table")
    return [r[0] for r in rows]


def print_table(df: DataFrame, n: int = 20) -> None:
    """Print at most ``n`` rows without truncating values."""
    df.show(n, truncate=False)
