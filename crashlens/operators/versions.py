"""Whole-row duplicates and the current version of each keyed row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct whole row; NULL equals NULL, text compared exactly.

    A hash aggregate on every column: each task drops its local copies
    before the shuffle, so repeated rows cost little network.
    """
    return df.distinct()


def row_counts(df: DataFrame, count: str = "copies") -> DataFrame:
    """Each distinct whole row with its number of occurrences."""
    return df.groupBy(*_cols(df)).agg(F.count(F.lit(1)).alias(count))


def version_order(df: DataFrame, version: str) -> Column:
    """A struct whose minimum over a group picks that group's current version.

    Greatest ``version`` first (a NULL version loses to any value), then the
    smallest row comparing columns in table order, ascending, NULL first,
    text in binary order. Field ``_c<i>`` holds column ``i`` of ``df``.
    """
    v = F.col(f"`{version}`")
    newest = (-F.unix_micros(v)) if _is_timestamp(df, version) else (-v)
    return F.struct(
        v.isNull().alias("_v_missing"),
        newest.alias("_v_neg"),
        *[F.col(f"`{c}`").alias(f"_c{i}") for i, c in enumerate(df.columns)],
    )


def newest_first(df: DataFrame, version: str) -> list[Column]:
    """The order of :func:`version_order` as sort columns, for windows."""
    return [F.desc_nulls_last(f"`{version}`"), *[c.asc_nulls_first() for c in _cols(df)]]


def unpack_version(df: DataFrame, best: str) -> list[Column]:
    """The columns of ``df`` taken back out of a :func:`version_order` struct."""
    return [F.col(f"{best}._c{i}").alias(c) for i, c in enumerate(df.columns)]


def latest_versions(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` column.

    A NULL version loses to any value. Rows sharing the greatest version are
    resolved by the smallest row, comparing columns in table order,
    ascending, NULL first, text in binary order, so the survivor does not
    depend on partitioning or arrival order; exact copies collapse.

    Written as ``min(struct(...))`` per key: a sort-based aggregate with a
    partial step, so every task keeps one candidate per key before the
    shuffle and a key with many versions never gathers them in one place.
    """
    if not key:
        raise ValueError("latest_versions needs at least one key column")
    picked = (df.groupBy(*[F.col(f"`{k}`") for k in key])
              .agg(F.min(version_order(df, version)).alias("_best")))
    return picked.select(*unpack_version(df, "_best"))


def _is_timestamp(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("timestamp", "timestamp_ntz")
