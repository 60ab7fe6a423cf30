"""Ranking operators: top-n, top-n with ties, rank bands and n-th per group.

``top_n`` sorts and cuts first and numbers only what is left. The others rank
in one task and are meant for rows that are already aggregated: their filters
are written as ``rank <= k``, for which Spark trims every input partition to
its own top ``k`` first, up to the k that
``spark.sql.optimizer.windowGroupLimitThreshold`` allows (1,000 by default).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column]


def desc(name: str) -> Column:
    """Descending, NULLs last."""
    return F.col(name).desc_nulls_last()


def asc(name: str) -> Column:
    """Ascending, NULLs last."""
    return F.col(name).asc_nulls_last()


def top_n(df: DataFrame, order: OrderSpec, n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1.. in ``position``.

    ``order`` must be total (end with the key) for the cut to be repeatable.
    ``n <= 0`` gives no rows.
    """
    if n <= 0:
        return df.withColumn(position, F.lit(None).cast("int")).limit(0)
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(n).withColumn(position, F.row_number().over(w))


def rank_within(df: DataFrame, order: OrderSpec, k: int, partition_by: Sequence[str] = (),
                rank: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` (1 + rows strictly ahead) is at most ``k``.

    Keeps every row tied at the cut-off: the top-``k`` with ties.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(rank, F.rank().over(w)).where(F.col(rank) <= k)


def rank_band(df: DataFrame, order: OrderSpec, start: int, end: int,
              rank: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` lies in ``[start, end]``; ties leave gaps."""
    w = Window.orderBy(*order)
    return (df.withColumn(rank, F.rank().over(w))
            .where((F.col(rank) >= start) & (F.col(rank) <= end)))


def position_band(df: DataFrame, order: OrderSpec, start: int, end: int,
                  position: str = "position") -> DataFrame:
    """Rows at gap-free positions ``start..end`` of a total ``order``."""
    w = Window.orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w))
            .where((F.col(position) >= start) & (F.col(position) <= end)))


def nth_per_group(df: DataFrame, group: Sequence[str], order: OrderSpec, n: int,
                  position: str = "_position") -> DataFrame:
    """The ``n``-th row of each group in a total ``order``; groups with fewer rows vanish."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w))
            .where(F.col(position) == n).drop(position))
