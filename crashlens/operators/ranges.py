"""Ranks and positions over rows that are too many for one task.

The rows are dealt into sorted ranges and written with the number of their
range. Each range numbers its own rows and starts after the sizes of the
ranges before it. Equal rows may be spread over several ranges, so a value
that most rows share does not fill one task; where such a run crosses a
boundary, its rank is that of its first row. Only the first and the last row
of each range are compared with those of other ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import stored


def ranked(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (), position: str = "position",
           rank: str = "rank") -> DataFrame:
    """``df`` with ``position`` and ``rank`` in ``order``, within each ``partition_by`` group.

    The numbers equal ``row_number()`` and ``rank()`` over a single window.
    ``order`` must be total for positions to be repeatable. NULL is a group of its own.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    group = [F.col(f"`{c}`") for c in partition_by]
    rows = stored(df, "rank_rows")  # choosing the ranges reads the rows once more
    parted = stored(rows.repartitionByRange(*group, *order, F.xxhash64(*columns)).withColumn("_part", F.spark_partition_id()),
                    "rank_ranges")

    own = Window.partitionBy(*group, "_part")
    numbered = (parted.withColumn("_row", F.row_number().over(own.orderBy(*order)))
                .withColumn("_rank", F.rank().over(own.orderBy(*order)))
                .withColumn("_range", F.struct(*group, "_part")))  # equal structs may hold NULLs
    edges = numbered.withColumn("_size", F.count(F.lit(1)).over(own)).where("_row IN (1, _size)")
    earlier = Window.partitionBy(*group).orderBy("_part").rangeBetween(Window.unboundedPreceding, -1)
    starts = (edges.withColumn("_before", F.coalesce(F.sum(F.when(F.col("_row") == F.col("_size"), F.col("_size"))).over(earlier), F.lit(0)))
              .withColumn("_run", F.dense_rank().over(Window.partitionBy(*group).orderBy(*order)))
              .withColumn("_first", F.min(F.col("_before") + F.col("_rank")).over(Window.partitionBy(*group, "_run")))
              .where("_row = 1").select("_range", "_before", "_first"))
    in_first_run = F.col("_rank") == 1
    return numbered.join(starts, "_range").select(
        *columns, (F.col("_before") + F.col("_row")).alias(position),
        F.when(in_first_run, F.col("_first")).otherwise(F.col("_before") + F.col("_rank")).alias(rank))
