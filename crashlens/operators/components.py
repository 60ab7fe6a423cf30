"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``links`` (a, b).

    Nodes may be of any type that has an order. Each pass hangs all larger
    neighbours of a node below its smallest neighbour, then does the same for
    the smaller ones, until nothing changes; every component is then a star
    around its smallest node. A pass only takes minima per node and joins them
    back, so no node's neighbours are gathered.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    before = _signature(links)
    while before[0]:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(larger.join(lowest, "a")
                       .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
                       .select("link.*").where("a <> b").distinct(), "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
