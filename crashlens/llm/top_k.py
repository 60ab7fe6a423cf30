"""Exact top-k search by inner product in three phases with one cutoff for all blocks.

Vectors lie in blocks of rows. First every block sends a short list of its
best scores for each query, together about twice k. The k-th best of them is a
safe cutoff: no vector below it can be among the k best. The cutoff is then
sent to all blocks with its query, and each block answers with the entries
that reach it, which are few more than k over all blocks. Their scores are
resolved exactly, as whole numbers, and ranked.

Scores are first computed as floating-point matrix products; entries within
their rounding error of the cutoff are kept until the exact score is known.

Defined results: rows without an id or vector, or with a component that is
NULL or not finite, take no part; vectors of different lengths are compared as
if the shorter ended in zeros; equal scores go to the smaller id; a query with
fewer than k others gets all of them; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.shared import stored, table

BLOCK_ROWS = 8192
QUERY_SLICE = 256
ENTRIES = "query_id long, vec_id long, score long"

TOP_K_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2]))::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER best AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""


def scaled(vector: Column, factor: int = 64) -> Column:
    """floor(factor * x) of each component, NULL if any is missing or not finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * factor)))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _best_in_block(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Up to k entries of the block for each query, none of them below the query's cutoff if it has one."""
    candidates = candidates.sort_by("vec_id")  # the stable sorts below then put the smaller id first
    width = max((len(v) for t in (candidates, queries) for v in t["vector"]), default=0)
    ids, vectors = candidates["vec_id"].to_numpy(), _matrix(candidates["vector"], width)
    query_ids, wanted = queries["vec_id"].to_numpy(), _matrix(queries["vector"], width)
    has_cutoff = "cutoff" in queries.column_names
    rough = vectors.astype(float).T
    size = np.abs(rough).sum(axis=0).max(initial=0)
    found = [(np.empty(0, np.int64),) * 3]
    for at in range(0, len(query_ids), QUERY_SLICE):
        part = wanted[at:at + QUERY_SLICE]
        scores = part.astype(float) @ rough
        error = size * np.abs(part).max(initial=0) * (width + 2) * 2.0 ** -52
        for i, query_id in enumerate(query_ids[at:at + QUERY_SLICE]):
            score = scores[i]
            score[ids == query_id] = -np.inf
            least = queries["cutoff"][at + i].as_py() if has_cutoff else None
            if len(ids) > k:
                kth = np.partition(score, len(ids) - k)[len(ids) - k]
                least = kth if least is None else max(least, kth)
            near = np.flatnonzero((score > -np.inf) & (score >= (-np.inf if least is None else least - 2 * error)))
            exact = vectors[near] @ part[i]
            order = np.argsort(-exact, kind="stable")[:k]
            found.append((np.full(len(order), query_id), ids[near[order]], exact[order]))
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"])


def _ask_blocks(vectors: DataFrame, queries: DataFrame, blocks: int, query_blocks: int, k: int) -> DataFrame:
    """Send every query to every block of vectors and gather up to k entries from each."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = vectors.withColumn("query_block", every(query_blocks)).groupBy("block", "query_block")
    asked = (queries.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
             .withColumn("block", every(blocks)).groupBy("block", "query_block"))
    return candidates.cogroup(asked).applyInArrow(lambda c, q: _best_in_block(c, q, k), ENTRIES)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k best of all other vectors for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers;
    ``is_query`` is a condition on its rows.
    """
    vectors = stored(vectors.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL"), "vectors")
    queries = stored(vectors.where(is_query).dropDuplicates(["vec_id"]), "queries")
    blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    query_blocks = -(-queries.count() // BLOCK_ROWS) or 1
    vectors = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    short = -(-2 * k // blocks)
    scores = F.sort_array(F.collect_list("score"), asc=False)
    cutoffs = (_ask_blocks(vectors, queries, blocks, query_blocks, short)
               .groupBy("query_id").agg(F.get(scores, F.lit(k - 1)).alias("cutoff")))
    queries = stored(queries.join(cutoffs.withColumnRenamed("query_id", "vec_id"), "vec_id", "left"), "cutoffs")
    entries = _ask_blocks(vectors, queries, blocks, query_blocks, k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (entries.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products for every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return exact_top_k(vectors, F.col("vec_id") % 20 == 0, 20)
