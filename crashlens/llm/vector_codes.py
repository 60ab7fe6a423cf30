"""Compressing vectors to a few bytes: product codes with exact whole-number arithmetic.

Vectors are cut into equal parts. Each part position has a codebook, and a
vector's code names the nearest entry for each of its parts. The codebooks are
improved in rounds: assign every part, then move each entry to the mean of its
parts.

An entry that no longer changes need not be compared again. Each part keeps its
entry and the exact distance to it. If that entry stayed where it was, only the
entries that moved can be nearer, so the part is compared with those alone;
otherwise with all. Of equally near entries the lowest index wins in both cases.

Each round reads the vectors with their codes and distances and writes them
anew, so a lost executor costs a task and not the rounds before. Per round, one
row for each codebook entry reaches the driver.

Defined results: rows whose vector is NULL or holds NULL or non-finite
components are left out; with fewer rows than entries, codebooks are shorter;
repeated rows are coded again and count again in the means; an empty table
gives an empty result. Components must be below 2,048 in size, so that all
distances are exact, and all vectors equally long, in whole parts; otherwise
the job stops with an error that says so.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.shared import stored, table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 11  # component size up to which squared distances of parts of 256 components are exact in doubles
BLOCK_ROWS = 4096
CODED = "struct<codes: array<int>, distances: array<long>>"


def part_matrix(vectors: pa.Array, parts: int) -> np.ndarray:
    """Rows x parts x components, as exact doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), parts, -1)


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances: every term is a whole number below 2**53."""
    return (points * points).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(axis=1)


def assign(points: np.ndarray, entries: np.ndarray, code: np.ndarray | None, distance: np.ndarray | None,
           moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each point and the distance to it, given those of the round before."""
    if code is None:
        every = distances(points, entries)
        code = every.argmin(axis=1)
        return code, every[np.arange(len(points)), code]
    code, distance = code.copy(), distance.copy()
    again = moved[code]
    code[again], distance[again] = assign(points[again], entries, None, None, moved)
    active, rest = np.flatnonzero(moved), np.flatnonzero(~again)
    if len(active) and len(rest):
        found, near = assign(points[rest], entries[active], None, None, moved)
        found = active[found]
        better = (near < distance[rest]) | (near == distance[rest]) & (found < code[rest])
        code[rest[better]], distance[rest[better]] = found[better], near[better]
    return code, distance


def coded(vector: Column, state: Column, books: np.ndarray, moved: np.ndarray) -> Column:
    """``codes`` and ``distances`` of each vector's parts; ``state`` holds those of the round before, or NULL."""
    parts = len(books)

    @F.arrow_udf(CODED)
    def code(vectors: pa.Array, states: pa.Array) -> pa.Array:
        codes, near = np.empty((len(vectors), parts), dtype=np.int64), np.empty((len(vectors), parts))
        first = states.null_count == len(states)
        for at in range(0, len(vectors), BLOCK_ROWS):
            rows = slice(at, at + BLOCK_ROWS)
            points = part_matrix(vectors[rows], parts)
            old = [None, None] if first else [states[rows].field(i).flatten().to_numpy().reshape(-1, parts) for i in (0, 1)]
            for p in range(parts):
                before = [None if o is None else o[:, p] for o in old]
                codes[rows, p], near[rows, p] = assign(points[:, p], books[p], *before, moved[p])
        ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * parts)
        lists = [pa.ListArray.from_arrays(ends, pa.array(a.reshape(-1).astype(t))) for a, t in ((codes, np.int32), (near, np.int64))]
        return pa.StructArray.from_arrays(lists, ["codes", "distances"])

    return code(vector, state)


def entry_sums(rows: DataFrame, parts: int, entries: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of parts assigned to each codebook entry and the sum of their components; each task adds up its own."""
    def add(batches):
        sums, counts = np.zeros((parts * entries, width), dtype=np.int64), np.zeros(parts * entries, dtype=np.int64)
        for batch in batches:
            points = part_matrix(batch["vector"], parts).astype(np.int64).reshape(-1, width)
            slot = batch["codes"].flatten().to_numpy() + np.tile(np.arange(parts) * entries, batch.num_rows)
            order = np.argsort(slot, kind="stable")
            used, begin, times = np.unique(slot[order], return_index=True, return_counts=True)
            if len(used):
                sums[used] += np.add.reduceat(points[order], begin)
                counts[used] += times
        used = np.flatnonzero(counts)
        ends = pa.array(np.arange(len(used) + 1, dtype=np.int32) * width)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]),
                                          pa.ListArray.from_arrays(ends, pa.array(sums[used].reshape(-1)))], ["slot", "size", "sums"])

    partial = rows.select("vector", F.col("state.codes").alias("codes")).mapInArrow(add, "slot long, size long, sums array<long>")
    total = partial.groupBy("slot").agg(F.sum("size").alias("size"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(width))).alias("sums"))
    counts, sums = np.zeros(parts * entries, dtype=np.int64), np.zeros((parts * entries, width), dtype=np.int64)
    for row in total.collect():
        counts[row.slot], sums[row.slot] = row["size"], row["sums"]
    return counts.reshape(parts, entries), sums.reshape(parts, entries, width)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int, parts: int) -> DataFrame:
    """``id``, ``label`` and the components times ``scale``, rounded down."""
    value = F.col(vector_col)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(value.isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    fits = F.forall("vector", lambda x: F.abs(x) < LARGEST * scale) & (F.size("vector") % parts == 0)
    return kept.where(F.when(fits, True).otherwise(F.raise_error(F.lit(f"vectors need whole parts and components below {LARGEST}"))))


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``label`` and ``state`` (codes and distances) of each vector, and the codebooks (parts x entries x components)."""
    rows = stored(whole_vectors(vectors, id_col, vector_col, label_col, scale, parts), "vectors")
    first = [r.vector for r in rows.orderBy("id", "vector").select("vector").limit(entries).collect()]
    rows = rows.withColumn("state", F.lit(None).cast(CODED))
    if not first:
        return rows, np.zeros((parts, 0, 0))
    books = np.array(first, dtype=np.float64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], dtype=bool)
    for turn in range(rounds + 1):
        rows = stored(rows.withColumn("state", coded(F.col("vector"), F.col("state"), books, moved)), "vector_codes")
        if turn < rounds:
            counts, sums = entry_sums(rows, *books.shape)
            better = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)
            moved = (better != books).any(axis=2)
            books = better.astype(np.float64)
    return rows, books


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    rows, books = compress(table(spark, folder, "embeddings"))
    digest = sha256(",".join(map(str, books.astype(np.int64).reshape(-1).tolist())).encode()).hexdigest()
    code = F.lower(F.concat_ws("", F.transform("state.codes", lambda c: F.lpad(F.hex(c.cast("long")), 2, "0"))))
    error = F.aggregate("state.distances", F.lit(0).cast("long"), lambda total, d: total + d)
    found = rows.select(F.col("id").alias("vec_id"), "label", code.alias("code"), error.alias("error"))
    by_label = found.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (found.join(by_label, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
