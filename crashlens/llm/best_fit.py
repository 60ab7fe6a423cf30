"""Packing whole documents into as few sequences as possible.

Only documents longer than a sequence are cut. How many pieces have each
length is all that matters for the number of sequences, so the work is planned
on that histogram, which is never longer than a sequence:

1. A configuration is a set of lengths that fits one sequence. How often to use
   each is a linear program: cover every length as often as it occurs, with as
   few sequences as possible. Multiplicative weights solve it: each length has a
   price, dynamic programming (a knapsack) finds the configurations worth most
   at these prices, and lengths that were covered too little become dearer.
2. The solution's fractions are rounded; pieces left over are packed largest
   first, each into the fullest sequence that has room.
3. Each piece is numbered among those of its length, which gives its place in
   the plan. Only this step touches the pieces, and each task does its own.

Defined results: NULL and empty texts are documents of the end id alone; a
repeated row is packed as often as it occurs; an empty table gives no pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.shared import stored, table, tokenizer_file
from crashlens.llm.word_ids import token_bytes

SEQUENCE_TOKENS = 2048
ROUNDS = 40  # of multiplicative weights; each adds at most one configuration for each length
PASSES = 3
STEP = 0.05
LONG_FIRST = 1.2  # starting prices grow faster than lengths: short pieces fit in anywhere later
LEAST_AMOUNT = 1e-9


def knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest total price for each room, and the length to take first for it (0: leave a token empty)."""
    value, take = np.zeros(len(prices)), np.zeros(len(prices), dtype=np.int64)
    for room in range(1, len(prices)):
        worth = prices[:room + 1] + value[room::-1]
        worth[0] = value[room - 1]
        take[room] = worth.argmax()
        value[room] = worth[take[room]]
    return value, take


def filled(take: list[int], first: int) -> tuple[int, ...]:
    """The best configuration that holds the length ``first``, largest lengths first."""
    lengths, room = [first], len(take) - 1 - first
    while room:
        length = take[room]
        if length:
            lengths.append(length)
        room -= length or 1
    return tuple(sorted(lengths, reverse=True))


def fractional_solution(counts: np.ndarray) -> dict[tuple[int, ...], float]:
    """How often to use each configuration; no length is used more often than it occurs, that is ``counts[length]`` times.

    In each round a further share of all pieces is to be placed. What no
    configuration took becomes dearer with every round it waits.
    """
    lengths = np.flatnonzero(counts)
    start = (lengths / (len(counts) - 1)) ** LONG_FIRST
    prices, waiting, used = np.full(len(counts), -np.inf), np.zeros(len(counts)), {}
    for _ in range(ROUNDS):
        prices[lengths] = start * np.exp(STEP * waiting[lengths] * ROUNDS / counts[lengths])
        take = knapsack(prices)[1].tolist()
        left = (waiting + counts / ROUNDS).tolist()
        for first in lengths[::-1].tolist():
            if left[first] > LEAST_AMOUNT:
                configuration = filled(take, first)
                times = Counter(configuration)
                amount = min(left[length] / times[length] for length in times)
                if amount > LEAST_AMOUNT:
                    used[configuration] = used.get(configuration, 0.0) + amount
                    for length in times:
                        left[length] -= amount * times[length]
        waiting = np.array(left)
    return used


def use(left: np.ndarray, configuration: tuple[int, ...], most: float = np.inf) -> int:
    """Take the pieces of up to ``most`` sequences out of ``left``; returns how many sequences it was."""
    lengths, times = np.unique(configuration, return_counts=True)
    copies = int(min(most, (left[lengths] // times).min()))
    left[lengths] -= times * copies
    return copies


def rounded_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and how many sequences use each; together they hold every piece exactly once."""
    left, plan = counts.astype(np.int64), []
    for _ in range(PASSES):  # what rounding leaves over is a smaller problem of the same kind
        owed = 0.0
        for configuration, amount in sorted(fractional_solution(left).items(), reverse=True):
            owed = min(owed, 1.0) + amount  # fractions add up until they make a sequence
            copies = use(left, configuration, round(owed))
            owed -= copies
            plan.append((configuration, copies))
    while left.any():
        configuration, room, rest = [], len(left) - 1, left.copy()
        while (fits := np.flatnonzero(rest[:room + 1])).size:
            configuration.append(int(fits[-1]))
            rest[fits[-1]] -= 1
            room -= configuration[-1]
        plan.append((tuple(configuration), use(left, tuple(configuration))))
    return [(configuration, copies) for configuration, copies in plan if copies]


class Places(NamedTuple):
    """Where the pieces of each length go, as runs of consecutive numbers; sorted by length and first number."""

    length: np.ndarray
    first: np.ndarray
    per_sequence: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, plan: list[tuple[tuple[int, ...], int]], capacity: int) -> Places:
        used, rows, sequence = [0] * (capacity + 1), [], 0
        for configuration, copies in plan:
            offset = 0
            for length in dict.fromkeys(configuration):
                times = configuration.count(length)
                rows.append((length, used[length], times, sequence, offset))
                used[length] += times * copies
                offset += length * times
            sequence += copies
        return cls(*np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these numbers among those of their length."""
        run = np.searchsorted(self.length << 44 | self.first, length << 44 | number, side="right") - 1
        ahead = number - self.first[run]
        times = self.per_sequence[run]
        return self.sequence[run] + ahead // times, self.offset[run] + ahead % times * length


def whole_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids, cut only if longer than ``capacity``; then the first piece is the short one."""
    tokens = docs.select(F.col(id_col), token_bytes(F.col(text_col), tokenizer, end_id).alias("all_ids"))
    last = ((F.octet_length("all_ids") / 4 - 1) / capacity).cast("int")
    first = (F.octet_length("all_ids") / 4 - last * capacity).cast("long")
    cut = tokens.select(id_col, "all_ids", first.alias("first"), F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity).cast("long")
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(capacity).cast("long")
    return (cut.select(id_col, "piece", start.alias("start"), length.alias("length"), "all_ids")
            .select(id_col, "piece", "start", "length",
                    F.substring("all_ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids")))


def pack_whole(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with ``length``, at most ``capacity``) plus ``sequence_id`` and ``offset``, gapless from 0."""
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the pieces of each length within the task."""
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            lengths = batch["length"].to_numpy()
            order = np.argsort(lengths, kind="stable")
            found, begin, times = np.unique(lengths[order], return_index=True, return_counts=True)
            number = np.empty(len(lengths), dtype=np.int64)
            number[order] = np.arange(len(lengths)) - np.repeat(begin - seen[found], times)
            seen[found] += times
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number)], [*batch.schema.names, "_number"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("_number", T.LongType())])
    rows = stored(pieces.mapInArrow(numbered, schema).withColumn("_task", F.spark_partition_id()), "whole_pieces")
    sizes = rows.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("size"))
    counts = np.zeros(capacity + 1)
    for length, size in sizes.groupBy("length").agg(F.sum("size")).collect():  # at most one row for each length
        counts[length] = size
    places = Places.of(rounded_plan(counts), capacity)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(places.find(length.to_numpy(), number.to_numpy()), ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "_task", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_before"))
    return (rows.join(before, ["length", "_task"]).withColumn("_place", place("length", F.col("_before") + F.col("_number")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def run_best_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in its sequence, with a checksum of its ids."""
    pieces = whole_pieces(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pack_whole(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
