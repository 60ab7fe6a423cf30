"""Quality classifier: perplexity under a model of trusted text, with a threshold per language.

The model is an interpolated, modified Kneser-Ney model of runs of five
characters, one for each language. Runs are counted in tasks first and then
summed in shards by run. To score, documents are dealt into blocks of one
language and each block is joined with its language's counts, from which it
works out the model, so neither texts nor model pass through one place.

A document is rejected when its perplexity lies above a high quantile of that
of trusted documents of its language. Every trusted document counts for the
model and for the quantile: it is scored as if its own text had not been
counted. A few documents do not settle a high quantile, so the distance from a
language's median to its quantile leans on that of all languages together, the
more so the fewer trusted documents the language has.

Defined results: a text without characters has no perplexity and is rejected;
a document of a language without trusted text has none either and is kept, as
are all with text where the language has a single trusted one; a NULL language
is a language of its own; a repeated row is judged again; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.shared import stored, table, text_hash, without

ORDER = 5
SYMBOL_BITS = 12
KEEP_QUANTILE = 0.99
STEADY_DOCS = 1000  # trusted documents at which a language's own quantile weighs as much as that of all
BLOCK_BYTES = 64 << 20
BROADCAST_ROWS = 2_000_000  # larger tables are joined by a shuffle
COUNT_CHARS = 4 << 20
SCORED = ["id", "lang", "has_text", "trusted", "text_hash"]  # what stays of a document beside its perplexity


def text_runs(text: str) -> np.ndarray:
    """Every run of ORDER symbols, those of the characters and one for the end, packed into whole numbers.

    0 stands for what lies before and after the text. Code points below 2,048
    have a symbol each; others have two, one for their block of 2,048 and one for
    their place in it, so no two characters look alike.
    """
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    far = np.flatnonzero(points >= 2048)
    own = np.insert(points % 2048 + 1, far, 2049 + points[far] // 2048)
    symbols = np.zeros(len(own) + ORDER, dtype=np.int64)
    symbols[ORDER - 1:-1] = own
    runs = np.zeros(len(own) + 1, dtype=np.int64)
    for i in range(ORDER):
        runs = runs << SYMBOL_BITS | symbols[i:i + len(runs)]
    return runs


def count_runs(docs: DataFrame) -> DataFrame:
    """``n`` per language and run of ORDER characters in ``docs`` (lang, text)."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                waiting.setdefault(lang, []).append(text_runs(text.as_py() or ""))
                size += len(waiting[lang][-1])
                if size > COUNT_CHARS:
                    yield from summed(waiting)
                    waiting, size = {}, 0
        yield from summed(waiting)

    def summed(waiting: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, found in waiting.items():
            runs, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(runs), pa.string()), "run": runs, "n": n})

    return docs.select("lang", "text").mapInArrow(counts, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _ending(runs: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` symbols of each run."""
    return runs & ((1 << SYMBOL_BITS * size) - 1)


def _discounts(n: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more.

    Half the count where few different counts leave no estimate: with nothing
    taken, a symbol that other texts lack would be impossible.
    """
    times = np.bincount(np.minimum(n, 5), minlength=6).astype(float)
    share = times[1] / max(times[1] + 2 * times[2], 1)
    found = [i - (i + 1) * share * times[i + 1] / times[i] if times[i] else 0.0 for i in (1, 2, 3)]
    return np.array([0.0] + [cut if cut > 0 else i / 2 for i, cut in enumerate(found, 1)])


class RunModel:
    """One language's model as sorted arrays for each size of run, worked out from the counts of the longest runs.

    A shorter run's count is the number of different symbols that precede it.
    """

    def __init__(self, counts: pa.Table):
        runs, n = counts["run"].to_numpy(), counts["n"].to_numpy()
        order = np.argsort(runs)
        runs, n = runs[order], n[order]
        self.runs, self.n, self.cuts, self.contexts, self.totals, self.less, self.values = ({} for _ in range(7))
        for size in range(ORDER, 0, -1):
            if size < ORDER:
                runs, n = np.unique(_ending(runs, size), return_counts=True)
            context = runs >> SYMBOL_BITS
            starts = np.flatnonzero(np.diff(context, prepend=-1))
            self.runs[size], self.n[size], self.cuts[size] = runs, n, _discounts(n)
            self.contexts[size], self.totals[size] = context[starts], np.add.reduceat(n, starts)
            self.less[size] = np.add.reduceat(self.cuts[size][np.minimum(n, 3)], starts)
        self.alphabet = len(self.runs[1]) + 1
        for size in range(1, ORDER + 1):
            runs, n = self.runs[size], self.n[size]
            at = np.searchsorted(self.contexts[size], runs >> SYMBOL_BITS)
            lower = self.values[size - 1][np.searchsorted(self.runs[size - 1], _ending(runs, size - 1))] if size > 1 else 1 / self.alphabet
            self.values[size] = (n - self.cuts[size][np.minimum(n, 3)] + self.less[size][at] * lower) / self.totals[size][at]

    def probability(self, runs: np.ndarray, size: int = ORDER) -> np.ndarray:
        """The probability of each run's last symbol after the others."""
        if size == 0:
            return np.full(len(runs), 1 / self.alphabet)
        at = np.minimum(np.searchsorted(self.runs[size], runs), len(self.runs[size]) - 1)
        found = self.values[size][at]
        missing = np.flatnonzero(self.runs[size][at] != runs)
        if len(missing):
            context = runs[missing] >> SYMBOL_BITS
            at = np.minimum(np.searchsorted(self.contexts[size], context), len(self.contexts[size]) - 1)
            weight = np.where(self.contexts[size][at] == context, self.less[size][at] / self.totals[size][at], 1.0)
            found[missing] = weight * self.probability(_ending(runs[missing], size - 1), size - 1)
        return found

    def perplexity(self, runs: np.ndarray) -> float:
        return float(np.exp(-np.log(self.probability(runs)).mean()))

    def perplexity_unseen(self, runs: np.ndarray) -> float | None:
        """The perplexity of a counted text as if it had not been counted; None if no other text was.

        The discounts stay those of all texts.
        """
        own, inverse, taken = np.unique(runs, return_inverse=True, return_counts=True)
        steps = []
        for size in range(ORDER, 0, -1):
            n = self.n[size][np.searchsorted(self.runs[size], own)]
            left = n - taken
            cut, cut_left = (self.cuts[size][np.minimum(c, 3)] for c in (n, left))
            context, place = np.unique(own >> SYMBOL_BITS, return_inverse=True)
            at = np.searchsorted(self.contexts[size], context)
            total = (self.totals[size][at] - np.bincount(place, taken))[place]
            less = (self.less[size][at] - np.bincount(place, cut - cut_left))[place]
            seen = total > 0
            total = np.where(seen, total, 1)
            shorter, ending = np.unique(_ending(own, size - 1), return_inverse=True)
            steps.append((np.where(seen, (left - cut_left) / total, 0.0), np.where(seen, less / total, 1.0), ending))
            gone = left == 0
            own, taken = shorter, np.bincount(ending, gone).astype(np.int64)
        if not seen.any():
            return None
        found = np.array([1 / (self.alphabet - np.count_nonzero(gone))])
        for share, weight, ending in reversed(steps):
            found = share + weight * found[ending]
        return float(np.exp(-np.log(found[inverse]).mean()))


def _block_perplexity(docs: pa.Table, counts: pa.Table) -> pa.Table:
    model = RunModel(counts) if len(counts) and len(docs) else None
    scores = []
    for text, trusted in zip(docs["text"], docs["trusted"].to_pylist()):
        runs = text_runs(text.as_py()) if model and text.is_valid and len(text.as_py()) else None
        scores.append(None if runs is None else model.perplexity_unseen(runs) if trusted else model.perplexity(runs))
    return docs.select(SCORED).append_column("perplexity", pa.array(scores, type=pa.float64()))


def _small(df: DataFrame) -> DataFrame:
    """``df`` marked for a broadcast if it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def document_perplexity(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """``perplexity`` for ``docs`` (id, lang, text, trusted); the text is left out, ``has_text`` says if there was any.

    ``counts`` are those of the trusted documents' runs.
    """
    full = F.floor(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) / BLOCK_BYTES)
    languages = _small(stored(docs.groupBy("lang").agg((full + 1).alias("blocks")), "language_blocks"))
    dealt = (docs.withColumn("has_text", F.coalesce(F.length("text") > 0, F.lit(False)))
             .withColumn("text_hash", text_hash(F.col("text"))).join(languages, "lang")
             .withColumn("block", F.pmod(F.xxhash64("id", "text"), F.col("blocks"))).drop("blocks"))
    sent = counts.join(languages, "lang").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    schema = T.StructType([dealt.schema[c] for c in SCORED] + [T.StructField("perplexity", T.DoubleType())])
    return dealt.groupBy("lang", "block").cogroup(sent.groupBy("lang", "block")).applyInArrow(_block_perplexity, schema)


def quality_thresholds(scored: DataFrame) -> DataFrame:
    """The highest ``threshold`` of perplexity that passes, per language with trusted documents in ``scored``."""
    def quantile(value: Column | str, q: float) -> Column:
        return F.percentile_approx(value, q, 10_000)

    trusted = scored.where("trusted AND perplexity IS NOT NULL").select("lang", F.log("perplexity").alias("level"))
    own = trusted.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), quantile("level", 0.5).alias("middle"),
                                      quantile("level", KEEP_QUANTILE).alias("high"))
    every = trusted.join(own, "lang").agg(quantile(F.col("level") - F.col("middle"), KEEP_QUANTILE).alias("spread"))
    spread = (F.col("n") * (F.col("high") - F.col("middle")) + STEADY_DOCS * F.col("spread")) / (F.col("n") + STEADY_DOCS)
    rounding = 1e-9  # so that a document at the quantile itself passes
    return own.crossJoin(every).select("lang", F.exp(F.col("middle") + spread + rounding).alias("threshold"))


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """One row per document: id, language, ``perplexity``, ``threshold``, ``keep`` and ``text_hash``.

    ``trusted`` holds the ids of documents whose text is known to be good.
    """
    trusted = _small(trusted.select(F.col(id_col).alias("id")).distinct().withColumn("trusted", F.lit(True)))
    marked = docs.select(F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), lang_col), F.lit("")).alias("lang"),
                         F.col(text_col).alias("text")).join(trusted, "id", "left")
    counts = stored(count_runs(marked.where("trusted")), "run_counts")
    scored = stored(document_perplexity(marked, counts), "perplexity")
    keep = F.col("has_text") & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return scored.join(quality_thresholds(scored), "lang", "left").select(
        F.col("id").alias(id_col), F.when(F.col("lang") != "", F.substr("lang", F.lit(2))).alias(lang_col), "perplexity", "threshold", keep.alias("keep"),
        "text_hash")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled good. Toxic ones among them count too: what they say is not a matter of quality."""
    return labels.where("quality = 1").select("doc_id")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects."""
    return without(docs, judge_quality(docs, trusted_documents(labels)).where("NOT keep"), "doc_id", "text")


def run_quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity, its language's threshold and whether it is kept."""
    return judge_quality(table(spark, folder, "documents"), trusted_documents(table(spark, folder, "labels"))).drop("text_hash")
