"""Token counts by merging byte pairs in many words at once.

The pieces of a text (see ``word_ids``) are split into words by the
tokenizer's pattern. The words' symbols lie in one flat array with the start
of each word. In each round every word merges its pair of lowest rank,
wherever the pair occurs in it, until no word has a pair that merges. What is
left of each word are its tokens. Each different piece is merged once per worker.

Defined results: NULL and empty texts have no tokens; a special token's string
inside a text counts as that one token; a repeated row is counted again; an
empty table gives an empty result.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.shared import table, tokenizer_file
from crashlens.llm.word_ids import MAX_WORDS, byte_symbols, pieces

WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NO_PAIR = np.iinfo(np.int64).max


class PairMerger:
    """Merge table of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = len(vocabulary)
        self.byte_ids = np.array([vocabulary[c] for c in byte_symbols()])
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges])
        by_pair = np.argsort(pairs)
        self.pairs, self.ranks = pairs[by_pair], by_pair
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.counts: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_PAIR)

    def word_counts(self, words: list[str]) -> np.ndarray:
        """Tokens of each word (none of them empty)."""
        data = [w.encode() for w in words]
        symbols = self.byte_ids[np.frombuffer(b"".join(data), dtype=np.uint8)]
        counts = np.array([len(d) for d in data])
        word = np.arange(len(words))  # the words still at work
        lengths = counts.copy()
        while len(word):
            starts = np.cumsum(lengths) - lengths
            rank = np.full(len(symbols), NO_PAIR)
            rank[:-1] = self.rank(symbols[:-1], symbols[1:])
            rank[starts + lengths - 1] = NO_PAIR  # a word's last symbol has no partner
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            first = (rank == lowest) & (rank < NO_PAIR)
            # In a run of equal symbols pairs overlap: take every other one from the run's start.
            at = np.arange(len(first))
            run_start = np.maximum.accumulate(np.where(first, -1, at))
            first &= (at - run_start) % 2 == 1
            symbols[first] = self.merged[rank[first]]
            stays = np.ones(len(symbols), dtype=bool)
            stays[1:] = ~first[:-1]
            lengths = np.add.reduceat(stays, starts, dtype=np.int64)
            counts[word] = lengths
            going = lowest[starts] < NO_PAIR
            stays &= np.repeat(going, np.diff(np.append(starts, len(stays))))
            symbols, word, lengths = symbols[stays], word[going], lengths[going]
        return counts

    def learn(self, found: set[str]) -> None:
        """Count the tokens of pieces not seen before; each has a single space before it."""
        if len(self.counts) + len(found) > MAX_WORDS:
            self.counts.clear()
        split = {piece: WORDS.findall(" " + piece) for piece in found}
        words = list(set().union(*split.values()))
        count = dict(zip(words, self.word_counts(words).tolist()))
        self.counts.update((piece, sum(map(count.__getitem__, parts))) for piece, parts in split.items())

    def text_counts(self, texts: list[str]) -> list[int]:
        """Tokens of whole texts."""
        firsts, rests, owner = [], [], []
        for i, text in enumerate(texts):
            for part in self._between_special(text):
                first, *rest = pieces(part)
                firsts.append(WORDS.findall(first))
                rests.append(rest)
                owner.append(i)
        unknown = set().union(*rests).difference(self.counts)
        if unknown:
            known = {p for rest in rests for p in rest} - unknown if len(self.counts) + len(unknown) > MAX_WORDS else set()
            self.learn(unknown | known)
        words = list(set().union(*firsts))
        count = dict(zip(words, self.word_counts(words).tolist())) if words else {}
        totals = [sum(text.count(s) for s in self.special) for text in texts]
        for i, first, rest in zip(owner, firsts, rests):
            totals[i] += sum(map(count.__getitem__, first)) + sum(map(self.counts.__getitem__, rest))
        return totals

    def _between_special(self, text: str) -> list[str]:
        parts = [text]
        for s in self.special:
            parts = [p for part in parts for p in part.split(s)]
        return [p for p in parts if p]


@lru_cache(maxsize=1)
def pair_merger(path: str) -> PairMerger:
    return PairMerger(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of each text, without begin or end tokens."""
    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        merger, found, block, size = pair_merger(tokenizer), [], [], 0
        for text in texts:
            block.append(text.as_py() or "")
            size += len(block[-1])
            if size > 1 << 20:
                found += merger.text_counts(block)
                block, size = [], 0
        return pa.array(found + merger.text_counts(block), type=pa.int64())

    return counts(text)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens`` and whether that is over ``limit``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                          token_count(F.col(text_col), tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which are over 512."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
