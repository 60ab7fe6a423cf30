"""Token ids of whole texts, looked up word by word.

A byte-level BPE tokenizer never joins what stands on either side of a single
space before a visible character, so a text can be cut there and every
different piece has to be tokenized only once per worker. Pieces of Latin
letters and ASCII characters, nearly all of them, are tokenized by tiktoken,
which gets the merge table of the same tokenizer file and is several times
faster on short texts. All others are left to the tokenizer itself.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

BLANK_AFTER_SPACE = re.compile(r" \s")
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
PLAIN = re.compile(r"[!-~\nÀ-ÖØ-öø-ɏ]+")  # ASCII and Latin letters, which every Unicode version classes alike
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # the pattern of byte-level tokenizers
MAX_WORDS = 800_000  # kept per worker; then it starts anew


def pieces(text: str) -> list[str]:
    """The text's pieces; each but the first had a single space before it."""
    return WORD_BREAK.split(text) if BLANK_AFTER_SPACE.search(text) else text.split(" ")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def merge_table(path: str) -> tuple[Encoding, list[int]]:
    """The merges of a tokenizer file, and the token id for each of their ranks (single bytes come first)."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    symbols = byte_symbols()
    byte_of = {symbol: byte for byte, symbol in enumerate(symbols)}
    joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for rank, token in enumerate(symbols + joined)}
    return (Encoding("merges", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}),
            [model["vocab"][token] for token in symbols + joined])


class WordIds(dict):
    """Piece of text -> its token ids as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges, self.rank_ids = merge_table(path)

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if PLAIN.fullmatch(piece):
            ids = array("I", map(self.rank_ids.__getitem__, self.merges.encode_ordinary(" " + piece))).tobytes()
        else:
            ids = self.encode(" " + piece)
        if len(self) >= MAX_WORDS:
            self.clear()
        self[piece] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        """Ids of a whole text; a text with a special token's string is left to the tokenizer."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self.encode(text)
        first, *rest = pieces(text)
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_bytes(text: Column, tokenizer: str, end_id: int) -> Column:
    """Ids of each text and then ``end_id``, as little-endian unsigned 32-bit numbers; NULL counts as empty."""
    end = array("I", [end_id]).tobytes()

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        known = word_ids(tokenizer)
        return pa.array((known.of(t.as_py()) + end for t in texts), type=pa.binary())

    return ids(text)


def token_lists(texts: pa.Array, tokenizer: str, end_id: int) -> pa.ListArray:
    """The same ids as lists of integers."""
    known, end = word_ids(tokenizer), array("I", [end_id]).tobytes()
    found = [known.of(t.as_py()) + end for t in texts]
    ends = np.cumsum([0] + [len(f) // 4 for f in found])
    return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(found), dtype="<i4"))
