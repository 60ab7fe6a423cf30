"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search moves through the text character by character. For each position
it keeps the piece that ends there on the best path to it, found among the
positions at most the longest piece back. Whenever all paths that can still
be continued pass through one boundary, the ids before it are final; they are
given out and forgotten, so a text of any length needs a small window only.

Two kinds of models are supported. With ``merges`` (byte-pair models) a step
is allowed when merging the two pieces' characters by rank gives these two
pieces again; one path fits that at every position, and it is the result of
the merges. Without it the path with the highest sum of scores wins.

Defined results: a NULL text counts as empty and has no ids; characters that
the model lacks become its byte pieces; a repeated row is encoded again; an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from crashlens.llm.shared import table, tokenizer_file
from crashlens.llm.word_ids import MAX_WORDS

SPACE = "▁"
WORD_START = re.compile(f"(?<!{SPACE}){SPACE}")
UNKNOWN_SCORE = -1e6
BEGINNING_CHARS = 16  # texts that begin alike share the search of up to so many characters


class PieceSearch:
    """Best pieces for a stream of characters, given each piece's id and score."""

    def __init__(self, pieces: dict[str, tuple[int, float]], unknown: dict[str, list[int]] | None, merges: bool):
        self.pieces, self.unknown, self.merges = pieces, unknown or {}, merges
        self.longest = max(map(len, pieces), default=1)
        sizes: dict[str, set[int]] = {}
        for piece in pieces:
            sizes.setdefault(piece[-2:], set()).add(len(piece))
        self.sizes = {ending: sorted(found | {1}) for ending, found in sizes.items()}  # last two characters -> lengths of such pieces
        self.allowed: dict[tuple[str, str], bool] = {}
        self.last_merge: dict[str, tuple[str, ...] | None] = {}
        self.beginnings: dict[str, tuple | None] = {}
        self.last_pieces: dict[str, str] = {}

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts that merging the piece's characters joins last; None if the merges never give the piece."""
        if piece not in self.last_merge:
            parts = list(piece)
            while len(parts) > 2:
                pairs = [(-self.pieces[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
                if not pairs:
                    break
                i = min(pairs)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.last_merge[piece] = tuple(parts) if len(parts) <= 2 else None
        return self.last_merge[piece]

    def may_follow(self, last: str, piece: str) -> bool:
        """Whether merging the characters of both pieces gives these two again.

        Goes back through the merges, the latest first, and looks at the parts
        that then met at the boundary: had they a better pair than the merge
        undone, it would have joined them. Of equals the left one comes first.
        ``last`` is empty where no merge can reach.
        """
        fits = self.halves(piece) is not None
        left, right, limit = last, piece, float("inf")
        while fits and last:
            joined = self.pieces.get(left + right)
            if joined is not None and -joined[1] < limit:
                fits = False
            elif len(left) == len(right) == 1:
                break
            elif len(right) == 1 or len(left) > 1 and self.pieces[left][1] < self.pieces[right][1]:
                limit, left = -self.pieces[left][1], self.halves(left)[1]
            else:
                limit, right = -self.pieces[right][1] + 0.5, self.halves(right)[0]
        if len(self.allowed) >= MAX_WORDS:
            self.allowed.clear()
        self.allowed[last, piece] = fits
        return fits

    def step_by_merges(self, text: str, low: int, end: int, best: dict) -> tuple | None:
        pieces, allowed = self.pieces, self.allowed
        for start in range(end - 1, low - 1, -1):  # only one fits, and most pieces are short
            piece = text[start:end]
            if piece in pieces and start in best:
                last = best[start][1]
                fits = allowed.get((last, piece))
                if self.may_follow(last, piece) if fits is None else fits:
                    return start, piece, 0.0
        return None

    def step_by_score(self, text: str, low: int, end: int, best: dict) -> tuple | None:
        steps = ((best[start][2] + self.pieces[text[start:end]][1], start) for start in range(low, end)
                 if start in best and text[start:end] in self.pieces)
        score, start = max(steps, default=(0.0, None))
        return None if start is None else (start, text[start:end], score)

    def stream(self, text: str) -> Iterator[str]:
        """The pieces of ``text``, given out as soon as they are final."""
        step = self.step_by_merges if self.merges else self.step_by_score
        best = {0: (0, "", 0.0)}  # position -> where the last piece of the best path to it starts, that piece, the path's score
        done, size, longest, beginnings = 0, len(text), self.longest, self.beginnings
        for end in range(1, size + 1):
            shared = done == 0 and end <= BEGINNING_CHARS and end < size
            if shared and (beginning := text[:end]) in beginnings:
                found = beginnings[beginning]
            else:
                found = step(text, max(end - longest, done), end, best)
                if found is None and text[end - 1] not in self.pieces and end - 1 in best:
                    found = end - 1, "", best[end - 1][2] + UNKNOWN_SCORE
                if shared:
                    if len(beginnings) >= MAX_WORDS:
                        beginnings.clear()
                    beginnings[beginning] = found
            if found is not None:
                best[end] = found
            if end == size or end - done >= 4 * longest:
                meeting = end if end == size else self._meeting(best, end, done)
                final, at = [], meeting
                while at > done:
                    start = best[at][0]
                    final.append(text[start:at])
                    at = start
                yield from reversed(final)
                if end < size:
                    best = {p: b for p, b in best.items() if p >= meeting}
                    done = meeting

    def _meeting(self, best: dict, end: int, done: int) -> int:
        """The last boundary on all paths that a later piece can continue."""
        paths = {p for p in range(end - self.longest + 1, end + 1) if p in best}
        while len(paths) > 1:
            last = max(paths)
            paths.remove(last)
            paths.add(max(best[last][0], done))
        return paths.pop()

    def merged_in_window(self, text: str) -> list[int]:
        """Ids by merges of a text no longer than the window, where nothing has to be given out before the end.

        The search is that of ``stream``; a position needs the one piece that can end there only.
        """
        pieces, sizes, allowed, last_pieces = self.pieces, self.sizes, self.allowed, self.last_pieces
        if len(last_pieces) >= MAX_WORDS:
            last_pieces.clear()
        size, lasts = len(text), [""]  # the last piece of the path to each position; empty after an unknown character
        for end in range(1, size + 1):
            beginning = text[:end]
            found = last_pieces.get(beginning)
            if found is None:
                for length in sizes.get(beginning[-2:], (1,)):
                    if length > end:
                        break
                    piece = beginning[-length:]
                    if piece in pieces:
                        pair = lasts[end - length], piece
                        fits = allowed.get(pair)
                        if self.may_follow(*pair) if fits is None else fits:
                            found = piece
                            break
                found = found or ""
                if end < size:
                    last_pieces[beginning] = found
            lasts.append(found)
        ids: list[int] = []
        while size:
            piece = lasts[size]
            ids[:0] = [pieces[piece][0]] if piece else self.unknown_ids(text[size - 1])
            size -= len(piece) or 1
        return ids

    def ids(self, text: str) -> list[int]:
        if self.merges and len(text) < 4 * self.longest:
            return self.merged_in_window(text)
        found = []
        for piece in self.stream(text):
            found += [self.pieces[piece][0]] if piece in self.pieces else self.unknown_ids(piece)
        return found

    def unknown_ids(self, character: str) -> list[int]:
        return [self.unknown[b] for b in character.encode()]


class PieceCodec(dict):
    """Encoder and decoder of a model file; as a mapping, word after a space -> its ids."""

    def __init__(self, path: str, merges: bool = True):
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
        pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in every if not special(i)}
        self.byte_ids = {int(model.id_to_piece(i)[3:-1], 16): i for i in every if model.is_byte(i)}
        self.search = PieceSearch(pieces, self.byte_ids, merges)
        self.normalize = model.normalize
        self.neighbours = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}
        self.endings = lru_cache(maxsize=50_000)(lambda part: array("i", self.search.ids(part)).tobytes())
        self.words_apart = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        surface = [b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
        for value, i in self.byte_ids.items():
            surface[i] = bytes([value])
        self.surface = pa.array(surface, type=pa.large_binary())
        self.added_space = model.normalize("a").startswith(SPACE)

    def __missing__(self, word: str) -> bytes:
        """Ids of a new word. No piece has the characters on both sides of a cut, so every path passes there."""
        text = SPACE + word
        cuts = [i for i, pair in enumerate(map(add, text, word), 1) if pair not in self.neighbours]
        if cuts and cuts[0] > 1:
            parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
            ids = self[text[1:cuts[0]]] + b"".join(map(self.endings, parts))
        else:
            ids = array("i", self.search.ids(text)).tobytes()
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian 32-bit numbers."""
        text = self.normalize(text or "")
        if not self.words_apart:
            return array("i", self.search.ids(text)).tobytes()
        first, *words = WORD_START.split(text) if SPACE * 2 in text else text.split(SPACE)
        return array("i", self.search.ids(first)).tobytes() + b"".join(map(self.__getitem__, words))

    def decode(self, ids: pa.Array) -> str:
        """The text of an array of ids. The pieces taken lie one after the other in memory, which is the text."""
        if not len(ids):
            return ""
        text = self.surface.take(ids).buffers()[2].to_pybytes().decode(errors="replace")
        return text[1:] if self.added_space and text.startswith(" ") else text


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_pieces(text: Column, model: str) -> Column:
    """Ids of each text as an array."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = piece_codec(model)
        found = [codec.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0] + [len(f) // 4 for f in found])
        return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(found), dtype="<i4"))

    return encode(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """The text of each array of ids."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        codec = piece_codec(model)
        return pa.array((codec.decode(ids.values) if ids.is_valid else None for ids in lists), type=pa.string())

    return decode(ids)


def run_piece_codec(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids, and whether decoding them gives its text again."""
    model = tokenizer_file("piece_bpe_32k.model")
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    encoded = table(spark, folder, "documents").select("doc_id", text).withColumn("token_ids", encode_pieces(F.col("text"), model))
    return encoded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                          (decode_pieces(F.col("token_ids"), model) == F.col("text")).alias("round_trip"))
