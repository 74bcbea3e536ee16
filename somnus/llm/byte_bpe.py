"""Byte-level BPE encoding and decoding in linear time.

A piece of text is encoded by taking the longest token at each position and
backtracking when it can't stand beside its predecessor. Two tokens can stand
side by side if merging their joined bytes by rank gives these two tokens
again. A sequence whose neighbours all can is the one that rank-ordered
merging makes. The answers for pairs are memoised, and a position that led
nowhere is never tried again, so the time is linear in the piece.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from somnus.llm.words import WordTable, encode_texts, text_parts, worker_memo

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Memo(dict):
    """What ``make`` returned for each key, emptied when it holds more than ``limit``."""

    def __init__(self, make: Callable, limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        found = self[key] = self.make(key)
        return found


def token_bytes(rank_lines: bytes) -> dict[int, bytes]:
    """The bytes of each token id."""
    return {int(r): base64.b64decode(t) for t, r in map(bytes.split, rank_lines.splitlines()) if t}


class ByteBpe:
    """Encoder and decoder for the tokens of a rank file (one ``base64 rank`` pair a line)."""

    PAIRS = 1_000_000  # memoised pairs before the memo is emptied

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        self.tokens = token_bytes(rank_lines)
        self.ranks = {t: r for r, t in self.tokens.items()}
        self.split = regex.compile(pattern).findall
        # Reversed bytes as Latin-1 characters: a match that ends at a character of the reversed
        # piece starts at that byte of the piece, and the longest match is reported first.
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token[::-1].decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.compatible = Memo(self._compatible, self.PAIRS)
        self.shorter = Memo(self._shorter, len(self.ranks) + 1)

    def merged(self, piece: bytes) -> list[bytes]:
        """Plain rank-ordered merging, for the short joins of two tokens."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not ranked:
                break
            _, i = min(ranked)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _compatible(self, pair: tuple[int, int]) -> bool:
        a, b = self.tokens[pair[0]], self.tokens[pair[1]]
        return self.merged(a + b) == [a, b]

    def _shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        t = self.tokens[token]
        return next((self.ranks[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ranks), None)

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        size = len(piece)
        longest: list[int | None] = [None] * size
        for end, token in self.automaton.iter(piece[::-1].decode("latin-1")):
            if longest[size - 1 - end] is None:
                longest[size - 1 - end] = token
        out: list[int] = []
        dead = bytearray(size + 1)
        at, token = 0, longest[0] if size else None
        while at < size:
            if token is None:  # nothing fits here: give up this position and shorten the token before
                dead[at] = 1
                token = out.pop()
                at -= len(self.tokens[token])
            end = at + len(self.tokens[token])
            if not dead[end] and (not out or self.compatible[out[-1], token]):
                out.append(token)
                at = end
                token = longest[at] if at < size else None
            else:
                token = self.shorter[token]
        return out

    def encode(self, text: str) -> list[int]:
        return [i for piece in self.split(text) for i in self.encode_piece(piece.encode("utf-8", "replace"))]


def _word_table(rank_lines: bytes, pattern: str) -> WordTable:
    bpe = ByteBpe(rank_lines, pattern)
    return WordTable(lambda words: list(map(bpe.encode, words)))


def rank_lines(path: str) -> bytes:
    """A rank file's content: one vocabulary, which travels to the executors with the tasks."""
    return Path(path).read_bytes()


def encode(documents: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``key`` and ``ids`` of each whole text: token ids as little-endian unsigned 32-bit integers.

    One row for each row of ``documents``, repeated rows included. A null or
    empty text has no ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_memo(_word_table, ranks, pattern)
        for batch in batches:
            for part in text_parts(batch, 1):
                ids, starts = encode_texts(part.column(1), table, space_joins_next=True)
                flat = ids.astype("<u4", copy=False).tobytes()
                rows = [flat[a:b] for a, b in zip((4 * starts[:-1]).tolist(), (4 * starts[1:]).tolist())]
                yield pa.record_batch([part.column(0), pa.array(rows, pa.binary())], names=[key, "ids"])

    source = documents.select(key, text)
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, ranks: bytes, key: str = "doc_id") -> DataFrame:
    """``encoded`` (``key``, ``ids``) with the ``decoded`` bytes of each row; null ids decode to no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = worker_memo(token_bytes, ranks).__getitem__
        for batch in batches:
            for part in text_parts(batch, 1):
                texts = [b"".join(map(token, np.frombuffer(x.as_buffer() or b"", "<u4").tolist())) if x.is_valid else b"" for x in part.column(1)]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.binary())], names=[key, "ids", "decoded"])

    source = encoded.select(key, "ids")
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, ids binary, decoded binary")
