"""Packing documents into fixed token windows with minimum bin slack.

A document gives its full windows first. What remains of it, shorter than a
window, goes into a pool. A window takes the longest remainder of the pool and
the set of others whose lengths come closest to filling it: a subset-sum
table, held as the bits of one integer, tells the reachable sums, and walking
it back gives how many remainders of each length to take. The same set is laid
as often as the pool allows. Where no set fills the window, a remainder is cut
at its end.

Each task packs its own documents as they come, so nothing is shuffled, and
less than one window of tokens waits in the pool between batches. A task's
last, partial window becomes sequences whose lengths are powers of two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from somnus.llm.tokenizers_library import word_table
from somnus.llm.words import encode_texts

WINDOW = 4096


class Piece(NamedTuple):
    """A run of one document's token ids."""

    document: Any
    start: int
    ids: np.ndarray
    document_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many items of each length to take so that their sum is as near ``capacity`` as it can be, not above.

    ``counts``: how many items of each length there are.
    """
    within = (1 << capacity + 1) - 1
    reachable, steps = 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length], capacity // length)
        times = 1
        while left and not reachable >> capacity:
            take = min(times, left)
            steps.append((length, take, reachable))
            reachable |= reachable << length * take & within
            left -= take
            times *= 2
    total, taken = reachable.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += take
            total -= length * take
    return dict(taken)


def fill_windows(pool: dict[int, list[Piece]], window: int) -> Iterator[list[Piece]]:
    """Full windows from the pieces in ``pool`` (by length), until fewer ids than a window are left there."""
    total = sum(length * len(pieces) for length, pieces in pool.items())
    while total >= window:
        longest = max(pool)
        counts = {length: len(pieces) for length, pieces in pool.items()}
        counts[longest] -= 1
        chosen = best_fill(counts, window - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        slack = window - sum(length * n for length, n in chosen.items())
        for _ in range(1 if slack else min(len(pool[length]) // n for length, n in chosen.items())):
            laid = [pool[length].pop() for length, n in chosen.items() for _ in range(n)]
            if slack:
                donor = max(length for length, pieces in pool.items() if pieces)
                head, tail = pool[donor].pop().cut(slack)
                laid.append(head)
                pool[len(tail.ids)].append(tail)
            total -= window
            yield laid
        for length in [length for length, pieces in pool.items() if not pieces]:
            del pool[length]


def power_of_two_sequences(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces in sequences of falling powers of two, cut where one is full."""
    left = sum(len(p.ids) for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = size = 1 << left.bit_length() - 1
        laid = []
        while room:
            piece = pieces.pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            laid.append(piece)
            room -= len(piece.ids)
        left -= size
        yield laid


def pack(documents: DataFrame, definition: str, end_id: int, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Pieces of all documents laid into sequences of at most ``window`` tokens.

    ``definition`` is the text of a ``tokenizers`` file whose words don't
    depend on the white space between them; ``end_id`` ends each document.
    Columns: ``key``, ``start`` (the document's ids before the piece),
    ``ids`` (little-endian unsigned 32-bit), ``length``, ``doc_tokens``,
    ``sequence_id`` (unique, with gaps), ``offset`` (of the piece in its sequence).
    A null or empty text is a document of ``end_id`` alone. Repeated rows are
    documents of their own.
    """
    source = documents.select(key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(definition)
        sequence = TaskContext.get().partitionId() << 40
        pool: dict[int, list[Piece]] = defaultdict(list)
        kind = None

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            columns: tuple[list, ...] = ([], [], [], [], [], [], [])
            for laid in sequences:
                offset = 0
                for p in laid:
                    for column, value in zip(columns, (p.document, p.start, p.ids.tobytes(), len(p.ids), p.document_tokens, sequence, offset)):
                        column.append(value)
                    offset += len(p.ids)
                sequence += 1
                if len(columns[0]) >= 4096:
                    yield batch_of(columns)
                    for column in columns:
                        column.clear()
            if columns[0]:
                yield batch_of(columns)

        def batch_of(columns: tuple[list, ...]) -> pa.RecordBatch:
            kinds = (kind, pa.int64(), pa.binary(), *[pa.int64()] * 4)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=[key, "start", "ids", "length", "doc_tokens", "sequence_id", "offset"])

        def sequences(batch: pa.RecordBatch) -> Iterator[list[Piece]]:
            ids, starts = encode_texts(batch.column(1), table, space_joins_next=False)
            ids = ids.astype("<u4", copy=False)
            for document, a, b in zip(batch.column(0).to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                whole = Piece(document, 0, np.append(ids[a:b], np.uint32(end_id)), b - a + 1)
                while len(whole.ids) >= window:
                    head, whole = whole.cut(window)
                    yield [head]
                if len(whole.ids):
                    pool[len(whole.ids)].append(whole)
            yield from fill_windows(pool, window)

        for batch in batches:
            kind = batch.column(0).type
            yield from rows(sequences(batch))
        if pool:
            yield from rows(power_of_two_sequences([p for pieces in pool.values() for p in pieces]))

    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, start bigint, ids binary, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint")
