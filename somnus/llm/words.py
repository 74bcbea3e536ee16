"""Work on the distinct words of a batch of texts instead of on every word.

Texts are cut at single spaces and each distinct word is handled once per
worker. Results are put back in text order with array operations, so the cost
per running word is a table lookup. This suits any function of a text that is
the concatenation of a function of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A word that is empty or starts with white space follows a run of white space, which belongs together.
AFTER_RUN = "^(?:$|[\\t-\\r\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}])"

Memo = TypeVar("Memo")


@lru_cache(maxsize=1)
def worker_memo(make: Callable[..., Memo], *args) -> Memo:
    """What ``make(*args)`` returns, kept until this worker is asked for another memo.

    Workers outlive a stage. With one memo at a time, what an operator has
    remembered doesn't take memory from the operators after it.
    """
    return make(*args)


def text_parts(batch: pa.RecordBatch, column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """A batch's rows in parts of about ``size`` bytes of text each; a longer text is a part of its own.

    Spark fills a batch with up to 64 MB, and work on words takes many times
    the text's own memory.
    """
    before = np.cumsum(np.concatenate([[0], pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()]), dtype=np.int64)
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(before, before[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


#: Words whose integers are put in text order at once.
WORDS_AT_ONCE = 1 << 18


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[starts[i] : starts[i] + lengths[i]]``, one after the other."""
    out = np.empty(int(lengths.sum(dtype=np.int64)), flat.dtype)
    done = 0
    for at in range(0, len(starts), WORDS_AT_ONCE):
        first, size = starts[at : at + WORDS_AT_ONCE], lengths[at : at + WORDS_AT_ONCE]
        ends = np.cumsum(size, dtype=np.int64)
        total = int(ends[-1])
        out[done : done + total] = flat[np.repeat(first - (ends - size), size) + np.arange(total)]
        done += total
    return out


class WordTable:
    """A worker's store of ``word -> integers``, filled by ``encode`` for words it hasn't seen.

    Words that a batch holds once are mostly never seen again. Their integers
    lie behind those of the lasting words until the next batch overwrites
    them. The table is emptied when it holds more than ``limit`` lasting words.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], limit: int = 500_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.starts, self.lengths = np.zeros(1024, np.int64), np.zeros(1024, np.int32)
        self.flat = np.zeros(4096, np.uint32)
        self.size = self.used = self.lasting = 0

    def new_batch(self) -> None:
        """Forget what wasn't to last."""
        if len(self.rows) > self.limit:
            self.clear()
        self.size, self.used = len(self.rows), self.lasting

    def _room(self, rows: int, ids: int) -> None:
        if rows > len(self.starts):
            more = max(rows, len(self.starts) * 3 // 2) - len(self.starts)
            self.starts = np.concatenate([self.starts, np.zeros(more, np.int64)])
            self.lengths = np.concatenate([self.lengths, np.zeros(more, np.int32)])
        if ids > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros(max(ids, len(self.flat) * 3 // 2) - len(self.flat), np.uint32)])

    def _add(self, words: list[str]) -> np.ndarray:
        """New rows for ``words``."""
        before = self.size
        for at in range(0, len(words), 50_000):
            found = self.encode(words[at : at + 50_000])
            lengths = np.fromiter(map(len, found), np.int32, len(found))
            total, last = int(lengths.sum()), self.size + len(found)
            self._room(last, self.used + total)
            self.lengths[self.size : last] = lengths
            self.starts[self.size : last] = self.used + np.cumsum(lengths) - lengths
            self.flat[self.used : self.used + total] = np.fromiter((i for ids in found for i in ids), np.uint32, total)
            self.size, self.used = last, self.used + total
        return np.arange(before, self.size, dtype=np.int32)

    def lookup(self, words: list[str], lasts: np.ndarray) -> np.ndarray:
        """The row of each of the distinct ``words``, the first of a batch. Those where ``lasts`` is true are remembered."""
        rows = np.fromiter((self.rows.get(w, -1) for w in words), np.int32, len(words))
        for remember in (True, False):
            new = np.flatnonzero((rows < 0) & (lasts == remember))
            added = [words[i] for i in new]
            rows[new] = self._add(added)
            if remember:
                self.rows.update(zip(added, rows[new].tolist()))
                self.lasting = self.used
        return rows

    def lookup_once(self, words: list[str]) -> np.ndarray:
        """The row of each word, for this batch only."""
        distinct = dict.fromkeys(words)
        distinct = dict(zip(distinct, self._add(list(distinct)).tolist()))
        return np.fromiter(map(distinct.__getitem__, words), np.int32, len(words))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and where each text's words start (one more entry than texts)."""
    lists = pc.split_pattern(texts, " ")
    offsets = lists.offsets.to_numpy()
    return lists.values.slice(offsets[0], offsets[-1] - offsets[0]), (offsets - offsets[0]).astype(np.int64)


def encode_texts(texts: pa.Array, table: WordTable, space_joins_next: bool) -> tuple[np.ndarray, np.ndarray]:
    """Integers of whole texts, end to end, and where each text's start (one more entry than texts).

    A null text is an empty one. ``space_joins_next``: a space belongs to the
    word after it, as in byte-level vocabularies; texts with runs of white
    space are then encoded whole. Otherwise white space has no integers of
    its own.
    """
    table.new_batch()
    texts = pc.fill_null(texts, "")
    words, offsets = split_words(texts if space_joins_next else pc.replace_substring(texts, "\n", " "))
    distinct = words.dictionary_encode()
    known = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
    places = distinct.indices.to_numpy()
    repeated = np.bincount(places, minlength=len(known)) > 1
    rows = table.lookup([" " + w for w in known] if space_joins_next else known, repeated)[places]
    lengths = table.lengths[rows]
    if space_joins_next and len(texts):
        first = offsets[:-1]
        in_run = pc.match_substring_regex(distinct.dictionary, AFTER_RUN).to_numpy(zero_copy_only=False)[places]
        in_run[first] = False
        whole = np.logical_or.reduceat(in_run, first)
        rows[first] = table.lookup_once(words.take(pa.array(first)).to_pylist())
        rows[first[whole]] = table.lookup_once(texts.filter(pa.array(whole)).to_pylist())
        lengths[np.repeat(whole, np.diff(offsets))] = 0
        lengths[first] = table.lengths[rows[first]]
    del words, distinct, known, places
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])[offsets]
    return gather(table.flat, table.starts[rows], lengths), ends
