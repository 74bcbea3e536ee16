"""Fill-in-the-middle: moving a document's middle to its end, cut at unit borders.

A unit is a run of ASCII letters or any other single character. Borders are
found on the UTF-8 bytes, eight at a time: arithmetic on 64-bit words marks each
byte that ends a unit, a running count of marks finds the word that holds a
border, and the border is then selected inside that word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnus.llm.words import text_parts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ONES = np.uint64(0x0101010101010101)
HIGH = ONES << np.uint64(7)


class Marks:
    """Marked bytes (their high bit is set) of 64-bit words, to be counted and selected."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.upto = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many bytes before byte ``at`` are marked."""
        part = (np.uint64(1) << (8 * (at & 7)).astype(np.uint64)) - np.uint64(1)
        return self.upto[at >> 3] + np.bitwise_count(self.words[at >> 3] & part)

    def select(self, rank: np.ndarray) -> np.ndarray:
        """The place of the marked byte with this ``rank``, from 1."""
        word = np.searchsorted(self.upto, rank) - 1
        left, marks = rank - self.upto[word], self.words[word]
        for i in range(1, 8):  # drop the marks before it
            marks = np.where(left > i, marks & (marks - np.uint64(1)), marks)
        lowest = marks & (~marks + np.uint64(1))
        return 8 * word + (np.bitwise_count(lowest - np.uint64(1)) >> 3)


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """The marks of the byte after each byte."""
    return marks >> np.uint64(8) | np.append(marks[1:], np.uint64(0)) << np.uint64(56)


def unit_marks(data: np.ndarray, ends: np.ndarray) -> tuple[Marks, Marks]:
    """Bytes that end a unit, and bytes that start a character, of texts laid end to end that end at ``ends``."""
    padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
    padded[: len(data)] = data
    words = padded.view("<u8")
    small = words & ~HIGH | ONES << np.uint64(5)
    letters = small + ONES * np.uint64(0x80 - ord("a")) & ~(small + ONES * np.uint64(0x7F - ord("z"))) & ~words & HIGH
    inside = words & ~(words << np.uint64(1)) & HIGH  # bytes 10xxxxxx go on with a character
    last = HIGH & ~_next_byte(inside) & ~(letters & _next_byte(letters))
    first = HIGH & ~inside
    for marks in (last, first):
        marks.view(np.uint8)[len(data) :] = 0
    last.view(np.uint8)[ends[ends > np.concatenate([[0], ends[:-1]])] - 1] = 0x80
    return Marks(last), Marks(first)


def draws(seed: int, keys: pa.Array) -> np.ndarray:
    """Four unsigned 32-bit numbers for each key, from the SHA-256 of ``seed:key``."""
    digests = [hashlib.sha256(f"{seed}:{k.as_py() or ''}".encode()).digest()[:16] for k in keys]
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def _arranged(texts: pa.Array, keys: pa.Array, seed: int, plain_percent: int, suffix_first_percent: int) -> list[pa.Array]:
    texts = pc.fill_null(texts, "")
    texts = pc.cast(texts, pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held is not None else np.zeros(0, np.uint8)
    starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    units, characters = unit_marks(data, ends)
    before = units.before(starts)
    n = units.before(ends) - before
    h = draws(seed, keys)
    cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
    low, high = (np.where(c > 0, units.select(np.maximum(before + c, 1)) + 1, starts) if len(data) else starts for c in cuts.T)
    marked = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}").to_numpy(zero_copy_only=False).astype(bool)
    plain = (n == 0) | marked | (h[:, 2] % 100 >= 100 - plain_percent)
    form = np.where(plain, "plain", np.where(h[:, 3] % 100 < suffix_first_percent, "spm", "psm"))
    out, whole = [], data.tobytes()
    p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))
    for kind, a, b, c, d in zip(form.tolist(), starts.tolist(), low.tolist(), high.tolist(), ends.tolist()):
        if kind == "plain":
            out.append(whole[a:d])
        elif kind == "psm":
            out.append(b"".join((p, whole[a:b], s, whole[c:d], m, whole[b:c])))
        else:
            out.append(b"".join((s, whole[c:d], p, whole[a:b], m, whole[b:c])))
    count = lambda a, b: pa.array(characters.before(b) - characters.before(a), mask=plain)
    return [pa.array(n), pa.array(form.tolist(), pa.string()), count(starts, low), count(low, high), pa.array(out, pa.binary()).cast(pa.string())]


def fill_in_middle(documents: DataFrame, seed: int, plain_percent: int = 10, suffix_first_percent: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text of each document.

    Two borders drawn by ``seed`` and key cut the text into prefix, middle and
    suffix, which follow in the order of ``form`` behind their marks: ``psm``
    (prefix, suffix, middle) or ``spm``. ``plain`` texts stay as they are, with
    null counts: ``plain_percent`` of all, empty ones and those that hold a mark.
    One row for each row of ``documents``; equal rows give equal results. A null
    text is an empty one, and a null key is drawn for like an empty string.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, 2):
                columns = _arranged(part.column(2), part.column(1), seed, plain_percent, suffix_first_percent)
                yield pa.record_batch([part.column(0), *columns], names=[key, "n", "form", "prefix_chars", "middle_chars", "output"])

    source = documents.select(F.col(key), F.col(key).cast("string").alias("_drawn"), F.col(text).alias("_text"))
    kind = documents.schema[key].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged to ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))
