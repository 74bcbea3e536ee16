"""Removing passages that an earlier document has, by a relative Lempel-Ziv parse.

A document is parsed into factors: stretches that stand as they are in an
earlier document, the longest first. The reference is the whole corpus. Its
index lies in blocks by hash, one for each partition, and joins bring each
document's phrases to the blocks that can hold them.

Phrases are cut where the text itself says: every window of ``window`` words is
assigned to the ``ANCHOR`` words in it with the smallest hash, and consecutive
windows with one anchor are a phrase. Equal passages are therefore cut alike,
and consecutive phrases of one reference join into a factor. Only the phrases
where a factor starts or ends differ from those of the reference. There each
window is looked up by itself, among the phrases with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.llm.tables import written
from somnus.llm.words import text_parts

ANCHOR = 16
BASE = 0x9E3779B97F4A7C15
POSITION = np.uint64((1 << 32) - 1)


def words_of(text: str | None) -> list[bytes]:
    """The text's words: runs of anything but ASCII white space."""
    return (text or "").encode("utf-8", "replace").split()


class Stretches:
    """Hashes of the words of several texts, laid end to end; the digest of any stretch follows from running sums."""

    def __init__(self, texts: pa.Array):
        words = [words_of(t.as_py()) for t in texts]
        self.counts = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.counts) - self.counts
        self.size = int(self.counts.sum())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, self.size)
        powers = lambda x: np.multiply.accumulate(np.where(np.arange(self.size + 1), np.uint64(x), np.uint64(1)))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE)[:-1], dtype=np.uint64)])
        self.unshift = powers(pow(BASE, -1, 1 << 64))

    def digest(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        x = (self.sums[start + length] - self.sums[start]) * self.unshift[start] + np.asarray(length).astype(np.uint64)
        for _ in range(2):
            x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    def phrases(self, window: int) -> tuple[np.ndarray, ...]:
        """Of each phrase: its text's index, first window, number of windows, anchor and digest."""
        windows = np.maximum(0, self.counts - window + 1)
        text = np.repeat(np.arange(len(windows)), windows)
        at = np.arange(len(text)) + np.repeat(self.starts - (np.cumsum(windows) - windows), windows)
        if not len(at):
            return text, at, at, self.sums[:0], self.sums[:0]
        width = min(ANCHOR, window)
        anchors = self.digest(np.arange(self.size - width + 1), width)
        # The place is in the low half, so that the first of equal anchors is taken.
        least = smallest_ahead(anchors & ~POSITION | np.arange(len(anchors), dtype=np.uint64), window - width + 1)
        chosen = (least[at] & POSITION).astype(np.int64)
        cut = np.flatnonzero(np.diff(chosen, prepend=-1))
        length = np.diff(np.append(cut, len(at)))
        return text[cut], at[cut], length, anchors[chosen[cut]], self.digest(at[cut], length + window - 1)


def smallest_ahead(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each element and the ``width - 1`` after it, from minima within blocks."""
    blocks = np.full((len(x) // width + 2, width), np.iinfo(x.dtype).max, x.dtype)
    blocks.reshape(-1)[: len(x)] = x
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    return np.minimum(ahead[: len(x)], behind[width - 1 : len(x) + width - 1])


def cut_phrases(source: DataFrame, window: int) -> DataFrame:
    """All phrases of ``source`` (``document``, ``variant``, ``text``), each with its place, ``anchor`` and digest."""
    names = ["document", "variant", "start", "windows", "anchor", "phrase"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, 2):
                own = Stretches(part.column(2))
                text, at, length, anchor, phrase = own.phrases(window)
                rows = pa.array(text)
                place = pa.array((at - own.starts[text]).astype(np.int32))
                yield pa.record_batch(
                    [part.column(0).take(rows), part.column(1).take(rows), place, pa.array(length.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(phrase.view(np.int64))], names=names
                )

    kind = source.schema["document"].dataType.simpleString()
    return source.mapInArrow(run, f"document {kind}, variant int, start int, windows int, anchor bigint, phrase bigint")


def single_windows(source: DataFrame, window: int) -> DataFrame:
    """Every window of the ``phrases`` (``start``, ``windows``, ``anchor``) listed beside each text."""
    names = ["document", "variant", "start", "anchor", "phrase"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, 2):
                own = Stretches(part.column(2))
                phrases = part.column(3).flatten()
                start, length, anchor = (x.to_numpy(zero_copy_only=False) for x in phrases.flatten())
                text = np.repeat(np.arange(len(part)), part.column(3).value_lengths().to_numpy())
                each = np.repeat(np.arange(len(start)), length)
                place = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(length) - length, length)
                rows = pa.array(text[each])
                digest = own.digest(own.starts[text[each]] + place, window)
                yield pa.record_batch(
                    [part.column(0).take(rows), part.column(1).take(rows), pa.array(place.astype(np.int32)), pa.array(anchor[each]), pa.array(digest.view(np.int64))], names=names
                )

    kind = source.schema["document"].dataType.simpleString()
    return source.mapInArrow(run, f"document {kind}, variant int, start int, anchor bigint, phrase bigint")


def repeated_spans(documents: DataFrame, window: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``document``, ``variant`` and the ``spans`` (``start``, ``windows``) that a smaller document has as well.

    ``variant`` is Spark's hash of the text; it tells texts of one key apart.
    Indexes are written before they are joined. A small one is then broadcast,
    and beside a large one adaptive execution splits the rows of a hot phrase.
    """
    source = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("document"), F.hash(text).alias("variant"), F.col(text).alias("text"))
    phrases = written(cut_phrases(source, window), "phrases")
    common = written(phrases.groupBy("anchor").agg(F.min("document").alias("least"), F.max("document").alias("most")).where("least < most").select("anchor"), "common-anchors")
    shared = written(phrases.join(common, "anchor"), "shared-phrases")
    index = written(shared.groupBy("anchor", "phrase").agg(F.min("document").alias("reference")), "phrase-index")
    parsed = shared.join(index, ["anchor", "phrase"])
    factors = parsed.where("reference < document").select("document", "variant", "start", "windows")
    # The first document with a phrase may share a part of it with others that have the same anchor.
    forked = written(index.groupBy("anchor").agg(F.count("*").alias("phrases")).where("phrases > 1").select("anchor"), "forked-anchors")
    edges = parsed.where("reference = document").join(forked, "anchor").groupBy("document", "variant").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("phrases"))
    windows = written(single_windows(source.join(edges, ["document", "variant"]), window), "edge-windows")
    repeated = written(windows.groupBy("anchor", "phrase").agg(F.min("document").alias("reference"), F.max("document").alias("most")).where("reference < most").drop("most"), "repeated-windows")
    single = windows.join(repeated, ["anchor", "phrase"]).where("reference < document").select("document", "variant", "start", F.lit(1).alias("windows"))
    return factors.union(single).groupBy("document", "variant").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


def drop_repeated(documents: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without words in passages of ``window`` words or more that a smaller ``key`` has, too.

    One row for each row of ``documents``, with two columns more (in place of
    any of that name): ``n_words`` before and ``n_removed``. The words that
    stay are joined by single spaces. A null text stays null and has no words.
    Rows with one key never remove anything from each other, whatever their
    texts. Those with a null key lose nothing, and nothing is removed for them.
    """

    @F.arrow_udf("struct<kept string, words bigint, removed bigint>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, counts, removed = [], [], []
        for own, gone in zip(texts, spans):
            words = words_of(own.as_py())
            stays = np.ones(len(words), bool)
            if gone.is_valid:
                start, length = (x.to_numpy() for x in gone.values.flatten())
                change = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + length + window - 1, minlength=len(words) + 1)
                stays = np.cumsum(change)[:-1] == 0
            kept.append(b" ".join(compress(words, stays.tolist())).decode() if own.is_valid else None)
            counts.append(len(words))
            removed.append(len(words) - int(stays.sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], ["kept", "words", "removed"])

    spans = repeated_spans(documents, window, key, text)
    row = F.col("row")
    joined = documents.select(F.struct("*").alias("row")).join(spans, (row[key] == F.col("document")) & (F.hash(row[text]) == F.col("variant")), "left")
    edited = joined.select("row", without(row[text], F.col("spans")).alias("edit"))
    columns = [F.col("edit.kept").alias(c) if c == text else row[c].alias(c) for c in documents.columns if c not in ("n_words", "n_removed")]
    return edited.select(*columns, F.col("edit.words").alias("n_words"), F.col("edit.removed").alias("n_removed"))
