"""Language identification by rank-order profiles of letter n-grams.

A profile is a language's most frequent n-grams in order. A document's own most
frequent n-grams are looked up in each profile; the sum of the differences
in rank is its out-of-place distance, and the nearest profile names the
language. An n-gram that a profile lacks counts as far out of place as can be.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.llm.words import WordTable, encode_texts, worker_memo

PROFILE = 400
#: n-grams of a document that are compared.
DOCUMENT = 300
#: Texts of a language that its profile is made from.
TEXTS_PER_LANGUAGE = 2_000
UNKNOWN = "und"

_WORDS = regex.compile(r"\p{L}+").findall
#: Texts whose n-grams are held at once.
TEXTS = 256


def grams(piece: str) -> list[int]:
    """The 1 to 3 letter n-grams of a piece of text as 32-bit hashes, each word with its ends marked."""
    found: list[str] = []
    for word in _WORDS(piece.lower()):
        marked = f"_{word}_"
        found += [*word, *map("".join, zip(marked, marked[1:])), *map("".join, zip(marked, marked[1:], marked[2:]))]
    return [zlib.crc32(g.encode()) for g in found]


def _table() -> WordTable:
    return WordTable(lambda words: list(map(grams, words)), limit=200_000)


def text_grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """All n-grams of each whole text; none for a null one."""
    for at in range(0, len(texts), TEXTS):
        ids, starts = encode_texts(texts.slice(at, TEXTS), worker_memo(_table), space_joins_next=False)
        yield from (ids[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()))


def most_frequent(ids: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, the most frequent first, ties to the smaller hash."""
    found, counts = np.unique(ids, return_counts=True)
    order = counts << 32 | (2**32 - 1 - found.astype(np.int64))
    if len(order) > size:
        order = np.partition(order, -size)[-size:]
    return 2**32 - 1 - (np.sort(order)[::-1] & 2**32 - 1)


@dataclass(frozen=True)
class LanguageProfiles:
    languages: list[str]
    grams: np.ndarray  # of all profiles, ascending
    ranks: np.ndarray  # rank in each language's profile, -1 where it has none; the last row is that of no n-gram

    def identify(self, ids: np.ndarray) -> tuple[str, float]:
        """The language of a text's n-grams and a score: 1 at distance 0 from its profile, 0 if none is in it."""
        if not len(ids) or not self.languages:
            return UNKNOWN, 0.0
        own = most_frequent(ids, DOCUMENT)
        row = np.searchsorted(self.grams, own)
        found = self.ranks[np.where(self.grams[np.minimum(row, len(self.grams) - 1)] == own, row, -1)]
        apart = np.where(found < 0, PROFILE, np.abs(found - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (PROFILE * len(own)))


def learn(texts: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageProfiles:
    """Profiles of all languages in ``lang`` (nulls aside) from about ``texts_per_language`` texts each.

    The texts are drawn by a hash of the key, or of the text where the key is
    null, so repeated runs agree. Repeated rows are drawn together.
    """
    known = texts.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    shares = known.groupBy("lang").agg((texts_per_language / F.count("*")).alias("share"))  # a row for each language
    draw = F.when(F.col("key").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("key"))
    drawn = known.join(F.broadcast(shares), "lang").where(F.pmod(draw, F.lit(1 << 31)) / (1 << 31) < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                own: dict[str, list[np.ndarray]] = {}
                for language, ids in zip(part.column(0).to_pylist(), text_grams(part.column(1))):
                    own.setdefault(language, []).append(ids)
                for language, lists in own.items():
                    found, counts = np.unique(np.concatenate(lists), return_counts=True)
                    yield pa.record_batch([pa.array([language] * len(found), pa.string()), pa.array(found, pa.int64()), pa.array(counts)], names=["lang", "gram", "n"])

    totals = drawn.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    rows = totals.withColumn("rank", order).where(F.col("rank") < PROFILE).collect()
    languages = sorted({r["lang"] for r in rows})
    known_grams = np.array(sorted({r["gram"] for r in rows}), np.int64)
    ranks = np.full((len(known_grams) + 1, len(languages)), -1)
    for r in rows:
        ranks[np.searchsorted(known_grams, r["gram"]), languages.index(r["lang"])] = r["rank"]
    return LanguageProfiles(languages, known_grams, ranks)


def identifier(profiles: LanguageProfiles):
    """A column function: ``lang_pred`` and ``score`` of each whole text. Texts without letters are ``und`` with score 0."""

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = list(map(profiles.identify, text_grams(texts)))
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())], ["lang_pred", "score"])

    return identify
