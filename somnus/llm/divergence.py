"""How the sources of a language differ in their use of words.

Documents are read twice. The first pass counts the documents of each term and
keeps those that enough documents have. The kept terms of a language are dealt
into shards, and each shard gets a minimal perfect hash that stores its keys. The
second pass counts the kept terms only: a task adds to a dense array of slots for
each group and shard. Hashes are broadcast up to a fixed number of bytes at once,
and a vocabulary beyond that is counted in several readings of the documents.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.llm.perfect_hash import PerfectHash
from somnus.llm.tables import written
from somnus.llm.words import text_parts

#: Terms of a shard, about.
SHARD = 1 << 14
#: Bytes of perfect hashes that are broadcast at once, about.
BROADCAST = 32 << 20
#: Counters a task holds before it passes them on.
COUNTERS = 1 << 19
#: Shares that a task compares at once: of all sources, for a part of a shard's terms.
CELLS = 1 << 16
#: Shares are counted in billionths.
SCALE = 1_000_000_000
#: ASCII letters to lower case, all other ASCII characters to spaces.
FOLDED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters and non-ASCII characters, with ASCII letters in lower case."""
    return (text or "").encode("utf-8", "replace").translate(FOLDED).split()


def shard_of(term: bytes, shards: int) -> int:
    return xxhash.xxh32_intdigest(term) % shards


def document_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``term`` and the number of ``documents`` with the term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                terms = pa.array(found.keys(), pa.binary()).cast(pa.string())
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()), terms, pa.array(found.values(), pa.int64())], names=["lang", "term", "documents"])
            counts.clear()

        for batch in batches:
            for part in text_parts(batch, 2):
                for lang, text in zip(part.column(0).to_pylist(), part.column(2)):
                    counts[lang].update(set(terms_of(text.as_py())))
                if sum(map(len, counts.values())) > COUNTERS:
                    yield from flush()
        yield from flush()

    partial = texts.mapInArrow(run, "lang string, term string, documents bigint")
    return partial.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))


def perfect_hashes(kept: DataFrame) -> DataFrame:
    """``lang``, ``shards`` (of that language), ``shard`` and its pickled ``hash``, for the terms in ``kept``."""

    def build(rows: pa.Table) -> pa.Table:
        found = PerfectHash([t.encode() for t in rows.column("term").to_pylist()])
        first = rows.slice(0, 1).select(["lang", "shards", "shard"])
        return first.append_column("hash", pa.array([pickle.dumps(found)], pa.binary()))

    @F.arrow_udf("int")
    def shard(terms: pa.Array, shards: pa.Array) -> pa.Array:
        return pa.array([shard_of(t.encode(), n) for t, n in zip(terms.to_pylist(), shards.to_pylist())], pa.int32())

    sizes = kept.groupBy("lang").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    dealt = kept.join(sizes, "lang").select("lang", "term", "shards", shard("term", "shards").alias("shard"))
    return dealt.groupBy("lang", "shard").applyInArrow(build, "lang string, shards int, shard int, hash binary")


def recount(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``shard``, ``slot``, ``term`` and ``count``: occurrences of each hashed term, where there are any."""
    names = ["lang", "source", "shard", "slot", "term", "count"]
    schema = "lang string, source string, shard int, slot int, term string, count bigint"
    size = hashes.agg(F.sum(F.octet_length("hash"))).first()[0] or 0
    rounds = -(-size // BROADCAST)
    spark, counted = texts.sparkSession, []

    def counter(held):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known: dict[str, tuple[int, dict[int, PerfectHash]]] = {}
            for lang, shards, shard, stored in held.value:
                known.setdefault(lang, (shards, {}))[1][shard] = pickle.loads(stored)
            slots: dict[tuple[str, str, int], np.ndarray] = {}

            def flush() -> Iterator[pa.RecordBatch]:
                for (lang, source, shard), counts in slots.items():
                    own = np.flatnonzero(counts)
                    terms = known[lang][1][shard].keys.take(pa.array(own)).cast(pa.large_string()).cast(pa.string())
                    same = lambda x, kind: pa.array([x] * len(own), kind)
                    yield pa.record_batch([same(lang, pa.string()), same(source, pa.string()), same(shard, pa.int32()), pa.array(own.astype(np.int32)), terms, pa.array(counts[own])], names=names)
                slots.clear()

            for batch in batches:
                for part in text_parts(batch, 2):
                    found: dict[tuple[str, str], Counter] = defaultdict(Counter)
                    for lang, source, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
                        if lang in known:
                            found[lang, source].update(terms_of(text.as_py()))
                    for (lang, source), terms in found.items():
                        shards, own = known[lang]
                        dealt: dict[int, list[bytes]] = defaultdict(list)
                        for term in terms:
                            dealt[shard_of(term, shards) if shards > 1 else 0].append(term)
                        for shard in dealt.keys() & own.keys():
                            at = own[shard].slots(dealt[shard])
                            if (lang, source, shard) not in slots:
                                slots[lang, source, shard] = np.zeros(len(own[shard].keys), np.int64)
                            occurred = np.fromiter(map(terms.__getitem__, dealt[shard]), np.int64, len(at))
                            slots[lang, source, shard][at[at >= 0]] += occurred[at >= 0]
                    if sum(map(len, slots.values())) > 8 * COUNTERS:
                        yield from flush()
            yield from flush()

        return run

    for i in range(rounds):
        own = hashes.where(F.pmod(F.xxhash64("lang", "shard"), F.lit(rounds)) == i)
        held = spark.sparkContext.broadcast([tuple(r) for r in own.select("lang", "shards", "shard", "hash").toLocalIterator()])
        counted.append(texts.mapInArrow(counter(held), schema))
    partial = reduce(DataFrame.union, counted) if counted else spark.createDataFrame([], schema)
    return partial.groupBy(*names[:-1]).agg(F.sum("count").alias("count"))


def _share(count, total, terms):
    """A smoothed share in billionths, from 1, in exact arithmetic."""
    top = (count + F.lit(5)).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", top, (total + 5 * terms).cast("decimal(20,0)"))


def _source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``: the summed differences of their shares.

    Every kept term occurs in some source, so the terms of a part of a shard are
    those counted there. A part has so few that its table of all sources stays small.
    """
    sources = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    parts = counts.join(sources, "lang").withColumn("part", F.floor(F.col("slot") / F.greatest(F.lit(1), F.lit(CELLS) / F.col("sources"))))
    absent = parts.select("lang", "shard", "part").distinct().join(groups, "lang").select("lang", "shard", "part", "source", F.lit(-1).alias("slot"), F.col("absent").alias("p"))
    filled = parts.select("lang", "shard", "part", "source", "slot", "p").union(absent)

    def distances(rows: pa.Table) -> pa.Table:
        lang, names = rows.column("lang")[0].as_py(), rows.column("source").combine_chunks().dictionary_encode()
        source, slot, p = names.indices.to_numpy(), rows.column("slot").to_numpy(), rows.column("p").to_numpy()
        none = slot < 0
        base = np.zeros(len(names.dictionary), np.int64)
        base[source[none]] = p[none]
        used, at = np.unique(slot[~none], return_inverse=True)
        shares = np.repeat(base[:, None], len(used), axis=1)
        shares[source[~none], at] = p[~none]
        apart = np.stack([np.abs(shares - own).sum(axis=1) for own in shares])
        a, b = np.nonzero(~np.eye(len(base), dtype=bool))
        columns = [pa.array([lang] * len(a), pa.string()), names.dictionary.take(pa.array(a)), names.dictionary.take(pa.array(b)), pa.array(apart[a, b])]
        return pa.table(columns, names=["lang", "source", "item", "value"])

    partial = filled.groupBy("lang", "shard", "part").applyInArrow(distances, "lang string, source string, item string, value bigint")
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(documents: DataFrame, min_documents: int = 30, top: int = 50, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """How far apart the sources of each language are, and the terms each one overuses.

    Rows are ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. Part
    ``pair`` has a row for each other source (``item``) of the language, with the
    summed differences of their shares over all kept terms. Part ``term`` has the
    ``top`` terms whose share is furthest above the language's. Kept are terms
    that ``min_documents`` rows of the language have. Shares are smoothed by 5
    and counted in billionths. Nulls count as empty strings, and repeated rows
    as documents of their own. A source without any term still has its rows.
    """
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    kept = written(document_counts(texts).where(F.col("documents") >= min_documents).select("lang", "term"), "kept-terms")
    counts = written(recount(texts, written(perfect_hashes(kept), "term-hashes")), "term-counts")
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    groups = texts.select("lang", "source").distinct().join(sizes, "lang", "left").join(totals, ["lang", "source"], "left").select("lang", "source", zero("terms"), zero("total"))
    groups = written(groups.withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))), "term-groups")
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("count"), F.col("total"), F.col("terms")))

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item")
    pairs = pairs.join(_source_distances(shares.select("lang", "shard", "slot", "source", "p"), groups), ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", zero("value"))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = counts.groupBy("lang", "shard", "slot").agg(F.sum("count").alias("count")).join(whole, "lang")
    usual = usual.select("lang", "shard", "slot", _share(F.col("count"), F.col("total"), F.col("terms")).alias("q"))
    over = shares.join(usual, ["lang", "shard", "slot"]).where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(over.withColumn("rank", rank).where(F.col("rank") <= top))
