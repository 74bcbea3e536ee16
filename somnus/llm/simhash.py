"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints within a few bits of each other are found by the generalised
pigeonhole principle. The 64 bits are dealt into partitions, correlated bits
together, and partition ``i`` gets a threshold ``t_i`` with ``sum(t_i + 1) ==
distance + 1``. Two fingerprints within the distance then differ in at most
``t_i`` bits in some partition, whatever the data. Dynamic programming picks
the partitions and thresholds with the fewest estimated candidates. Candidates
are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.llm.components import connected_components
from somnus.llm.tables import written

#: About how many fingerprints are read to estimate candidate counts. The estimate only steers the cost.
SAMPLE = 4096
#: Fingerprints of one bucket that are compared in one task; larger buckets are dealt out as pairs of tiles.
TILE = 4096
#: Cost of comparing a pair, with a row sent through a shuffle as 1.
PAIR_COST = 0.003


def fingerprint(text: str | None, shingle: int) -> int:
    """The majority bits of the XXH64 hashes of a text's word shingles; zero without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = min(shingle, len(words))
    slices = map(slice, [0, *ends[:-n].tolist()], (ends[n - 1 :] - 1).tolist())
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(joined.__getitem__, slices)), "<u8", len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(documents: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (64 bits as a long) of each whole text, one row for each row of ``documents``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], names=[key, "fingerprint"])

    source = documents.select(key, text)
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, fingerprint bigint")


def group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 columns of ``bits`` in groups of nearly equal size, each grown by its most correlated bit."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    related = np.abs(centred.T @ centred / np.outer(spread, spread))
    left, groups = list(range(64)), []
    for i in range(parts):
        group = [left.pop(0)]
        while len(group) < (64 - i - 1) // parts + 1:
            group.append(left.pop(int(np.argmax(related[np.ix_(left, group)].sum(axis=1)))))
        groups.append(group)
    return groups


def allocate(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """Thresholds with ``sum(t + 1) == budget`` and the lowest sum of ``costs[partition][t]``; -1 leaves one out."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        after: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for t in range(-1, budget - used):
                option = (total + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                if used + t + 1 not in after or option < after[used + t + 1]:
                    after[used + t + 1] = option
        best = after
    return best[budget]


def pairs_within(bits: np.ndarray, distance: int) -> np.ndarray:
    """How many ordered pairs of rows differ in 0, 1, ... ``distance`` bits, each row with itself included."""
    near = np.zeros(distance + 1, np.int64)
    ones = bits.sum(axis=1)
    for at in range(0, len(bits), 256):  # all pairs at once would take hundreds of MB
        part = bits[at : at + 256]
        apart = ones[at : at + 256, None] + ones - 2 * (part @ bits.T)
        near += np.bincount(apart.astype(np.int64).ravel(), minlength=distance + 1)[: distance + 1]
    return near


def plan(sample: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """Partitions (their bits) and thresholds for ``rows`` fingerprints like those in ``sample``."""
    bits = np.unpackbits(sample.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
    options = []
    for parts in range(1, distance + 3):
        groups = group_bits(bits, parts)
        costs = []
        for group in groups:
            b = bits[:, group]
            near = pairs_within(b, distance)
            near[0] -= len(b)
            share = (np.cumsum(near) + 1) / max(1, len(b) * (len(b) - 1))
            variants = np.cumsum([comb(len(group), t) for t in range(distance + 1)])
            costs.append((variants * rows + PAIR_COST * share * variants * rows**2 / 2).tolist())
        total, thresholds = allocate(costs, distance + 1)
        options.append((total, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(options)[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _forest(x: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint of a large bucket, the index of its component's first one."""
    label = np.arange(len(x))
    while True:
        new = label.copy()
        for at in range(0, len(x), 256):
            near = np.bitwise_count(x[at : at + 256, None] ^ x[None, :]) <= distance
            new[at : at + 256] = np.where(near, label[None, :], len(x)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(bucket: np.ndarray, x: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect, in each bucket, all fingerprints within the distance. Equal buckets are adjacent."""
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    sizes = np.diff(np.append(starts, len(x)))
    small = np.repeat(sizes <= 32, sizes)
    for lag in range(1, min(32, int(sizes.max()))):
        i = np.flatnonzero((bucket[lag:] == bucket[:-lag]) & small[lag:])
        i = i[np.bitwise_count(x[i] ^ x[i + lag]) <= distance]
        yield x[i], x[i + lag]
    for start, size in zip(starts[sizes > 32].tolist(), sizes[sizes > 32].tolist()):
        own = x[start : start + size]
        yield own, own[_forest(own, distance)]


def near_links(distinct: DataFrame, distance: int, job: str = "simhash") -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints; they connect all that lie within ``distance`` bits.

    Of a large bucket's links only enough to connect it are returned, so the
    result doesn't grow with the square of a group of copies.
    """
    rows = distinct.count()
    if rows < 2:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("false")
    highest = min((1 << 63) - 1, (SAMPLE << 64) // rows - (1 << 63))  # this share of all hashes lies below it
    sample = np.array([r[0] for r in distinct.where(F.xxhash64("fingerprint") <= highest).collect()], np.int64)
    keys = []
    for part, (bits, threshold) in enumerate(plan(sample, rows, distance)):
        own = F.col("fingerprint").bitwiseAND(F.lit(_signed(bits)))
        flips = [_signed(c) for t in range(threshold + 1) for c in combinations(bits, t)]
        keys += [F.struct(F.lit(part).alias("part"), own.bitwiseXOR(F.lit(flip)).alias("value")) for flip in flips]
    probes = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    large = probes.groupBy("bucket").count().where(F.col("count") > TILE).select("bucket", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1))
    tiled = probes.join(large, "bucket", "left").select("fingerprint", "bucket", tile.alias("tile"), other.alias("other"))
    dealt = tiled.select(F.xxhash64("bucket", F.least("tile", "other"), F.greatest("tile", "other")).alias("bucket"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = x = np.zeros(0, np.int64)

        def found(upto: int) -> Iterator[pa.RecordBatch]:
            for a, b in _links(bucket[:upto], x[:upto], distance) if upto else ():
                keep = a != b
                if keep.any():
                    yield pa.record_batch([pa.array(a[keep]), pa.array(b[keep])], names=["a", "b"])

        for batch in batches:
            bucket = np.concatenate([bucket, batch.column(0).to_numpy()])
            x = np.concatenate([x, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0  # the last bucket may go on
            yield from found(whole)
            bucket, x = bucket[whole:], x[whole:]
        yield from found(len(x))

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle: int, distance: int, key: str = "doc_id", text: str = "text", job: str = "simhash") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``: the smallest key reachable over fingerprints within ``distance`` bits.

    One row for each row of ``documents``. Texts without words share the
    fingerprint zero. Copies are linked through their common fingerprint and
    never paired. ``component_id`` is null where all keys of a component are.
    """
    printed = written(fingerprints(documents, shingle, key, text), job)
    classes = written(printed.groupBy("fingerprint").agg(F.min(key).alias("least")), job)
    members = connected_components(near_links(classes.select("fingerprint"), distance, job), job)
    labelled = classes.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    named = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select(key, "fingerprint", "component_id")
