"""Approximate nearest neighbours with a navigable small-world graph per shard.

A shard's vectors are in random order, and layer ``l`` of its graph holds the
first ``n / SPREAD ** l`` of them. A layer is one flat array of neighbour
numbers, ``-1`` where a node has fewer. A search goes down the layers, each
starting where the one above ended, and ends with a beam in the lowest. Whole
blocks of vectors move through a graph in step, both to search and to be
inserted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnus.llm.tables import written
from somnus.llm.vectors import BLOCK, Hits, best, blocks, search, usable

SHARD = 8192
NEIGHBOURS = 24
SPREAD = 16
BEAM = 64
STEP = 1024
#: Blocks of queries, and of shards, that one part of the work compares.
SPAN = 2


def walk(x: np.ndarray, layer: np.ndarray, q: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each row of ``q`` and their cosines, best first; -1 where there are fewer.

    ``x`` and ``q`` have unit rows. ``entries`` holds each row's first nodes.
    """
    rows = np.arange(len(q))[:, None]
    seen = np.zeros((len(q), len(layer) + 1), bool)  # the last column stands for no node
    seen[:, -1] = True
    ids, near = np.full((len(q), beam), -1), np.full((len(q), beam), -np.inf, np.float32)
    done = np.ones((len(q), beam), bool)
    new = entries
    while True:
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new = np.where(seen[rows, new], -1, new)
        seen[rows, new] = True
        cosines = np.where(new < 0, -np.inf, np.matmul(x[new], q[:, :, None])[:, :, 0])
        ids, near, done = np.hstack([ids, new]), np.hstack([near, cosines]), np.hstack([done, new < 0])
        order = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        ids, near, done = (np.take_along_axis(a, order, axis=1) for a in (ids, near, done))
        if done.all():
            return ids, near
        following = np.argsort(done, axis=1, kind="stable")[:, :4]  # the best nodes whose neighbours are still to be seen
        fresh = ~np.take_along_axis(done, following, axis=1)
        np.put_along_axis(done, following, True, axis=1)
        from_nodes = np.where(fresh, np.take_along_axis(ids, following, axis=1), -1)
        new = np.where(from_nodes[:, :, None] < 0, -1, layer[from_nodes]).reshape(len(q), -1)


def spread_out(x: np.ndarray, ids: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
    """Up to ``keep`` of each row's candidates (best first): those nearer to the row than to any chosen one, then the best others."""
    v = x[ids]
    between = np.matmul(v, v.transpose(0, 2, 1))
    chosen = np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        closest = np.where(chosen, between[:, i], -np.inf).max(axis=1)
        chosen[:, i] = (near[:, i] > closest) & (ids[:, i] >= 0) & (chosen.sum(axis=1) < keep)
    order = np.argsort(np.where(ids < 0, 2, ~chosen), axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(ids, order, axis=1)


def _insert(x: np.ndarray, layer: np.ndarray, start: int, stop: int, entries: np.ndarray) -> None:
    """Link nodes ``start`` to ``stop`` to the nodes before them and to each other, in both directions."""
    q, own = x[start:stop], np.arange(start, stop)
    among = q @ q.T
    np.fill_diagonal(among, -np.inf)
    closest = np.argsort(-among, axis=1)[:, :NEIGHBOURS]
    ids, near = closest + start, np.take_along_axis(among, closest, axis=1)
    ids[np.isinf(near)] = -1
    if start:
        found, cosines = walk(x, layer[:start], q, entries, BEAM)
        ids, near = np.hstack([found, ids]), np.hstack([cosines, near])
        order = np.argsort(-near, axis=1, kind="stable")
        ids, near = np.take_along_axis(ids, order, axis=1), np.take_along_axis(near, order, axis=1)
    picked = spread_out(x, ids, near, NEIGHBOURS)
    layer[start:stop, : picked.shape[1]] = picked
    # The way back: each named node picks anew from its neighbours and those that named it.
    at, to = np.nonzero(picked >= 0)
    named, by = picked[at, to], own[at]
    known, slot = np.nonzero(layer[:stop] >= 0)
    pairs = np.unique(np.stack([np.append(named, known), np.append(by, layer[known, slot])]), axis=1)
    pairs = pairs[:, np.isin(pairs[0], named)]
    cosines = (x[pairs[0]] * x[pairs[1]]).sum(axis=1)
    order = np.lexsort((-cosines, pairs[0]))
    pairs, cosines = pairs[:, order], cosines[order]
    nodes, first, sizes = np.unique(pairs[0], return_index=True, return_counts=True)
    place = np.arange(len(cosines)) - np.repeat(first, sizes)
    row, kept = np.repeat(np.arange(len(nodes)), sizes), place < 2 * NEIGHBOURS
    ids, near = np.full((len(nodes), 2 * NEIGHBOURS), -1), np.full((len(nodes), 2 * NEIGHBOURS), -np.inf, np.float32)
    ids[row[kept], place[kept]], near[row[kept], place[kept]] = pairs[1, kept], cosines[kept]
    for a in range(0, len(nodes), STEP):
        layer[nodes[a : a + STEP]] = spread_out(x, ids[a : a + STEP], near[a : a + STEP], NEIGHBOURS)


def descend(x: np.ndarray, layers: list[np.ndarray], q: np.ndarray) -> np.ndarray:
    """First nodes for a search below ``layers`` (lowest first)."""
    entries = np.zeros((len(q), 1), np.int64)
    for layer in reversed(layers):
        entries = walk(x, layer, q, entries, 8)[0][:, :4]
    return entries


def build(x: np.ndarray) -> list[np.ndarray]:
    """The layers of a graph over the unit rows of ``x``, lowest first."""
    sizes = [len(x)]
    while sizes[-1] > SPREAD:
        sizes.append(-(-sizes[-1] // SPREAD))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        layer = np.full((size, NEIGHBOURS), -1, np.int32)
        start, above = 0, len(layers[0]) if layers else 0
        while start < size:
            # The first step takes in all nodes of the layer above, where later searches come from.
            stop = min(size, start + (min(STEP, start) if start else max(64, above)))
            _insert(x, layer, start, stop, descend(x, layers, x[start:stop]))
            start = stop
        layers.insert(0, layer)
    return layers


def _unit(m: np.ndarray) -> np.ndarray:
    m = m / np.abs(m).max(axis=1, keepdims=True)
    return (m / np.linalg.norm(m, axis=1, keepdims=True)).astype(np.float32)


def index(classes: DataFrame, rows: int) -> DataFrame:
    """A graph for each shard of about ``SHARD`` of the ``rows`` distinct vectors (``vector``, ``members``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        vectors, members = table.column("vector").chunk(0), table.column("members").chunk(0)
        sizes = vectors.value_lengths().to_numpy()
        for dim in np.unique(sizes):
            part = pa.array(np.flatnonzero(sizes == dim))
            matrix = vectors.take(part).flatten().to_numpy().reshape(len(part), -1)
            graph = [layer.astype("<i4").tobytes() for layer in build(_unit(matrix))]
            row = [[int(dim)], [matrix.astype("<f8").tobytes()], [members.take(part).to_pylist()], [graph]]
            yield pa.record_batch([pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.binary(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.binary())))], names=["dim", "matrix", "members", "graph"])

    dealt = classes.select("vector", "members").repartition(max(1, -(-rows // SHARD)))
    return dealt.mapInArrow(run, "dim int, matrix binary, members array<array<bigint>>, graph array<binary>")


def nearest(rows: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding", job: str = "graph-search") -> DataFrame:
    """The ``k`` rows with the largest cosine found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on the column ``id``; a query never finds its
    own row. Ties go to the smaller id. Equal vectors are one node, which keeps
    the ``k + 1`` smallest ids: no query can return more of them. Vectors that
    are null, empty or zero or hold null or non-finite components take no part.
    """
    vectors = usable(rows, key, vector).where(F.exists("vector", lambda x: x != 0))
    vectors = written(vectors, job)
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    members = vectors.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("members"))
    classes = written(members, job)
    distinct, n_queries = classes.count(), vectors.where(is_query).count()
    shards = written(index(classes, distinct), job)

    def tile(q_ids: pa.Scalar, q_matrix: pa.Scalar, matrix: pa.Scalar, members: pa.Scalar, graph: pa.Scalar) -> Hits:
        queries = np.frombuffer(q_ids.as_buffer(), "<i8")
        q = np.frombuffer(q_matrix.as_buffer(), "<f8").reshape(len(queries), -1)
        m = np.frombuffer(matrix.as_buffer(), "<f8").reshape(-1, q.shape[1])
        layers = [np.frombuffer(layer.as_buffer(), "<i4").reshape(-1, NEIGHBOURS) for layer in graph.values]
        x, unit = _unit(m), _unit(q)
        lists = members.values
        starts, sizes, flat = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        hits = []
        for at in range(0, len(q), STEP):
            part = slice(at, at + STEP)
            ids = walk(x, layers[0], unit[part], descend(x, layers[1:], unit[part]), BEAM)[0][:, : 2 * k + 2]
            row, column = np.nonzero(ids >= 0)
            node = ids[row, column]
            a, b = q[part][row], m[node]
            scores = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
            slot = np.repeat(starts[node], sizes[node]) + np.arange(sizes[node].sum()) - np.repeat(np.cumsum(sizes[node]) - sizes[node], sizes[node])
            query, found = np.repeat(queries[part][row], sizes[node]), flat[slot]
            other = query != found
            hits.append(best((query[other], found[other], np.repeat(scores, sizes[node])[other]), k))
        return tuple(map(np.concatenate, zip(*hits)))

    queries = written(blocks(vectors.where(is_query), n_queries), job)
    return search(queries, shards, n_queries // BLOCK, distinct // SHARD, SPAN, k, tile, "double")
