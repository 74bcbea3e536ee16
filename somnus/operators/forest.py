"""A random forest for large training tables: trees grown and applied over many rows at once.

Features are cut into a few bins, so a training row takes a byte for each.
Tree nodes with many rows are split level by level: every part of the table
counts its rows by node, feature and bin, and the counts are added up. When a
node's rows fit in one task, they are sent there and the rest of its tree is
grown at once, without another pass over the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a tree node that one task grows to its leaves, about 7 MB.
TASK_ROWS = 1 << 18
#: Arrow batches that are scored together: a tree takes less time for each row of many.
SCORED_BATCHES = 8
#: ``left`` is the place of the left child, followed by the right one; 0 in a leaf. Rows with at most ``bin`` go left.
#: ``feature`` is -1 in a leaf that no split suits.
NODE = np.dtype([("feature", "i2"), ("bin", "u1"), ("depth", "u1"), ("left", "i4"), ("rows", "f8"), ("share", "f8"), ("gain", "f8")])


@dataclass(frozen=True)
class Settings:
    trees: int
    min_leaf: int
    max_depth: int
    bins: int
    seed: int

    def open(self, nodes: np.ndarray) -> np.ndarray:
        """Which leaves may be split further."""
        mixed = (nodes["share"] > 0) & (nodes["share"] < 1)
        return (nodes["left"] == 0) & (nodes["feature"] >= 0) & mixed & (nodes["rows"] >= 2 * self.min_leaf) & (nodes["depth"] < self.max_depth)

    def draws(self, tree: int, block: int, rows: int) -> np.ndarray:
        """How often each row of a block is drawn for a tree, with replacement."""
        return np.random.default_rng([self.seed, tree, block]).poisson(1.0, rows).astype(np.uint8)


def _candidates(rng: np.random.Generator, nodes: int, features: int) -> np.ndarray:
    """For each node the features it may be split by: the square root of their number, at random."""
    return rng.random((nodes, features)).argsort(axis=1)[:, : int(np.ceil(np.sqrt(features)))]


def _counts(rows: np.ndarray, drawn: np.ndarray, node: np.ndarray, candidates: np.ndarray, bins: int) -> np.ndarray:
    """Drawn rows by node, candidate feature, bin and label. The label is the last column of ``rows``."""
    nodes, tried = candidates.shape
    flat, start, weights = rows.reshape(-1), np.arange(len(rows)) * rows.shape[1], drawn.astype(np.float64)
    first = (node * 2 + rows[:, -1]) * bins
    found = np.empty((nodes, tried, bins, 2))
    for i in range(tried):
        place = flat.take(start + candidates[:, i].take(node)) + first
        found[:, i] = np.bincount(place, weights, nodes * 2 * bins).reshape(nodes, 2, bins).swapaxes(1, 2)
    return found


def _split(nodes: np.ndarray, counts: np.ndarray, candidates: np.ndarray, min_leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """``nodes`` with their best splits by Gini impurity, and two children for each node that has one."""
    total = counts[:, 0].sum(axis=1)[:, None, None]
    left = counts.cumsum(axis=2)[:, :, :-1]
    right = total - left
    left_rows, right_rows = left.sum(axis=3), right.sum(axis=3)
    fits = (left_rows >= min_leaf) & (right_rows >= min_leaf)
    purity = (left**2).sum(axis=3) / np.maximum(left_rows, 1) + (right**2).sum(axis=3) / np.maximum(right_rows, 1)
    gain = np.where(fits, purity - (total**2).sum(axis=3) / total.sum(axis=3), 0).reshape(len(nodes), -1)
    best = gain.argmax(axis=1)
    every = np.arange(len(nodes))
    tried, cut = np.divmod(best, left.shape[2])
    splits = gain[every, best] > 1e-9 * nodes["rows"]
    parents = nodes.copy()
    parents["feature"], parents["bin"], parents["gain"] = candidates[every, tried], cut, gain[every, best]
    parents["left"] = 1
    parents[~splits] = nodes[~splits]
    parents["feature"][~splits] = -1
    sides = np.stack([left[every, tried, cut], right[every, tried, cut]], axis=1)[splits].reshape(-1, 2)
    children = np.zeros(len(sides), NODE)
    children["rows"] = sides.sum(axis=1)
    children["share"] = sides[:, 1] / children["rows"]
    children["depth"] = np.repeat(nodes["depth"][splits] + 1, 2)
    return parents, children


def grow(root: np.ndarray, rows: np.ndarray, drawn: np.ndarray, settings: Settings, rng: np.random.Generator) -> np.ndarray:
    """All nodes under ``root``, itself first, from its rows: bins of the features, then the label."""
    whole, level, size, places = root.copy(), root, 1, np.zeros(1, np.int64)
    node = np.zeros(len(rows), np.int64)
    while True:
        candidates = _candidates(rng, len(level), rows.shape[1] - 1)
        parents, children = _split(level, _counts(rows, drawn, node, candidates, settings.bins), candidates, settings.min_leaf)
        splits = parents["left"] > 0
        first = np.cumsum(splits) * 2 - 2
        parents["left"] = np.where(splits, size + first, 0)
        whole = np.concatenate([whole, children])
        whole[places] = parents
        going = settings.open(children)
        if not going.any():
            return whole
        place = np.arange(len(rows)) * rows.shape[1] + parents["feature"].astype(np.int64).take(node)
        child = first.take(node) + (rows.reshape(-1).take(place) > parents["bin"].take(node))
        keep = np.flatnonzero(splits.take(node))
        keep = keep[going.take(child.take(keep))]
        rows, drawn, node = rows.take(keep, axis=0), drawn.take(keep), (np.cumsum(going) - 1).take(child.take(keep))
        level, places = children[going], size + np.flatnonzero(going)
        size += len(children)


def _graft(tree: np.ndarray, leaf: int, branch: np.ndarray) -> np.ndarray:
    """``tree`` with ``branch`` in place of a leaf."""
    moved = branch.copy()
    moved["left"] = np.where(branch["left"] > 0, branch["left"] + len(tree) - 1, 0)
    grown = np.concatenate([tree, moved[1:]])
    grown[leaf] = moved[0]
    return grown


def _upper_nodes(tree: np.ndarray, columns: np.ndarray, levels: int = 7) -> np.ndarray:
    """Where each row is after ``levels`` splits, or in a leaf before.

    Whole columns are compared, a byte for each row, which is faster than
    following each row by itself. Up to 2**7 places have a number in a byte.
    """
    left, feature, cut = (tree[name].tolist() for name in ("left", "feature", "bin"))
    places = []

    def under(node: int, level: int) -> np.ndarray:
        if not left[node] or level == levels:
            places.append(node)
            return np.uint8(len(places) - 1)
        low, high = under(left[node], level + 1), under(left[node] + 1, level + 1)
        return low ^ ((low ^ high) * (columns[feature[node]] > cut[node]).view(np.uint8))

    numbers = np.broadcast_to(under(0, 0), columns.shape[1])
    return np.array(places).take(numbers)


def _leaves(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The leaf of each row, given the bins of its features, by column."""
    leaf, flat = _upper_nodes(tree, columns), columns.reshape(-1)
    inner = tree["left"] > 0
    left, column = tree["left"].astype(np.int64), tree["feature"].astype(np.int64) * columns.shape[1]
    row = np.flatnonzero(inner.take(leaf))
    while len(row):
        node = leaf.take(row)
        leaf[row] = node = left.take(node) + (flat.take(column.take(node) + row) > tree["bin"].take(node))
        row = row[inner.take(node)]
    return leaf


def _binned(columns: list[np.ndarray], cuts: list[np.ndarray]) -> np.ndarray:
    """A byte for each row and feature: the number of cuts below its value."""
    rows = np.empty((len(columns[0]), len(columns)), np.uint8)
    for i, (values, at) in enumerate(zip(columns, cuts)):
        rows[:, i] = np.searchsorted(at, values)
    return rows


def _starts(rows: np.ndarray) -> np.ndarray:
    """Where successive equal rows begin."""
    return np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])[: len(rows)])


class Forest:
    """A fitted forest: its trees, and the values that part the bins of each feature."""

    def __init__(self, trees: list[np.ndarray], cuts: list[np.ndarray]):
        self.trees, self.cuts = trees, cuts

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    @property
    def featureImportances(self) -> np.ndarray:
        """Each feature's part in the gain of all splits, with every tree counting the same. They add up to 1."""
        gains = np.zeros(len(self.cuts))
        for tree in self.trees:
            inner = tree[tree["left"] > 0]
            if len(inner):
                gains += np.bincount(inner["feature"], inner["gain"], len(gains)) / inner["gain"].sum()
        return gains / (gains.sum() or 1)

    def probability(self, columns: list[np.ndarray]) -> np.ndarray:
        """The mean share of label 1 in the leaves of each row.

        Rolling features change slowly, so successive rows often have the same
        bins. They go down the trees once.
        """
        rows = _binned(columns, self.cuts)
        starts = _starts(rows)
        binned, total = np.ascontiguousarray(rows[starts].T), np.zeros(len(starts))
        for tree in self.trees:
            total += tree["share"].take(_leaves(tree, binned))
        return (total / len(self.trees)).repeat(np.diff(starts, append=len(rows)))

    def add_probability(self, df: DataFrame, features: list[str], out: str = "probability") -> DataFrame:
        """``df`` with the probability of label 1. ``features`` must not be null."""
        shared = df.sparkSession.sparkContext.broadcast((self.trees, self.cuts))

        @F.pandas_udf("double")
        def scored(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            forest = Forest(*shared.value)
            while together := list(islice(batches, SCORED_BATCHES)):
                yield pd.Series(forest.probability([np.concatenate(c, dtype=np.float64) for c in zip(*together)]))

        return df.withColumn(out, scored(*features))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        cuts = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(self.cuts)], "feature int, cuts array<double>")
        cuts.coalesce(1).write.mode("overwrite").parquet(path + "/cuts")
        trees = spark.createDataFrame([(i, bytearray(t.tobytes())) for i, t in enumerate(self.trees)], "tree int, nodes binary")
        trees.write.mode("overwrite").parquet(path + "/data")

    @staticmethod
    def load(path: str) -> Forest:
        spark = SparkSession.getActiveSession()
        cuts = spark.read.parquet(path + "/cuts").orderBy("feature").collect()
        trees = spark.read.parquet(path + "/data").orderBy("tree").collect()
        return Forest([np.frombuffer(t["nodes"], NODE) for t in trees], [np.array(c["cuts"]) for c in cuts])


def _cuts(train: DataFrame, features: list[str], bins: int) -> list[np.ndarray]:
    """For each feature the values that part its rows into ``bins`` bins of like size."""
    shares = [i / bins for i in range(1, bins)]
    found = train.agg(*[F.percentile_approx(F.col(f).cast("double"), shares).alias(f) for f in features]).first()
    return [np.unique(np.array(values, np.float64)) for values in found]


def _blocks(train: DataFrame, features: list[str], label: str, cuts: list[np.ndarray]) -> DataFrame:
    """The training rows as bytes, many in a ``block``: bins of the features, then the label."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for i, batch in enumerate(batches):
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            rows = np.column_stack([_binned(columns[:-1], cuts), columns[-1].astype(np.uint8)])
            yield pa.RecordBatch.from_pydict({"block": pa.array([(part << 32) + i], pa.int64()), "rows": pa.array([rows.tobytes()], pa.binary())})

    columns = [F.col(f).cast("double") for f in features]
    return train.select(*columns, F.col(label).cast("int")).mapInArrow(pack, "block long, rows binary").checkpoint()


def _read(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block, rows in zip(batch["block"].to_pylist(), batch["rows"]):
            yield block, np.frombuffer(rows.as_buffer(), np.uint8).reshape(-1, width)


def _split_large(blocks: DataFrame, trees: list[np.ndarray], large: dict[int, np.ndarray], features: int, settings: Settings) -> DataFrame:
    """``tree`` and ``nodes``: its ``large`` leaves with their best splits, then their children."""
    shared = blocks.sparkSession.sparkContext.broadcast((trees, large))

    def candidates(tree: int, leaves: np.ndarray) -> np.ndarray:
        return _candidates(np.random.default_rng([settings.seed, tree, *leaves.tolist()]), len(leaves), features)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, large = shared.value
        found = {}
        for block, rows in _read(batches, features + 1):
            columns = np.ascontiguousarray(rows.T)
            for tree, leaves in large.items():
                number = np.full(len(trees[tree]), -1)
                number[leaves] = np.arange(len(leaves))
                node, drawn = number[_leaves(trees[tree], columns)], settings.draws(tree, block, len(rows))
                keep = (node >= 0) & (drawn > 0)
                counts = _counts(rows[keep], drawn[keep], node[keep], candidates(tree, leaves), settings.bins)
                found[tree] = found[tree] + counts if tree in found else counts
        for tree, counts in found.items():
            yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "counts": pa.array([counts.tobytes()], pa.binary())})

    def split(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        trees, large = shared.value
        tree, leaves = int(key[0]), large[int(key[0])]
        tried = candidates(tree, leaves)
        counts = sum(np.frombuffer(c) for c in parts["counts"]).reshape(*tried.shape, settings.bins, 2)
        parents, children = _split(trees[tree][leaves], counts, tried, settings.min_leaf)
        return pd.DataFrame({"tree": [tree], "nodes": [np.concatenate([parents, children]).tobytes()]})

    return blocks.mapInArrow(count, "tree int, counts binary").groupBy("tree").applyInPandas(split, "tree int, nodes binary")


def _finish(blocks: DataFrame, trees: list[np.ndarray], features: int, settings: Settings) -> DataFrame:
    """``tree``, ``leaf`` and ``nodes``: what grows from every leaf that may be split."""
    shared = blocks.sparkSession.sparkContext.broadcast(trees)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in _read(batches, features + 1):
            columns = np.ascontiguousarray(rows.T)
            for number, tree in enumerate(shared.value):
                drawn, leaf = settings.draws(number, block, len(rows)), _leaves(tree, columns)
                leaves = np.flatnonzero(settings.open(tree))
                chosen = [np.flatnonzero((leaf == at) & (drawn > 0)) for at in leaves]
                packed = [np.column_stack([drawn[c], rows[c]]).tobytes() for c in chosen]
                yield pa.RecordBatch.from_pydict({"tree": pa.array([number] * len(leaves), pa.int32()), "leaf": pa.array(leaves, pa.int32()), "rows": pa.array(packed, pa.binary())})

    def finish(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        tree, leaf = int(key[0]), int(key[1])
        rows = np.frombuffer(b"".join(parts["rows"]), np.uint8).reshape(-1, features + 2)
        rng = np.random.default_rng([settings.seed, tree, leaf])
        nodes = grow(shared.value[tree][leaf : leaf + 1], np.ascontiguousarray(rows[:, 1:]), rows[:, 0], settings, rng)
        return pd.DataFrame({"tree": [tree], "leaf": [leaf], "nodes": [nodes.tobytes()]})

    # Little data, much work: small parts must not be merged.
    parts = 4 * blocks.sparkSession.sparkContext.defaultParallelism
    dealt = blocks.mapInArrow(deal, "tree int, leaf int, rows binary").repartition(parts, "tree", "leaf")
    return dealt.groupBy("tree", "leaf").applyInPandas(finish, "tree int, leaf int, nodes binary")


def _roots(blocks: DataFrame, features: int, settings: Settings) -> list[np.ndarray]:
    """Every tree as a single leaf, with its drawn rows and their share of label 1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((settings.trees, 2))
        for block, rows in _read(batches, features + 1):
            for tree in range(settings.trees):
                drawn = settings.draws(tree, block, len(rows))
                sums[tree] += drawn.sum(), drawn[rows[:, -1] == 1].sum()
        yield pa.RecordBatch.from_arrays([pa.array(range(settings.trees), pa.int32()), *map(pa.array, sums.T.copy())], ["tree", "drawn", "ones"])

    sums = blocks.mapInArrow(count, "tree int, drawn double, ones double").groupBy("tree").agg(F.sum("drawn"), F.sum("ones"))
    trees = [np.zeros(1, NODE) for _ in range(settings.trees)]
    for tree, drawn, ones in sums.collect():
        trees[tree]["rows"], trees[tree]["share"] = drawn, ones / max(drawn, 1)
    return trees


def fit_forest(train: DataFrame, features: list[str], label: str, settings: Settings, task_rows: int = TASK_ROWS) -> Forest:
    """A forest fitted to all rows of ``train``, whose ``features`` must not be null."""
    cuts = _cuts(train, features, settings.bins)
    blocks = _blocks(train, features, label, cuts)
    trees = _roots(blocks, len(features), settings)
    while True:
        open_large = [np.flatnonzero(settings.open(t) & (t["rows"] > task_rows)) for t in trees]
        large = {i: leaves for i, leaves in enumerate(open_large) if len(leaves)}
        if not large:
            break
        for number, nodes in _split_large(blocks, trees, large, len(features), settings).collect():
            found, leaves = np.frombuffer(nodes, NODE), large[number]
            parents, children = found[: len(leaves)], found[len(leaves) :].reshape(-1, 2)
            pairs = iter(children)
            for leaf, parent in zip(leaves, parents):
                branch = np.concatenate([[parent], next(pairs)]) if parent["left"] else np.array([parent])
                trees[number] = _graft(trees[number], leaf, branch)
    for number, leaf, nodes in _finish(blocks, trees, len(features), settings).collect():
        trees[number] = _graft(trees[number], leaf, np.frombuffer(nodes, NODE))
    return Forest(trees, cuts)
