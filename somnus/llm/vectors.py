"""Blocks of vectors, and the nearest of each query over many blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 2048
#: Parts that a search's work is cut into at most.
MOST_PARTS = 1 << 16

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]  # query ids, vector ids, scores


def usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows with an id and a vector of finite components only.

    Rows with one id count as one, with the smallest of their vectors.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~bad & (F.size(vector) > 0))
    return kept.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(F.col(vector).cast("array<double>")).alias("vector"))


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """``vectors`` (of which there are ``rows``) as matrices of about ``BLOCK`` rows: ``block``, ``dim``, ``ids``, ``matrix``.

    Vectors of different lengths are in different blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = batch.column(1).value_lengths().to_numpy(), batch.column(0).to_numpy()
            for dim in np.unique(sizes):
                own = np.flatnonzero(sizes == dim)
                for at in range(0, len(own), BLOCK):
                    part = own[at : at + BLOCK]
                    matrix = batch.column(1).take(pa.array(part)).flatten().to_numpy()
                    yield pa.record_batch([pa.array([int(dim)], pa.int32()), pa.array([ids[part].astype("<i8").tobytes()]), pa.array([matrix.astype("<f8").tobytes()])], names=["dim", "ids", "matrix"])

    packed = vectors.select("id", "vector").repartition(max(1, -(-rows // BLOCK))).mapInArrow(run, "dim int, ids binary, matrix binary")
    return packed.withColumn("block", F.monotonically_increasing_id())


def unpack(ids: pa.Scalar, matrix: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids.as_buffer(), "<i8")
    return own, np.frombuffer(matrix.as_buffer(), "<f8").reshape(len(own), -1)


def best(hits: Hits, k: int) -> Hits:
    """The ``k`` highest scores of each query, ties to the smaller vector id."""
    query, vector, score = hits
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    first = np.flatnonzero(np.concatenate([[True], query[1:] != query[:-1]])) if len(query) else np.zeros(0, int)
    rank = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
    return query[rank < k], vector[rank < k], score[rank < k]


def search(queries: DataFrame, shards: DataFrame, n_blocks: int, n_shards: int, span: int, k: int, tile: Callable[..., Hits], score_type: str) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: each query's ``k`` best over all shards.

    Every block of queries meets every shard. Both are dealt into groups of
    about ``span``, and each pair of groups is one part of the work, so the
    parts grow with queries times shards. ``tile`` gives the hits of one block in
    one shard. A task keeps the best of each query over its group's shards, and
    the groups' lists are merged by query.
    """
    query_groups, shard_groups = max(1, -(-n_blocks // span)), max(1, -(-n_shards // span))
    all_of = lambda groups: F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    group_of = lambda c, groups: F.pmod(F.xxhash64(c), F.lit(groups)).cast("int")
    own = [F.col("block"), F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"), F.col("dim").alias("q_dim")]
    dealt = queries.select(*own, group_of("block", query_groups).alias("query_group"), all_of(shard_groups).alias("shard_group"))
    met = shards.select("*", group_of("matrix", shard_groups).alias("shard_group")).select("*", all_of(query_groups).alias("query_group"))
    # A stated number of parts, as adaptive execution would join parts that are small in bytes.
    keys, parts = ["query_group", "shard_group"], min(MOST_PARTS, query_groups * shard_groups)
    pairs = dealt.repartition(parts, *keys).join(met.repartition(parts, *keys), keys).where("q_dim = dim").drop("q_dim", "dim", *keys)
    kind = pa.int64() if score_type == "bigint" else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, None
        for batch in batches:
            for row in zip(*batch.columns):
                hits = tile(*row[1:])
                if held is not None and row[0].as_py() == block:
                    held = best(tuple(map(np.concatenate, zip(held, hits))), k)
                    continue
                if held is not None:
                    yield pa.record_batch([pa.array(held[0]), pa.array(held[1]), pa.array(held[2], kind)], names=["query_id", "vec_id", "score"])
                block, held = row[0].as_py(), best(hits, k)
        if held is not None:
            yield pa.record_batch([pa.array(held[0]), pa.array(held[1]), pa.array(held[2], kind)], names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(run, f"query_id bigint, vec_id bigint, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
