"""Exact search for the highest inner products, by tiled matrix products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnus.llm.tables import written
from somnus.llm.vectors import BLOCK, Hits, blocks, search, unpack, usable


#: Blocks of queries, and of vectors, that one part of the work compares.
SPAN = 4


def _products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers held as doubles, exact at any size; those beyond 64 bits are cut to the range."""
    if np.abs(queries).max() * np.abs(shard).max() * queries.shape[1] < 2**53:
        return (queries @ shard.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(shard).T, -(2**63) + 1, 2**63 - 1).astype(np.int64)


def top_products(rows: DataFrame, is_query: Column, k: int, scale: float, key: str = "vec_id", vector: str = "embedding", job: str = "exact-search") -> DataFrame:
    """The ``k`` highest scores of each query against all rows but its own: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A component ``x`` counts as ``floor(scale * x)``; a score is the inner
    product of these. ``is_query`` is a condition on the column ``id``. Ties go
    to the smaller id. Vectors that are null or empty or hold null or
    non-finite components take no part; those of unequal length never meet.
    """
    vectors = written(usable(rows, key, vector), job)
    n, n_queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    shards = written(blocks(vectors, n), job).select("dim", "ids", "matrix")

    def tile(q_ids: pa.Scalar, q_matrix: pa.Scalar, ids: pa.Scalar, matrix: pa.Scalar) -> Hits:
        (queries, q), (own, m) = unpack(q_ids, q_matrix), unpack(ids, matrix)
        scores = _products(np.floor(q * scale), np.floor(m * scale))
        least = np.iinfo(np.int64).min
        scores[queries[:, None] == own[None, :]] = least
        cut = np.partition(scores, -min(k, len(own)), axis=1)[:, -min(k, len(own)), None]
        at, to = np.nonzero((scores >= cut) & (scores > least))
        return queries[at], own[to], scores[at, to]

    return search(written(blocks(vectors.where(is_query), n_queries), job), shards, n_queries // BLOCK, n // BLOCK, SPAN, k, tile, "bigint")
