"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from somnus.llm import exact_search, graph_search, vectors


@pytest.fixture(scope="module")
def table(spark):
    """Made-up vectors, a third of them equal, and some that can't take part."""
    draw = np.random.default_rng(1)
    points = {i: draw.normal(size=16).astype(np.float32).tolist() for i in range(900)}
    points |= {i: points[0] for i in range(0, 900, 3)}
    odd = [(1000, None), (1020, [float("nan")] * 16), (1040, [None, *[1.0] * 15]), (1060, [float("inf"), *[1.0] * 15]), (None, points[1]), (0, points[0])]
    return points, spark.createDataFrame([*points.items(), *odd], "vec_id long, embedding array<float>")


def test_exact_search_finds_the_highest_products(table, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 128)
    points, rows = table
    got = exact_search.top_products(rows, F.col("id") % 20 == 0, 7, 64).collect()
    whole = {i: np.floor(64 * np.array(v, float)).astype(int) for i, v in points.items()}
    want = []
    for q in range(0, 900, 20):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)]
    assert sorted(map(tuple, got)) == want


def test_huge_components_stay_exact():
    a = np.array([[2.0**40, 3.0]])
    assert exact_search._products(a, np.array([[2.0**20, 1.0], [-(2.0**40), 0.0]])).tolist() == [[2**60 + 3, -(2**63) + 1]]


def test_graph_search_finds_nearly_all_neighbours(table, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD", 300)
    points, rows = table
    got = {}
    for r in graph_search.nearest(rows, F.col("id") % 50 == 0, 5).collect():
        got[r["query_id"], r["rank"]] = r["vec_id"], r["score"]
    m = np.array([points[i] for i in range(900)], float)
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 900, 50):
        near = unit @ unit[q]
        want = sorted((i for i in range(900) if i != q), key=lambda i: (-round(near[i], 12), i))[:5]
        hits += len({got[q, rank][0] for rank in range(1, 6)} & set(want))
        assert all(got[q, rank][1] == pytest.approx(near[got[q, rank][0]]) for rank in range(1, 6))
    assert len(got) == 18 * 5 and hits / len(got) >= 0.9


def test_searches_of_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 0.0]), (3, [1.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, exact_search.top_products(few, F.col("id") == 0, 5, 64).collect())) == [(0, 1, 1, 4096), (0, 2, 2, 0)]
    assert [r["vec_id"] for r in graph_search.nearest(few, F.col("id") == 0, 5).collect()] == [1]
    for search in (lambda t: exact_search.top_products(t, F.lit(True), 5, 64), lambda t: graph_search.nearest(t, F.lit(True), 5)):
        assert search(few.where("false")).count() == 0
