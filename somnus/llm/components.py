"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.llm.tables import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node it knows."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    linked = edges.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    return linked.where("high > low").distinct()


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) of every node but each component's smallest.

    ``edges`` has two columns of one orderable type. Loops, repeats and edges
    with a null end add nothing. Large-star and small-star steps alternate
    until nothing changes, which takes a number of rounds logarithmic in the
    longest path. Each round is written, so none depends on the plan before
    it. A hot node's links meet only in joins, which adaptive execution splits.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    edges, before = written(edges, job), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        edges, before = written(_small_star(_large_star(edges)), job), state
