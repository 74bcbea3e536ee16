"""The forest's trees: leaf sizes, growth in one task or over many, scores and storage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from somnus.operators import forest as fst
from somnus.operators import models as mdl

SETTINGS = fst.Settings(trees=9, min_leaf=25, max_depth=8, bins=32, seed=42)


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose label depends on two of three features, with some noise."""
    x = [((F.xxhash64("id", F.lit(i)) % 1000) / 1000.0).alias(f"x{i}") for i in range(4)]
    label = (F.col("x0") > 0.2) | (F.col("x1") > 0.6)
    return spark.range(6000).select("id", *x).withColumn("asleep", label != (F.col("x3") > 0.9)).drop("x3").checkpoint()


def _walk(tree: np.ndarray, bins: np.ndarray) -> int:
    node = 0
    while tree[node]["left"]:
        node = tree[node]["left"] + int(bins[tree[node]["feature"]] > tree[node]["bin"])
    return node


@pytest.mark.parametrize("task_rows", [1 << 18, 700])
def test_trees_hold_every_drawn_row_in_leaves_of_the_least_size(rows, task_rows):
    model = fst.fit_forest(rows, ["x0", "x1", "x2"], "asleep", SETTINGS, task_rows)
    assert model.getNumTrees == 9 and len({len(t) for t in model.trees}) > 1
    for tree in model.trees:
        leaves = tree[tree["left"] == 0]
        assert len(leaves) > 3 and leaves["rows"].min() >= 25 and leaves["depth"].max() <= 8
        assert leaves["rows"].sum() == tree[0]["rows"] and abs(tree[0]["rows"] - 6000) < 500
        for node in tree[tree["left"] > 0]:
            below = tree[node["left"] : node["left"] + 2]
            assert below["rows"].sum() == node["rows"]
            assert np.isclose((below["rows"] * below["share"]).sum(), node["rows"] * node["share"])
    scored = model.add_probability(rows, ["x0", "x1", "x2"])
    right = scored.agg(F.avg(((F.col("probability") > 0.5) == F.col("asleep")).cast("int"))).first()[0]
    assert right > 0.93
    importances = model.featureImportances
    assert np.isclose(importances.sum(), 1) and importances[2] < min(importances[:2])


def test_rows_reach_the_leaf_found_by_walking_down(rows):
    model = fst.fit_forest(rows, ["x0", "x1", "x2"], "asleep", fst.Settings(3, 2, 16, 32, 1))
    bins = np.random.default_rng(0).integers(0, 32, (3, 500), dtype=np.uint8)
    for tree in model.trees:
        assert tree["depth"].max() > 8
        assert fst._leaves(tree, bins).tolist() == [_walk(tree, column) for column in bins.T]


def test_successive_rows_in_the_same_bins_are_scored_once(rows, monkeypatch):
    model = fst.fit_forest(rows, ["x0", "x1"], "asleep", fst.Settings(3, 25, 4, 32, 1))
    values = [np.array([0.1, 0.1, 0.9, 0.9, 0.9, 0.1]), np.array([0.5, 0.5, 0.5, 0.5, 0.1, 0.5])]
    alone = [model.probability([v[i : i + 1] for v in values])[0] for i in range(6)]
    sizes, leaves = [], fst._leaves
    monkeypatch.setattr(fst, "_leaves", lambda tree, columns: sizes.append(columns.shape[1]) or leaves(tree, columns))
    assert model.probability(values).tolist() == alone and sizes == [4] * 3
    assert model.probability([np.zeros(0)] * 2).tolist() == []


def test_a_saved_forest_scores_alike(spark, rows, tmp_path):
    model = mdl.fit(RandomForestClassifier(numTrees=5, maxDepth=4, seed=3), rows, ["x0", "x1"])
    assert model.getNumTrees == 5 and max(t["depth"].max() for t in model.trees) == 4
    mdl.save(model, str(tmp_path / "forest"))
    assert mdl.is_saved(spark, str(tmp_path / "forest"))
    again = mdl.load_forest(str(tmp_path / "forest"))
    values = [r["probability"] for r in mdl.predict(model, rows, ["x0", "x1"]).orderBy("id").collect()]
    assert values == [r["probability"] for r in mdl.predict(again, rows, ["x0", "x1"]).orderBy("id").collect()]


def test_labels_all_alike_make_trees_of_one_leaf(rows):
    model = fst.fit_forest(rows.where("asleep"), ["x0", "x1"], "asleep", SETTINGS)
    assert [len(t) for t in model.trees] == [1] * 9 and model.trees[0][0]["share"] == 1
    assert model.add_probability(rows.limit(5), ["x0", "x1"]).where("probability = 1").count() == 5
