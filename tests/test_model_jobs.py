"""Model jobs on the smallest tables: the laws their results must obey.

Tree models have no fixed output to compare with, so the tests check what
must hold whatever the trees: one prediction per input row with a
probability in [0, 1], folds that partition the training rows, an empty
held-out fold reported as such, and events that come in onset / wakeup
pairs.
"""

from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from somnus.jobs import modelling
from somnus.operators import models as mdl


def test_predictions_cover_every_scaled_row(spark, small_dir):
    scaled = modelling.global_feature_scaling(spark, small_dir)
    pred = modelling.predict_sample_states(spark, small_dir)
    assert pred.count() == scaled.count()
    bad = pred.where((F.col("probability") < 0) | (F.col("probability") > 1) | F.col("probability").isNull())
    assert bad.count() == 0
    wrong = pred.where(F.col("prediction") != (F.col("probability") > 0.5).cast("int"))
    assert wrong.count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_folds_partition_the_training_rows(spark, data_root, scale):
    folds = modelling.cross_validated_forest(spark, f"{data_root}/{scale}").toPandas()
    training = modelling.forest_training_set(spark, f"{data_root}/{scale}")
    assert folds["rows"].sum() == training.count()
    assert folds["series"].sum() == training.select("series_id").distinct().count()
    assert (folds["rows"] > 0).all() and folds["fold"].is_unique
    scored = folds.dropna(subset=["accuracy"])
    assert scored["accuracy"].between(0, 1).all()
    # A fold has an accuracy exactly when it has rows and its complement has rows too.
    total = folds["rows"].sum()
    assert set(scored["fold"]) == set(folds[(folds["rows"] > 0) & (folds["rows"] < total)]["fold"])


def test_empty_holdout_fold_reports_no_rows(spark, data_root):
    # In the two small sets no recording hashes into fold 0.
    row = modelling.forest_holdout_accuracy(spark, f"{data_root}/sf0.01").first()
    assert row["holdout_rows"] == 0
    assert row["accuracy"] is None and row["majority_share"] is None


def test_model_events_come_in_pairs(spark, small_dir):
    events = modelling.model_sleep_events(spark, small_dir).toPandas()
    assert len(events) % 2 == 0
    assert sorted(events["row_id"]) == list(range(len(events)))
    for _, rows in events.groupby("series_id"):
        kinds = rows.sort_values("step")["event"].tolist()
        assert kinds == ["onset", "wakeup"] * (len(kinds) // 2)


class _Rows:
    """An estimator that returns the rows it is fitted to."""

    def fit(self, rows):
        return rows


def test_training_rows_of_one_file_are_dealt_out_to_every_core(spark):
    one_file = spark.range(1000).selectExpr("CAST(id AS int) AS hour", "id % 3 = 0 AS asleep").coalesce(1)
    rows = mdl.fit(_Rows(), one_file, ["hour"])
    sizes = rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) - min(sizes) < 10
    assert mdl.forest().getCacheNodeIds()


def test_forests_are_fitted_together_and_returned_in_order(monkeypatch):
    both = Barrier(2, timeout=60)
    monkeypatch.setattr(modelling, "fit_forest", lambda table: (both.wait(), table)[1])
    assert modelling.fit_forests(["a", "b", "c", "d"]) == ["a", "b", "c", "d"]
    assert modelling.fit_forests([]) == []
