"""Jobs of sampling, scaling, training, prediction and model-based detection."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnus.jobs import inputs as src
from somnus.jobs.pipeline import (
    FEATURE_ID_COLUMNS,
    _fp,
    compact_features_stage,
    prepared_test_stage,
    prepared_train_stage,
    test_features_stage,
    train_features_stage,
    validate_annotations,
)
from somnus.jobs.stages import stage, stage_path
from somnus.operators import annotations as ann
from somnus.operators import decoding as dec
from somnus.operators import models as mdl
from somnus.operators import evaluation as ev
from somnus.operators.features import compact_bank, rolling_features
from somnus.operators.ingest import PREPARED_COLUMNS
from somnus.operators.sampling import bernoulli_sample, hash_sample, quota_sample, stride_global, stride_per_series
from somnus.operators.scaling import deviation_table, feature_deviations, scale_global, scale_per_series
from somnus.schemas import COMPACT_FEATURES, FULL_FEATURES
from somnus.sources.io import table_exists, write_events_csv, write_table

FOREST_INPUTS = ["hour", *FULL_FEATURES]
BOOSTED_INPUTS = list(COMPACT_FEATURES)
STRIDE = 60
SAMPLE_ROWS = 1_000_000
#: Forests that are fitted at the same time: one keeps the cores busy while another waits for its last tasks.
FITTED_TOGETHER = 2


def _train_fp(data_dir: str) -> str:
    return _fp(data_dir, "train_series", "train_events")


def _all_fp(data_dir: str) -> str:
    return _fp(data_dir, "train_series", "train_events", "test_series")


# Sampling -------------------------------------------------------------------


def _usable_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_features_stage(spark, data_dir).join(src.usable_ids(spark, data_dir), "series_id", "left_semi")


def stride_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 60th feature row of each usable series, from its first row."""
    src.start(spark)
    return stride_per_series(_usable_features(spark, data_dir), STRIDE).select(*FEATURE_ID_COLUMNS, *FULL_FEATURES)


def stride_sample_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 60th feature row of the whole usable table ordered by series and step."""
    src.start(spark)
    return stride_global(_usable_features(spark, data_dir), STRIDE, "pos").select(*FEATURE_ID_COLUMNS, *FULL_FEATURES)


def _usable_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_train_stage(spark, data_dir).join(src.usable_ids(spark, data_dir), "series_id", "left_semi")


def hash_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one million usable-series samples with the smallest seeded MD5 keys."""
    src.start(spark)
    return hash_sample(_usable_prepared(spark, data_dir).select(*PREPARED_COLUMNS), SAMPLE_ROWS, 42)


def bernoulli_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one percent of usable-series samples, each kept independently."""
    src.start(spark)
    return bernoulli_sample(_usable_prepared(spark, data_dir).select(*PREPARED_COLUMNS), 0.01, 42)


# Scaling --------------------------------------------------------------------


def per_series_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features divided by their per-series sample deviation."""
    src.start(spark)
    rows = train_features_stage(spark, data_dir).select(*FEATURE_ID_COLUMNS, *FULL_FEATURES)
    return scale_per_series(rows, FULL_FEATURES)


def global_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test features divided by their whole-table sample deviation."""
    src.start(spark)
    rows = test_features_stage(spark, data_dir).select(*FEATURE_ID_COLUMNS, *FULL_FEATURES)
    return scale_global(rows, FULL_FEATURES)


def approx_global_feature_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table deviation of each of the 24 test features.

    Spark's deviation aggregate is a one-pass, mergeable moment sketch with
    map-side partial aggregation, so the exact value costs one scan of the
    feature table; no sampling is needed at any scale.
    """
    src.start(spark)
    rows = test_features_stage(spark, data_dir)
    return deviation_table(feature_deviations(rows, FULL_FEATURES), FULL_FEATURES)


# Training sets ----------------------------------------------------------------


def forest_training_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strided usable rows scaled per series, labelled, written."""

    def build() -> DataFrame:
        strided = stride_per_series(_usable_features(spark, data_dir), STRIDE).select(
            *FEATURE_ID_COLUMNS, *FULL_FEATURES
        )
        scaled = scale_per_series(strided, FULL_FEATURES)
        return ann.label_samples(scaled, src.intervals(spark, data_dir))

    return stage(spark, "forest_training_set", _train_fp(data_dir), build)


def forest_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's labelled training rows."""
    src.start(spark)
    return forest_training_stage(spark, data_dir).select(*FEATURE_ID_COLUMNS, *FULL_FEATURES, "asleep")


def annotated_day_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's training rows on UTC dates on which their recording has a timed annotation.

    Days without any annotation are labelled awake although nobody looked at
    them. Scaling comes first, so the rows equal those of the whole set.
    """
    src.start(spark)
    rows = stage(
        spark,
        "annotated_day_training_set",
        _train_fp(data_dir),
        lambda: ann.annotated_days(forest_training_set(spark, data_dir), src.clean_annotations(spark, data_dir)),
    )
    return rows.select(*FEATURE_ID_COLUMNS, *FULL_FEATURES, "asleep")


def sampled_training_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One million hashed rows, compact features at full resolution, scaled, labelled."""

    def build() -> DataFrame:
        chosen = hash_sample(_usable_prepared(spark, data_dir).select("series_id", "step"), SAMPLE_ROWS, 42)
        feats = compact_features_stage(spark, data_dir).join(chosen, ["series_id", "step"], "left_semi")
        feats = feats.select(*FEATURE_ID_COLUMNS, *COMPACT_FEATURES)
        scaled = scale_per_series(feats, COMPACT_FEATURES)
        return ann.label_samples(scaled, src.intervals(spark, data_dir))

    return stage(spark, "sampled_training_set", _train_fp(data_dir), build)


def sampled_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted model's labelled training rows."""
    src.start(spark)
    return sampled_training_stage(spark, data_dir).select(*FEATURE_ID_COLUMNS, *COMPACT_FEATURES, "asleep")


# Models -----------------------------------------------------------------------


def fit_forest(rows: DataFrame, most_rows: int = mdl.FOREST_ROWS):
    """A forest fitted to ``rows``, or to ``most_rows`` of them in which every recording has its part."""
    return mdl.fit(mdl.forest(), quota_sample(rows, most_rows), FOREST_INPUTS)


def fit_forests(tables: list[DataFrame]) -> list:
    """A forest for each table, in the same order, as ``fit_forest`` fits it."""
    with ThreadPool(FITTED_TOGETHER) as pool:
        return pool.map(inheritable_thread_target(fit_forest), tables, chunksize=1)


def forest_model(spark: SparkSession, data_dir: str):
    """The fitted forest, saved once per input and loaded afterwards."""
    path = stage_path(spark, "forest_model", _train_fp(data_dir))
    if mdl.is_saved(spark, path):
        return mdl.load_forest(path)
    model = fit_forest(forest_training_stage(spark, data_dir))
    mdl.save(model, path)
    return model


def boosted_model(spark: SparkSession, data_dir: str):
    path = stage_path(spark, "boosted_model", _train_fp(data_dir))
    if mdl.is_saved(spark, path):
        return mdl.load_boosted(path)
    model = mdl.fit(mdl.boosted(), sampled_training_stage(spark, data_dir), BOOSTED_INPUTS)
    mdl.save(model, path)
    return model


def _write_importances(spark: SparkSession, data_dir: str, model) -> DataFrame:
    table = mdl.importances(spark, model, FOREST_INPUTS)
    path = stage_path(spark, "forest_importances", _train_fp(data_dir))
    if not table_exists(spark, path):
        write_table(table.coalesce(1), path)
    return table


def train_sleep_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the 500-tree forest; one summary row."""
    src.start(spark)
    model = forest_model(spark, data_dir)
    _write_importances(spark, data_dir, model)
    summary = mdl.training_summary(model, forest_training_stage(spark, data_dir), FOREST_INPUTS)
    return summary.select(F.lit(model.getNumTrees).cast("int").alias("trees"), "*")


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance and rank of each of the forest's 25 features."""
    src.start(spark)
    return _write_importances(spark, data_dir, forest_model(spark, data_dir))


def train_sleep_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the boosted trees on the sampled training set; one summary row."""
    src.start(spark)
    model = boosted_model(spark, data_dir)
    summary = mdl.training_summary(model, sampled_training_stage(spark, data_dir), BOOSTED_INPUTS)
    return summary.select(F.lit(model.getNumTrees).cast("int").alias("rounds"), "*")


# Prediction and detection -------------------------------------------------------


def _scaled_test(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = test_features_stage(spark, data_dir)
    return scale_global(rows.select(*FEATURE_ID_COLUMNS, "pos", *FULL_FEATURES), FULL_FEATURES)


def predict_sample_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest prediction and probability of asleep for every scaled test sample."""
    src.start(spark)
    scored = mdl.predict(forest_model(spark, data_dir), _scaled_test(spark, data_dir), FOREST_INPUTS)
    return scored.select("series_id", "step", "prediction", "probability")


def detect_periods(scored: DataFrame) -> DataFrame:
    """Sleep periods in per-row model output (series_id, step, pos, prediction, probability)."""
    frame = dec.rechunk_scores(scored.select("series_id", "step", "pos", "prediction", "probability"))
    return dec.periods(dec.transitions(frame))


def detect_events(scored: DataFrame) -> DataFrame:
    """The ends of the periods in per-row model output, as numbered events."""
    return dec.period_events(detect_periods(scored))


def model_sleep_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored events on test series from the forest: scale, predict, decode, number."""
    src.start(spark)
    scored = mdl.predict(forest_model(spark, data_dir), _scaled_test(spark, data_dir), FOREST_INPUTS)
    return detect_events(scored)


def sleep_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole forest job, resumable: every stage is written and reused on rerun.

    Validation (quarantine, usable list, clean annotations), training
    features, training set, model, importances, test features, scaled test
    rows, predictions, events, then the submission CSV.
    """
    src.start(spark)
    fp = _all_fp(data_dir)
    validate_annotations(spark, data_dir)
    train_features_stage(spark, data_dir)
    forest_training_stage(spark, data_dir)
    model = forest_model(spark, data_dir)
    _write_importances(spark, data_dir, model)
    test_features_stage(spark, data_dir)
    scaled = stage(spark, "scaled_test", fp, lambda: _scaled_test(spark, data_dir))
    predicted = stage(
        spark,
        "test_predictions",
        fp,
        lambda: mdl.predict(model, scaled, FOREST_INPUTS).select("series_id", "step", "pos", "prediction", "probability"),
    )
    events = stage(spark, "submission_events", fp, lambda: detect_events(predicted))
    write_events_csv(events, stage_path(spark, "submission_csv", fp))
    return events.select("row_id", "series_id", "step", "event", "score")


def _scaled_compact_test(spark: SparkSession, data_dir: str) -> DataFrame:
    def build() -> DataFrame:
        return rolling_features(
            prepared_test_stage(spark, data_dir), compact_bank(), FEATURE_ID_COLUMNS + ["pos"]
        )

    rows = stage(spark, "test_compact_features", _fp(data_dir, "test_series"), build)
    return scale_global(rows, BOOSTED_INPUTS)


def boosted_sleep_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampled, boosted variant of the whole job, with its submission CSV."""
    src.start(spark)
    fp = _all_fp(data_dir)
    validate_annotations(spark, data_dir)
    model = boosted_model(spark, data_dir)
    scored = mdl.predict(model, _scaled_compact_test(spark, data_dir), BOOSTED_INPUTS)
    events = stage(spark, "boosted_submission_events", fp, lambda: detect_events(scored))
    write_events_csv(events, stage_path(spark, "boosted_submission_csv", fp))
    return events.select("row_id", "series_id", "step", "event", "score")


# Validation of models ------------------------------------------------------------


def _unscored(rows: DataFrame) -> DataFrame:
    """Rows with no model to score them: null probability and prediction."""
    return rows.withColumn("probability", F.lit(None).cast("double")).withColumn(
        "prediction", F.lit(None).cast("tinyint")
    )


def out_of_fold_stage(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """The forest's training rows, each scored by a forest fitted to the other folds only.

    Folds are by series. One whose complement has no rows (every recording
    hashed into it) has no model, and its rows have no score.
    """

    def build() -> DataFrame:
        data = mdl.with_folds(forest_training_stage(spark, data_dir), folds)
        found = sorted(k for (k,) in data.select("fold").distinct().collect())
        fitted = found if len(found) > 1 else []
        models = dict(zip(fitted, fit_forests([data.where(F.col("fold") != k) for k in fitted])))
        parts = []
        for k in found:
            held = data.where(F.col("fold") == k)
            scored = mdl.predict(models[k], held, FOREST_INPUTS) if k in models else _unscored(held)
            parts.append(scored.select("fold", "series_id", "step", "asleep", "probability", "prediction"))
        return reduce(DataFrame.unionByName, parts or [_unscored(data).select("fold", "series_id", "step", "asleep", "probability", "prediction")])

    return stage(spark, f"forest_out_of_{folds}_folds", _train_fp(data_dir), build)


def cross_validated_forest(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Forest accuracy per fold with rows; null for a fold without a model."""
    src.start(spark)
    return mdl.fold_accuracy(out_of_fold_stage(spark, data_dir, folds)).select("fold", "series", "rows", "accuracy")


def holdout_models(spark: SparkSession, data_dir: str, folds: list[int]) -> dict:
    """For each of ``folds`` the forest fitted to the training rows of all others of the five (None without rows)."""
    data = mdl.with_folds(forest_training_stage(spark, data_dir))
    paths = {k: stage_path(spark, f"holdout_{k}_forest_model", _train_fp(data_dir)) for k in folds}
    models = {k: mdl.load_forest(path) if mdl.is_saved(spark, path) else None for k, path in paths.items()}
    tables = {k: data.where(F.col("fold") != k) for k in folds if models[k] is None}
    tables = {k: train for k, train in tables.items() if not train.isEmpty()}
    for k, model in zip(tables, fit_forests(list(tables.values()))):
        mdl.save(model, paths[k])
        models[k] = model
    return models


def _holdout_model(spark: SparkSession, data_dir: str, fold: int = 0):
    """Training rows with their five folds and the forest fitted to all but ``fold`` (None without rows)."""
    return mdl.with_folds(forest_training_stage(spark, data_dir)), holdout_models(spark, data_dir, [fold])[fold]


def forest_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on held-out fold 0 against the majority-class share."""
    src.start(spark)
    data, model = _holdout_model(spark, data_dir)
    held = data.where("fold = 0")
    scored = mdl.predict(model, held, FOREST_INPUTS) if model is not None else _unscored(held)
    agg = scored.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg(F.col("asleep").cast("double")).alias("_asleep_share"),
        F.avg((F.col("prediction") == F.col("asleep").cast("tinyint")).cast("double")).alias("accuracy"),
    )
    return agg.select(
        "holdout_rows",
        F.greatest(F.col("_asleep_share"), 1 - F.col("_asleep_share")).alias("majority_share"),
        "accuracy",
    )


def holdout_event_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP of forest-detected events on held-out (fold 0) annotated series."""
    src.start(spark)
    _, model = _holdout_model(spark, data_dir)
    held_ids = mdl.with_folds(src.usable_ids(spark, data_dir)).where("fold = 0").select("series_id")
    rows = train_features_stage(spark, data_dir).join(held_ids, "series_id", "left_semi")
    scaled = scale_global(rows.select(*FEATURE_ID_COLUMNS, "pos", *FULL_FEATURES), FULL_FEATURES)
    scored = mdl.predict(model, scaled, FOREST_INPUTS) if model is not None else _unscored(scaled)
    events = detect_events(scored).checkpoint()
    truth = src.truth(spark, data_dir).join(held_ids, "series_id", "left_semi")
    det = events.select(
        "row_id", F.lit(0).alias("submission_id"), "series_id", "step", "event", "score"
    )
    flags = ev.match_detections(
        det.join(truth.select("series_id").distinct(), "series_id", "left_semi"), truth
    ).checkpoint()
    subs = spark.createDataFrame([(0,)], "submission_id int")
    ap = ev.mean_ap(ev.average_precision(flags, truth, subs))
    return ap.select(
        F.lit(held_ids.count()).cast("long").alias("series"),
        F.lit(events.count()).cast("long").alias("events"),
        F.coalesce(F.col("ap"), F.lit(0.0)).alias("ap"),
    )


def tune_boosted_trees(spark: SparkSession, data_dir: str, folds: int = 2) -> DataFrame:
    """Boosted-tree settings around the model's own, scored by series-fold cross-validated accuracy.

    The model's depth, learning rate and rounds come first, then each of the
    three changed alone. One row per setting: depth (leaf budget 2**depth),
    learning rate, rounds and the mean held-out accuracy over the folds. A fold
    without rows, or with all of them, is left out; the accuracy is null if
    none remains.
    """
    src.start(spark)
    data = mdl.with_folds(sampled_training_stage(spark, data_dir), folds).checkpoint()
    own = (mdl.BOOSTED_MAX_DEPTH, mdl.BOOSTED_RATE, mdl.BOOSTED_ROUNDS)
    grid = [own, (own[0] - 2, *own[1:]), (own[0], own[1] / 2, own[2]), (*own[:2], own[2] // 3)]
    sizes = {r["fold"]: r["count"] for r in data.groupBy("fold").count().collect()}
    usable = [k for k, n in sizes.items() if n < sum(sizes.values())]
    rows = []
    for depth, rate, rounds in grid:
        accs = []
        for k in usable:
            train = data.where(F.col("fold") != k)
            model = mdl.fit(mdl.boosted(rounds, rate, depth), train, BOOSTED_INPUTS)
            scored = mdl.predict(model, data.where(F.col("fold") == k), BOOSTED_INPUTS)
            accs.append(
                scored.agg(F.avg((F.col("prediction") == F.col("asleep").cast("tinyint")).cast("double"))).first()[0]
            )
        valid = [a for a in accs if a is not None]
        rows.append((depth, 2**depth, float(rate), rounds, sum(valid) / len(valid) if valid else None))
    return spark.createDataFrame(
        rows, "max_depth int, max_leaves int, learning_rate double, rounds int, cv_accuracy double"
    )
