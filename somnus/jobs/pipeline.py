"""Jobs of the data pipeline: ingest, validation, labels, features, stand-in decoding.

Each public function is one named job of ``(spark, data_dir)``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnus.jobs import inputs as src
from somnus.jobs.stages import fingerprint, stage
from somnus.operators import annotations as ann
from somnus.operators import decoding as dec
from somnus.operators.features import (
    compact_bank,
    full_bank,
    motion_level,
    rolling_features,
    variation,
)
from somnus.operators.ingest import ANNOTATION_COLUMNS, PREPARED_COLUMNS, prepare_annotations
from somnus.schemas import FULL_FEATURES, COMPACT_FEATURES, WINDOW_MINUTES
from somnus.sources.io import read_annotations

#: Steps of a recording (about four months) whose inspection rows are written to one file.
EXTRACT_STEPS = 1 << 21
FEATURE_ID_COLUMNS = ["series_id", "step", "timestamp", "hour"]


def _fp(data_dir: str, *names: str) -> str:
    return fingerprint(*[src.path(data_dir, n) for n in names])


# Ingest ---------------------------------------------------------------------


def prepared_train_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared training samples with positions, written once per input."""
    return src.prepared_samples(spark, data_dir, "train")


def prepared_test_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.prepared_samples(spark, data_dir, "test")


def prepare_train_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training samples de-duplicated, timestamps in UTC, angle and motion quantised."""
    src.start(spark)
    return src.prepared_rows(spark, data_dir, "train").select(*PREPARED_COLUMNS)


def prepare_test_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test samples prepared exactly like training samples, for inference."""
    src.start(spark)
    return src.prepared_rows(spark, data_dir, "test").select(*PREPARED_COLUMNS)


def prepare_annotations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotations with normalised labels, one row per (series, night, kind), UTC parts."""
    src.start(spark)
    return src.annotations(spark, data_dir)


def prepare_annotation_files(spark: SparkSession, path: str) -> DataFrame:
    """Annotations delivered at ``path`` as Parquet or headed CSV files, prepared in the same way."""
    src.start(spark)
    return prepare_annotations(read_annotations(spark, path))


# Annotations ----------------------------------------------------------------


def annotation_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onset and wakeup counts per series, null steps included."""
    src.start(spark)
    return ann.kind_counts(src.annotations(spark, data_dir))


def count_mismatch_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose onset and wakeup counts differ (removed from training)."""
    src.start(spark)
    return ann.count_mismatches(ann.kind_counts(src.annotations(spark, data_dir)))


def validate_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: counts, balanced and usable; writes quarantine, usable list and clean rows."""
    src.start(spark)
    for write in (src.quarantined_annotations, src.clean_annotations, src.usable_ids):
        write(spark, data_dir)
    return src.validation(spark, data_dir)


def clean_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation rows of balanced series."""
    src.start(spark)
    return src.clean_annotations(spark, data_dir).select(*ANNOTATION_COLUMNS)


def usable_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of series fit for training."""
    src.start(spark)
    return src.usable_ids(spark, data_dir)


def annotation_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids present only among annotations or only among samples."""
    src.start(spark)
    return ann.orphans(src.raw_events(spark, data_dir), src.raw_train(spark, data_dir))


def drop_incomplete_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative cleaning: drop incomplete nights, keep every series."""
    src.start(spark)
    return ann.drop_incomplete_nights(src.annotations(spark, data_dir))


def unworn_night_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: nights, fully null nights and half null nights."""
    src.start(spark)
    return ann.unworn_nights(src.annotations(spark, data_dir))


def annotation_step_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotations whose step has no sample or whose time disagrees with it."""
    src.start(spark)
    return ann.step_mismatches(src.annotations(spark, data_dir), prepared_train_stage(spark, data_dir))


def sleep_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotated sleep intervals: k-th onset with k-th wakeup per balanced series."""
    src.start(spark)
    return src.intervals(spark, data_dir)


def nightly_sleep_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per interval: onset time and minutes asleep."""
    src.start(spark)
    return ann.interval_durations(src.intervals(spark, data_dir), src.clean_annotations(spark, data_dir))


def _usable_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_train_stage(spark, data_dir).join(src.usable_ids(spark, data_dir), "series_id", "left_semi")


def labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared samples of usable series with their ``asleep`` label."""
    return ann.label_samples(_usable_prepared(spark, data_dir), src.intervals(spark, data_dir))


def label_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training sample of usable series labelled asleep or awake."""
    src.start(spark)
    return labelled_samples(spark, data_dir).select("series_id", "step", "asleep")


def label_balance_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of asleep samples per usable series."""
    src.start(spark)
    return ann.label_balance(labelled_samples(spark, data_dir))


def asleep_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of asleep samples per UTC hour of day."""
    src.start(spark)
    return ann.asleep_share_by_hour(labelled_samples(spark, data_dir))


def attach_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples with the kind of the annotation on their step, if any."""
    src.start(spark)
    prepared = prepared_train_stage(spark, data_dir).select("series_id", "step", "timestamp", "anglez", "enmo")
    return ann.attach_events(prepared, src.annotations(spark, data_dir))


def annotated_day_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples on UTC dates on which their series has a timed annotation."""
    src.start(spark)
    return ann.annotated_days(
        prepared_train_stage(spark, data_dir).select(*PREPARED_COLUMNS), src.clean_annotations(spark, data_dir)
    )


# Features -------------------------------------------------------------------


def train_features_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature bank of training series not marked unbalanced, with ``pos``."""

    def build() -> DataFrame:
        unbalanced = src.validation(spark, data_dir).where("NOT balanced").select("series_id")
        rows = prepared_train_stage(spark, data_dir).join(unbalanced, "series_id", "left_anti")
        return rolling_features(rows, full_bank(), FEATURE_ID_COLUMNS + ["pos"])

    return stage(spark, "train_features", _fp(data_dir, "train_series", "train_events"), build)


def test_features_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    def build() -> DataFrame:
        return rolling_features(prepared_test_stage(spark, data_dir), full_bank(), FEATURE_ID_COLUMNS + ["pos"])

    return stage(spark, "test_features", _fp(data_dir, "test_series"), build)


def compact_features_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    def build() -> DataFrame:
        unbalanced = src.validation(spark, data_dir).where("NOT balanced").select("series_id")
        rows = prepared_train_stage(spark, data_dir).join(unbalanced, "series_id", "left_anti")
        return rolling_features(rows, compact_bank(), FEATURE_ID_COLUMNS + ["anglez", "enmo", "pos"])

    return stage(spark, "compact_features", _fp(data_dir, "train_series", "train_events"), build)


def train_feature_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 rolling features plus hour for every sample of series kept by validation."""
    src.start(spark)
    return train_features_stage(spark, data_dir).select(*FEATURE_ID_COLUMNS, *FULL_FEATURES)


def test_feature_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same 24 rolling features plus hour for every test sample."""
    src.start(spark)
    return test_features_stage(spark, data_dir).select(*FEATURE_ID_COLUMNS, *FULL_FEATURES)


def compact_feature_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact 12 features with the raw quantised signals kept."""
    src.start(spark)
    return compact_features_stage(spark, data_dir).select(
        *FEATURE_ID_COLUMNS, "anglez", "enmo", *COMPACT_FEATURES
    )


def rolling_motion_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred motion means at 5, 30, 120 and 480 minutes."""
    src.start(spark)
    req = motion_level(WINDOW_MINUTES, ("mean",))
    return rolling_features(prepared_train_stage(spark, data_dir), req, ["series_id", "step"])


def rolling_motion_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred motion maxima at 5, 30, 120 and 480 minutes."""
    src.start(spark)
    req = motion_level(WINDOW_MINUTES, ("max",))
    return rolling_features(prepared_train_stage(spark, data_dir), req, ["series_id", "step"])


def motion_variation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First variation of motion and its centred mean and max, times ten."""
    src.start(spark)
    return rolling_features(
        prepared_train_stage(spark, data_dir), variation("enmo"), ["series_id", "step"], keep_variations=True
    ).select("series_id", "step", "enmo_1v", *[r.name for r in variation("enmo")])


def angle_variation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First variation of the arm angle and its centred mean and max, times ten."""
    src.start(spark)
    return rolling_features(
        prepared_train_stage(spark, data_dir), variation("anglez"), ["series_id", "step"], keep_variations=True
    ).select("series_id", "step", "anglez_1v", *[r.name for r in variation("anglez")])


# Stand-in decoding ------------------------------------------------------------


def _standin(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.standin_frame(prepared_train_stage(spark, data_dir))


def rule_based_sleep_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in per-sample sleep probability and prediction from 5-minute motion."""
    src.start(spark)
    return _standin(spark, data_dir).where("_own").select("series_id", "step", "probability", "prediction")


def predicted_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of the stand-in prediction: onset (0 to 1) or wakeup (1 to 0)."""
    src.start(spark)
    return dec.transitions(_standin(spark, data_dir)).select("series_id", "step", "event")


def predicted_transition_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last predicted onset and wakeup per series."""
    src.start(spark)
    return dec.transition_bounds(dec.transitions(_standin(spark, data_dir)))


def _standin_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.periods(dec.transitions(_standin(spark, data_dir)), unit=float(dec.STANDIN_LIMIT))


def complete_sleep_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted onsets paired with the next wakeup, at least 30 minutes long."""
    src.start(spark)
    return _standin_periods(spark, data_dir).select("series_id", "onset", "wakeup")


def scored_sleep_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete predicted periods with the mean probability over onset..wakeup."""
    src.start(spark)
    return _standin_periods(spark, data_dir)


def decode_sleep_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in predictions decoded into scored events with dense row ids."""
    src.start(spark)
    return dec.period_events(_standin_periods(spark, data_dir))


def predicted_sleep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: detected periods, time asleep and mean score (stand-in)."""
    src.start(spark)
    ids = prepared_train_stage(spark, data_dir).select("series_id").distinct()
    return dec.sleep_summary(ids, _standin_periods(spark, data_dir))


def export_detected_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the decoded events as a headed CSV folder and read it back."""
    from somnus.session import stage_folder
    from somnus.sources.io import read_events_csv, write_events_csv

    src.start(spark)
    target = stage_folder(spark, "detected_events_csv", _fp(data_dir, "train_series"))
    write_events_csv(decode_sleep_events(spark, data_dir), target)
    return read_events_csv(spark, target)


def inspection_extract(spark: SparkSession, data_dir: str, series_ids: list[str] | None = None) -> DataFrame:
    """All annotated samples plus every 10th other sample, compact features, time order.

    ``series_ids`` defaults to every usable series. One folder per series is
    written, with one file for each range of ``EXTRACT_STEPS`` steps, and the
    result is read from there.
    """
    from somnus.operators.sampling import inspection_rows

    src.start(spark)

    def build() -> DataFrame:
        chosen = src.usable_ids(spark, data_dir)
        if series_ids is not None:
            chosen = spark.createDataFrame([(s,) for s in series_ids], "series_id string").distinct()
        feats = compact_features_stage(spark, data_dir).join(chosen, "series_id", "left_semi")
        rows = inspection_rows(feats, src.annotations(spark, data_dir), COMPACT_FEATURES)
        # The folder's name is a copy: ids that look like numbers would be read back as such.
        return rows.withColumn("series", F.col("series_id")).repartition("series_id", F.floor(F.col("step") / EXTRACT_STEPS))

    fp = _fp(data_dir, "train_series", "train_events")
    if series_ids is not None:
        fp += "-" + hashlib.sha1("\n".join(sorted(set(series_ids))).encode()).hexdigest()[:12]
    extract = stage(spark, "inspection_extract", fp, build, ["series"])
    return extract.drop("series").orderBy("series_id", "timestamp", "step")
