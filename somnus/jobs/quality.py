"""Jobs that score candidate event files and audit the sample tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnus.jobs import inputs as src
from somnus.jobs.pipeline import _fp, prepared_train_stage
from somnus.jobs.stages import stage, stage_path
from somnus.operators import audits as aud
from somnus.operators import ensemble as ens
from somnus.operators import evaluation as ev
from somnus.operators.models import with_folds
from somnus.operators.rhythm import daily_rhythm, hourly_motion
from somnus.sources.io import table_exists, write_events_csv, write_table

#: Times that recordings are drawn anew to see how firm the leaderboard is.
RESAMPLES = 1_000
#: Parts of the recordings; a detector's weight in one part comes from the others.
FOLDS = 5


def checked_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of all candidate event files, each with ``ok`` or the reason for its rejection; written once."""
    build = lambda: ev.validate_submissions(src.raw_candidates(spark, data_dir), src.raw_train(spark, data_dir))
    return stage(spark, "candidates_checked", _fp(data_dir, "candidate_events", "train_series"), build)


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct candidate row with ok and its rejection reason; rejects quarantined."""
    src.start(spark)
    checked = checked_candidates(spark, data_dir)
    quarantine = stage_path(spark, "candidates_quarantine", _fp(data_dir, "candidate_events", "train_series"))
    if not table_exists(spark, quarantine):
        write_table(checked.where("NOT ok"), quarantine)
    return checked.select("row_id", "submission_id", "ok", "reason")


def _detections(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    truth = src.truth(spark, data_dir).select("series_id", "event", "step")
    checked = checked_candidates(spark, data_dir)
    return ev.valid_detections(checked, truth), truth


def _matched(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Match flags (written once, as every sweep reads them), truth and all submissions."""
    det, truth = _detections(spark, data_dir)
    fp = _fp(data_dir, "candidate_events", "train_series", "train_events")
    flags = stage(spark, "event_match_flags", fp, lambda: ev.match_detections(det, truth))
    return flags, truth, src.raw_candidates(spark, data_dir).select("submission_id").distinct()


def _ap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    fp = _fp(data_dir, "candidate_events", "train_series", "train_events")
    return stage(spark, "event_ap", fp, lambda: ev.average_precision(*_matched(spark, data_dir)))


def event_ap_by_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP, matches and detections per submission, kind and tolerance."""
    src.start(spark)
    return _ap_table(spark, data_dir)


def event_detection_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AP over both kinds and ten tolerances, per submission."""
    src.start(spark)
    return ev.mean_ap(_ap_table(spark, data_dir))


def per_series_event_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP per submission, recording and kind: the recordings that a detector fails on."""
    src.start(spark)
    return ev.average_precision_by_series(*_matched(spark, data_dir))


def submission_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions ranked by AP, with valid and rejected row counts."""
    from pyspark.sql import Window

    src.start(spark)
    ap = ev.mean_ap(_ap_table(spark, data_dir))
    checked = checked_candidates(spark, data_dir)
    counts = checked.groupBy("submission_id").agg(
        F.count(F.when(F.col("ok"), 1)).alias("valid_rows"), F.count(F.when(~F.col("ok"), 1)).alias("rejected_rows")
    )
    board = ap.join(counts, "submission_id", "full")
    rank = F.dense_rank().over(Window.orderBy(F.col("ap").desc_nulls_last(), "submission_id"))
    return board.select(
        "submission_id",
        "ap",
        F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
        F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows"),
        rank.cast("int").alias("rank"),
    )


def leaderboard_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each submission's AP with its 95 % interval and its chance of being first, had other recordings been annotated."""
    src.start(spark)
    flags, truth, submissions = _matched(spark, data_dir)
    by_pool = ev.mean_ap_by_pool(flags, truth, submissions, ens.resamples(truth, RESAMPLES), RESAMPLES)
    return ens.confidence(ev.mean_ap(_ap_table(spark, data_dir)), by_pool)


def ensemble_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """One submission made of all valid candidate events, also written as CSV.

    A file's weight on a recording is its AP on the recordings of other folds,
    so no annotation influences the events of its own recording.
    """
    src.start(spark)
    fp = _fp(data_dir, "candidate_events", "train_series", "train_events")

    def build() -> DataFrame:
        flags, truth, submissions = _matched(spark, data_dir)
        others = F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(FOLDS - 1)), F.col("fold").cast("int")))
        members = with_folds(truth.select("series_id").distinct(), FOLDS).select("series_id", others.alias("pool"))
        weights = ens.weights(ev.mean_ap_by_pool(flags, truth, submissions, members, FOLDS)).withColumnRenamed("pool", "fold")
        found = with_folds(checked_candidates(spark, data_dir).where("ok"), FOLDS).join(weights, ["submission_id", "fold"])
        columns = ["row_id", "submission_id", "series_id", "event", "step", "total"]
        return ens.merge_detections(found.select(*columns, (F.col("weight") * F.col("score")).alias("value")))

    events = stage(spark, "ensemble_events", fp, build)
    write_events_csv(events, stage_path(spark, "ensemble_csv", fp))
    return events


def nearest_truth_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid detection: distance to the nearest annotated event of its kind."""
    src.start(spark)
    truth = src.truth(spark, data_dir).select("series_id", "event", "step")
    checked = checked_candidates(spark, data_dir)
    det = checked.where("ok").select("row_id", "submission_id", "series_id", "event", "step")
    return ev.nearest_truth(det, truth).select(
        "row_id", "submission_id", "series_id", "event", "step", "distance", "within_360"
    )


def candidate_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission and score decile: detections, matches within 360 steps, rate."""
    src.start(spark)
    near = nearest_truth_distance(spark, data_dir)
    scores = src.raw_candidates(spark, data_dir).dropDuplicates(["row_id"]).select("row_id", "score")
    rows = near.join(scores, "row_id").withColumn(
        "bucket", F.least(F.lit(9), F.floor(F.col("score") * 10)).cast("int")
    )
    return rows.groupBy("submission_id", "bucket").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count(F.when(F.col("within_360"), 1)).alias("matched"),
    ).withColumn("match_rate", F.col("matched") / F.col("detections"))


def detected_vs_annotated_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission, recording and night: annotated and nearest detected steps and their differences."""
    src.start(spark)
    checked = checked_candidates(spark, data_dir)
    submissions = src.raw_candidates(spark, data_dir).select("submission_id").distinct()
    return ev.compare_nights(src.annotations(spark, data_dir), checked.where("ok"), submissions)


def nonwear_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half an hour or more without motion at one arm angle: the device was not worn."""
    src.start(spark)
    return aud.motionless_periods(src.prepared_rows(spark, data_dir, "train"))


def rest_activity_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regular each wearer's days are, and when they are most and least active, while the device is worn."""
    src.start(spark)
    samples = src.prepared_rows(spark, data_dir, "train")
    return daily_rhythm(hourly_motion(samples, aud.motionless_periods(samples)), samples)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training recording: rows, samples, step and time range, nulls, days."""
    src.start(spark)
    return aud.series_profile(src.raw_train(spark, data_dir), prepared_train_stage(spark, data_dir))


def step_regularity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording: gaps, missing steps, time mismatches and repeated rows."""
    src.start(spark)
    return aud.step_regularity(src.raw_train(spark, data_dir), prepared_train_stage(spark, data_dir))


def timestamp_offset_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples where a recording's UTC offset changes."""
    src.start(spark)
    return aud.offset_changes(src.raw_train(spark, data_dir))


def duplicate_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording: repeated rows and conflicting keys before de-duplication."""
    src.start(spark)
    return aud.duplicate_report(src.raw_train(spark, data_dir))
