"""Shared inputs of the jobs: raw and prepared tables of a data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from somnus.jobs.stages import bucketed_stage, fingerprint, stage
from somnus.operators import annotations as ann
from somnus.operators.ingest import place_in_recording, prepare_annotations, rank_in_buckets, starts_of_buckets
from somnus.session import input_bytes, split_wide_code, spread_shuffles, use_utc
from somnus.sources.io import read_annotations, read_candidates, read_series


def path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def start(spark: SparkSession) -> None:
    use_utc(spark)
    split_wide_code(spark)


def raw_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_series(spark, path(data_dir, "train_series"))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_annotations(spark, path(data_dir, "train_events"))


def raw_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_candidates(spark, path(data_dir, "candidate_events"))


#: Bytes of raw samples for each bucket of the prepared table, and the most buckets it has.
#: A task sorts a whole bucket, and a sample takes about 8 bytes in the raw file: 1 million rows.
BUCKET_BYTES, MOST_BUCKETS = 8 << 20, 1 << 16
#: Bytes of raw samples for each part of a shuffle, about half a million rows.
SHUFFLE_BYTES = 4 << 20


def bucket_count(raw_bytes: int) -> int:
    return min(MOST_BUCKETS, max(8, -(-raw_bytes // BUCKET_BYTES)))


def prepared_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Prepared samples of the raw table ``name``, each with its ``rank`` in its ``step_bucket``.

    Written once for each input, in buckets by recording and step bucket.
    """
    raw = path(data_dir, f"{name}_series")
    size = input_bytes(spark, raw)
    spread_shuffles(spark, size // SHUFFLE_BYTES)
    buckets = bucket_count(size)
    keys = ["series_id", "step_bucket"]
    return bucketed_stage(spark, f"prepared_{name}", fingerprint(raw), lambda: rank_in_buckets(read_series(spark, raw), buckets), keys, [*keys, "step"], buckets)


def prepared_samples(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``prepared_rows`` with each row's position in its recording, ``pos``."""
    rows = prepared_rows(spark, data_dir, name)
    starts = stage(spark, f"prepared_{name}_starts", fingerprint(path(data_dir, f"{name}_series")), lambda: starts_of_buckets(rows))
    return place_in_recording(rows, starts)


def annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_annotations(raw_events(spark, data_dir))


def _annotation_stage(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A small table made from the annotations, written once and read by every job that needs it."""
    return stage(spark, f"annotations_{name}", fingerprint(path(data_dir, "train_events"), path(data_dir, "train_series")), build)


def validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _annotation_stage(spark, data_dir, "validation", lambda: ann.validate(annotations(spark, data_dir)))


def clean_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _annotation_stage(spark, data_dir, "clean", lambda: ann.clean(annotations(spark, data_dir), validation(spark, data_dir)))


def quarantined_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _annotation_stage(spark, data_dir, "quarantine", lambda: ann.quarantine(annotations(spark, data_dir), validation(spark, data_dir)))


def usable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _annotation_stage(spark, data_dir, "usable", lambda: ann.usable_series(validation(spark, data_dir), raw_train(spark, data_dir)))


def intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _annotation_stage(spark, data_dir, "intervals", lambda: ann.sleep_intervals(clean_annotations(spark, data_dir)))


def truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean annotations with a step: the events detections are scored against."""
    return clean_annotations(spark, data_dir).where("step IS NOT NULL")
