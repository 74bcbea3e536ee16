"""Ingest: raw samples and annotations to typed, de-duplicated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.functions.columns import (
    calendar_parts,
    normalise_event,
    parse_local_timestamp,
    quantize_angle,
    quantize_motion,
)
from somnus.plans.ordered import BUCKET_STEPS, add_positions, bucket_of, bucket_starts

PREPARED_COLUMNS = [
    "series_id",
    "step",
    "timestamp",
    "anglez",
    "enmo",
    "year",
    "month",
    "day",
    "hour",
]

ANNOTATION_COLUMNS = [
    "series_id",
    "night",
    "event",
    "step",
    "timestamp",
    "year",
    "month",
    "day",
    "hour",
]


def parse_series(raw: DataFrame) -> DataFrame:
    """Typed samples: UTC instant, UTC calendar parts, quantised angle and motion.

    One projection, row by row; no de-duplication.
    """
    ts = parse_local_timestamp("timestamp")
    parsed = raw.select(
        "series_id",
        "step",
        ts.alias("timestamp"),
        quantize_angle("anglez").alias("anglez"),
        quantize_motion("enmo").alias("enmo"),
    )
    return parsed.withColumns(calendar_parts("timestamp"))


def prepare_series(raw: DataFrame, bucket_width: int = BUCKET_STEPS) -> DataFrame:
    """One row per distinct (series_id, step), parsed, with its position ``pos``.

    Repeated samples are exact copies and count once, whatever their place in
    the file. ``pos`` is the 0-based row position within the recording in step
    order; rolling windows count rows, so every later ordered operator uses it.
    The de-duplication and ranking share one shuffle keyed by recording and
    step bucket, so a long recording is spread over many tasks.
    """
    return add_positions(parse_series(raw), "series_id", "step", "pos", bucket_width, dedup=True)


def rank_in_buckets(raw: DataFrame, parts: int, bucket_width: int = BUCKET_STEPS) -> DataFrame:
    """One parsed row per distinct (series_id, step), with its ``step_bucket`` and its 0-based ``rank`` in it.

    The raw samples are read and shuffled once, by recording and step bucket,
    into ``parts`` parts.
    """
    rows = parse_series(raw).withColumn("step_bucket", bucket_of("step", bucket_width)).repartition(parts, "series_id", "step_bucket")
    w = Window.partitionBy("series_id", "step_bucket").orderBy("step")
    ranked = rows.withColumn("rank", F.dense_rank().over(w) - 1).withColumn("_first", F.rank().over(w) == F.row_number().over(w))
    return ranked.where("_first").drop("_first")


def starts_of_buckets(ranked: DataFrame) -> DataFrame:
    """``series_id``, ``step_bucket`` and ``start``: the recording's rows before the bucket. One row for each bucket."""
    sizes = ranked.groupBy("series_id", "step_bucket").agg((F.max("rank") + 1).alias("rows"))
    return bucket_starts(sizes, "series_id", "step_bucket", "rows", "start")


def place_in_recording(ranked: DataFrame, starts: DataFrame) -> DataFrame:
    """``ranked`` with ``pos``, the 0-based row position within the recording, instead of ``rank``."""
    placed = ranked.join(starts, ["series_id", "step_bucket"])
    return placed.withColumn("pos", F.col("start") + F.col("rank")).drop("start", "rank")


def prepare_annotations(raw: DataFrame) -> DataFrame:
    """One row per (series_id, night, normalised event), timestamps parsed.

    Labels are trimmed and lower-cased; labels other than onset and wakeup are
    left out. Among rows sharing (series_id, night, event) the one with a
    non-null step wins, then the smaller step. Null-step nights are kept.
    """
    normal = raw.withColumn("event", normalise_event("event")).where(
        F.col("event").isin("onset", "wakeup")
    )
    best = normal.groupBy("series_id", "night", "event").agg(
        F.min_by(
            F.struct("step", "timestamp"),
            F.struct(F.col("step").isNull(), F.col("step"), F.col("timestamp").isNull(), F.col("timestamp")),
        ).alias("_best")
    )
    parsed = best.select(
        "series_id",
        "night",
        "event",
        F.col("_best.step").alias("step"),
        parse_local_timestamp(F.col("_best.timestamp")).alias("timestamp"),
    )
    return parsed.withColumns(calendar_parts("timestamp")).select(*ANNOTATION_COLUMNS)
