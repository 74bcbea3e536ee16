"""Declared input schemas and the names of derived columns."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Raw accelerometer samples (train and test recordings share it).
SERIES_SCHEMA = StructType(
    [
        StructField("series_id", StringType()),
        StructField("step", LongType()),
        StructField("timestamp", StringType()),
        StructField("anglez", FloatType()),
        StructField("enmo", FloatType()),
    ]
)

# Raw sleep annotations: one onset and one wakeup per night.
ANNOTATION_SCHEMA = StructType(
    [
        StructField("series_id", StringType()),
        StructField("night", IntegerType()),
        StructField("event", StringType()),
        StructField("step", LongType()),
        StructField("timestamp", StringType()),
    ]
)

# Candidate event files submitted by detection models.
CANDIDATE_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("submission_id", IntegerType()),
        StructField("series_id", StringType()),
        StructField("step", LongType()),
        StructField("event", StringType()),
        StructField("score", DoubleType()),
    ]
)

# Detected events, the submission format.
EVENT_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("series_id", StringType()),
        StructField("step", LongType()),
        StructField("event", StringType()),
        StructField("score", DoubleType()),
    ]
)

# Sampling rate: one sample every 5 seconds.
STEPS_PER_MINUTE = 12
STEPS_PER_DAY = 17280
SECONDS_PER_STEP = 5

# Window lengths of the rolling features, in minutes.
WINDOW_MINUTES = (5, 30, 120, 480)

# Shortest sleep period kept by decoding: 30 minutes.
MIN_PERIOD_STEPS = 12 * 30

EVENT_KINDS = ("onset", "wakeup")

ID_COLUMNS = ["series_id", "step", "timestamp"]


def full_feature_names(minutes=WINDOW_MINUTES) -> list[str]:
    """The 24 rolling features, grouped by window length."""
    names = []
    for m in minutes:
        names += [f"enmo_{m}m_mean", f"enmo_{m}m_max"]
        for var in ("enmo", "anglez"):
            names += [f"{var}_1v_{m}m_mean", f"{var}_1v_{m}m_max"]
    return names


def compact_feature_names(minutes=WINDOW_MINUTES) -> list[str]:
    """The 12 compact features: motion level at every width, changes at the first."""
    names = []
    for m in minutes:
        names += [f"enmo_{m}m_mean", f"enmo_{m}m_max"]
    first = minutes[0]
    for var in ("enmo", "anglez"):
        names += [f"{var}_1v_{first}m_mean", f"{var}_1v_{first}m_max"]
    return names


FULL_FEATURES = full_feature_names()
COMPACT_FEATURES = compact_feature_names()
