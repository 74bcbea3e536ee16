"""Feature scaling by sample standard deviation, without centring.

Training divides by the deviation of each recording, inference by the
deviation of the whole table. Deviations are one aggregation with map-side
partial aggregates: per recording a table with one row per recording, for the
whole table a single row, read once and applied as constants. A value whose
deviation is 0 or null is only cast to float.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.plans.ordered import bucket_of

#: Steps of a recording (about 120 days) that are scaled in one part.
PART_STEPS = 1 << 21


def _scaled(c: str, s: str | F.Column) -> F.Column:
    sd = F.col(s) if isinstance(s, str) else s
    return (
        F.when(sd.isNotNull() & (sd != 0), F.col(c) / sd).otherwise(F.col(c)).cast("float").alias(c)
    )


def feature_deviations(df: DataFrame, features: list[str], by: list[str] | None = None) -> DataFrame:
    """Sample standard deviation of each feature (``_sd_<name>``), overall or per ``by``."""
    aggs = [F.stddev_samp(f).alias(f"_sd_{f}") for f in features]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def deviations_by_part(df: DataFrame, features: list[str], key: str = "series_id", part_steps: int = PART_STEPS) -> DataFrame:
    """Each recording's deviations, once for every ``_part`` of ``part_steps`` steps it spans: one for all but long ones."""
    steps = F.sequence(F.min(bucket_of("step", part_steps)), F.max(bucket_of("step", part_steps)))
    found = df.groupBy(key).agg(steps.alias("_parts"), *[F.stddev_samp(f).alias(f"_sd_{f}") for f in features])
    return found.withColumn("_part", F.explode("_parts")).drop("_parts")


def scale_per_series(df: DataFrame, features: list[str], key: str = "series_id", part_steps: int = PART_STEPS) -> DataFrame:
    """Divide each feature by its deviation over the rows of the same recording.

    A long recording's rows are joined in several parts, so not in one task.
    """
    sd = deviations_by_part(df, features, key, part_steps)
    joined = df.withColumn("_part", bucket_of("step", part_steps)).join(sd, [key, "_part"])
    others = [c for c in df.columns if c not in features]
    return joined.select(*others, *[_scaled(f, f"_sd_{f}") for f in features]).select(*df.columns)


def scale_global(df: DataFrame, features: list[str], deviations: DataFrame | None = None) -> DataFrame:
    """Divide each feature by its deviation over the whole table (or ``deviations``).

    The deviations are one global aggregate, exactly one row, so the scaling
    reads it once and divides by constants inside the same codegen stage.
    """
    sd = deviations if deviations is not None else feature_deviations(df, features)
    row = sd.select(*[f"_sd_{f}" for f in features]).first()
    others = [c for c in df.columns if c not in features]
    values = {f: (row[f"_sd_{f}"] if row is not None else None) for f in features}
    scaled = [_scaled(f, F.lit(values[f]).cast("double")) for f in features]
    return df.select(*others, *scaled).select(*df.columns)


def feature_moments(df: DataFrame, features: list[str], by: list[str] | None = None) -> DataFrame:
    """``feature``, ``samples`` (not null), ``mean`` and ``std`` of each feature, overall or per ``by``, from one scan."""
    by = by or []
    found = df.groupBy(*by).agg(*[F.struct(F.lit(f).alias("feature"), F.count(f).alias("samples"), F.avg(f).alias("mean"), F.stddev_samp(f).alias("std")).alias(f"_m_{f}") for f in features])
    return found.select(*by, F.explode(F.array(*[f"_m_{f}" for f in features])).alias("_m")).select(*by, "_m.*")


def deviation_table(deviations: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: feature name and its deviation."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_sd_{f}").alias("std")) for f in features])
    )
    return deviations.select(stacked.alias("_r")).select("_r.feature", "_r.std")
