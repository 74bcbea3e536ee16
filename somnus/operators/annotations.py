"""Annotation validation, pairing into sleep intervals and sample labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.plans.ordered import BUCKET_STEPS, add_positions, bucket_of, totals_upto


def kind_counts(annotations: DataFrame) -> DataFrame:
    """Onset and wakeup rows per series, null steps included; a missing kind counts 0."""
    return annotations.groupBy("series_id").agg(
        F.count(F.when(F.col("event") == "onset", 1)).alias("onset_counts"),
        F.count(F.when(F.col("event") == "wakeup", 1)).alias("wakeup_counts"),
    )


def count_mismatches(counts: DataFrame) -> DataFrame:
    """Series whose onset and wakeup counts differ."""
    return counts.where(F.col("onset_counts") != F.col("wakeup_counts"))


def validate(annotations: DataFrame) -> DataFrame:
    """Per series: counts, ``balanced`` (equal counts) and ``usable``.

    A usable series is balanced and has at least one row with both a step and
    a timestamp. A series whose steps are all null is balanced, not usable.
    """
    return annotations.groupBy("series_id").agg(
        F.count(F.when(F.col("event") == "onset", 1)).alias("onset_counts"),
        F.count(F.when(F.col("event") == "wakeup", 1)).alias("wakeup_counts"),
        F.max(F.col("step").isNotNull() & F.col("timestamp").isNotNull()).alias("_complete"),
    ).select(
        "series_id",
        "onset_counts",
        "wakeup_counts",
        (F.col("onset_counts") == F.col("wakeup_counts")).alias("balanced"),
        ((F.col("onset_counts") == F.col("wakeup_counts")) & F.col("_complete")).alias("usable"),
    )


def clean(annotations: DataFrame, validation: DataFrame) -> DataFrame:
    """Rows of balanced series, unchanged."""
    return annotations.join(validation.where("balanced").select("series_id"), "series_id", "left_semi")


def quarantine(annotations: DataFrame, validation: DataFrame) -> DataFrame:
    """Rows of unbalanced series, unchanged: the ones ``clean`` removes."""
    return annotations.join(validation.where("balanced").select("series_id"), "series_id", "left_anti")


def sample_series_ids(samples: DataFrame) -> DataFrame:
    """Distinct series ids of a sample table (map-side partial aggregation)."""
    return samples.select("series_id").distinct()


def usable_series(validation: DataFrame, samples: DataFrame) -> DataFrame:
    """Usable series that also have samples."""
    return (
        validation.where("usable")
        .select("series_id")
        .join(sample_series_ids(samples), "series_id", "left_semi")
    )


def sleep_intervals(annotations: DataFrame, bucket_width: int = BUCKET_STEPS) -> DataFrame:
    """Pair the k-th non-null onset step with the k-th non-null wakeup step.

    Steps of each kind are ranked ascending per series; surplus steps of
    either kind are dropped. An inverted pair (onset above wakeup) is kept.
    Ranks come from ``add_positions``, so no series is ranked in one task.
    """
    ranked = add_positions(
        annotations.where(F.col("step").isNotNull()).select("series_id", "event", "step"),
        ["series_id", "event"],
        "step",
        "_rank",
        bucket_width,
    )
    onsets = ranked.where(F.col("event") == "onset").select(
        "series_id", "_rank", F.col("step").alias("onset")
    )
    wakeups = ranked.where(F.col("event") == "wakeup").select(
        "series_id", "_rank", F.col("step").alias("wakeup")
    )
    return onsets.join(wakeups, ["series_id", "_rank"]).select(
        "series_id", (F.col("_rank") + 1).cast("int").alias("interval"), "onset", "wakeup"
    )


def label_samples(
    samples: DataFrame, intervals: DataFrame, bucket_width: int = BUCKET_STEPS
) -> DataFrame:
    """Add ``asleep``: the step lies in a closed [onset, wakeup] interval of its series.

    Intervals become +1 at the onset and -1 after the wakeup; a sample is
    asleep when the running total of those marks up to its step is positive.
    The running total is taken per (series, step bucket) and completed with
    the totals of earlier buckets from a small per-bucket table, so overlaps
    merge, no sample is duplicated and no series is handled by one task.
    Inverted pairs cover nothing and are left out.
    """
    valid = intervals.where(F.col("onset") <= F.col("wakeup"))
    marks = valid.select("series_id", F.col("onset").alias("step"), F.lit(1).alias("_delta")).unionByName(
        valid.select("series_id", (F.col("wakeup") + 1).alias("step"), F.lit(-1).alias("_delta"))
    )
    marks = marks.withColumn("_bucket", bucket_of("step", bucket_width))
    rows = samples.withColumn("_bucket", bucket_of("step", bucket_width))
    # One row per bucket that has samples or marks: marks of all earlier buckets.
    per_bucket = (
        marks.groupBy("series_id", "_bucket")
        .agg(F.sum("_delta").alias("_tot"))
        .unionByName(rows.select("series_id", "_bucket").distinct().withColumn("_tot", F.lit(0).cast("long")))
        .groupBy("series_id", "_bucket")
        .agg(F.sum("_tot").alias("_tot"))
    )
    carry = per_bucket.select(
        "series_id",
        "_bucket",
        F.coalesce(
            F.sum("_tot").over(
                Window.partitionBy("series_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_carry"),
    )
    both = rows.withColumn("_delta", F.lit(0)).withColumn("_sample", F.lit(True)).unionByName(
        marks.withColumn("_sample", F.lit(False)), allowMissingColumns=True
    )
    w = (
        Window.partitionBy("series_id", "_bucket")
        .orderBy("step", "_sample")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    labelled = both.withColumn("_run", F.sum("_delta").over(w)).where("_sample")
    return (
        labelled.join(carry, ["series_id", "_bucket"], "left")
        .withColumn("asleep", (F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_run")) > 0)
        .drop("_bucket", "_delta", "_sample", "_run", "_carry")
    )


def drop_incomplete_nights(annotations: DataFrame) -> DataFrame:
    """Keep nights with exactly one onset and one wakeup, both with steps, onset first.

    Other nights are dropped whole; series are never dropped as a whole.
    """
    nights = annotations.groupBy("series_id", "night").agg(
        F.count(F.when(F.col("event") == "onset", 1)).alias("_on"),
        F.count(F.when(F.col("event") == "wakeup", 1)).alias("_off"),
        F.count(F.when(F.col("step").isNull(), 1)).alias("_nulls"),
        F.max(F.when(F.col("event") == "onset", F.col("step"))).alias("_on_step"),
        F.max(F.when(F.col("event") == "wakeup", F.col("step"))).alias("_off_step"),
    )
    good = nights.where(
        (F.col("_on") == 1)
        & (F.col("_off") == 1)
        & (F.col("_nulls") == 0)
        & (F.col("_on_step") < F.col("_off_step"))
    ).select("series_id", "night")
    return annotations.join(good, ["series_id", "night"], "left_semi")


def unworn_nights(annotations: DataFrame) -> DataFrame:
    """Per series: nights, nights with every step null, nights with some steps null."""
    nights = annotations.groupBy("series_id", "night").agg(
        F.count(F.when(F.col("step").isNull(), 1)).alias("_nulls"),
        F.count(F.col("step")).alias("_steps"),
    )
    return nights.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("nights"),
        F.count(F.when(F.col("_steps") == 0, 1)).alias("null_nights"),
        F.count(F.when((F.col("_nulls") > 0) & (F.col("_steps") > 0), 1)).alias("half_null_nights"),
    )


def orphans(annotations_raw: DataFrame, samples_raw: DataFrame) -> DataFrame:
    """Ids found on one side only, with their raw row counts on that side."""
    a = annotations_raw.groupBy("series_id").agg(F.count(F.lit(1)).alias("_a"))
    s = samples_raw.groupBy("series_id").agg(F.count(F.lit(1)).alias("_s"))
    both = a.join(s, "series_id", "full")
    return both.where(F.col("_a").isNull() | F.col("_s").isNull()).select(
        "series_id",
        F.when(F.col("_s").isNull(), F.lit("annotations_only")).otherwise(F.lit("samples_only")).alias("side"),
        F.coalesce("_a", "_s").cast("long").alias("rows"),
    )


def step_mismatches(annotations: DataFrame, prepared: DataFrame) -> DataFrame:
    """Annotations whose step has no sample, or whose instant differs from it."""
    ann = annotations.where(F.col("step").isNotNull())
    samples = prepared.select("series_id", "step", F.col("timestamp").alias("_sample_ts"), F.lit(True).alias("_found"))
    joined = ann.join(samples, ["series_id", "step"], "left")
    problem = (
        F.when(F.col("_found").isNull(), F.lit("no_sample"))
        .when(
            F.col("timestamp").isNull()
            | F.col("_sample_ts").isNull()
            | (F.col("timestamp") != F.col("_sample_ts")),
            F.lit("time_differs"),
        )
    )
    return (
        joined.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("series_id", "night", "event", "step", "problem")
    )


def attach_events(prepared: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join putting each annotation's kind on the sample with its step."""
    ann = annotations.where(F.col("step").isNotNull()).select("series_id", "step", "event")
    return prepared.join(ann, ["series_id", "step"], "left")


def annotated_days(prepared: DataFrame, annotations: DataFrame) -> DataFrame:
    """Samples on UTC dates on which their series has an annotation with a timestamp."""
    days = (
        annotations.where(F.col("timestamp").isNotNull())
        .select("series_id", F.to_date("timestamp").alias("_date"))
        .distinct()
    )
    return (
        prepared.withColumn("_date", F.to_date("timestamp"))
        .join(days, ["series_id", "_date"], "left_semi")
        .drop("_date")
    )


def interval_durations(intervals: DataFrame, annotations: DataFrame) -> DataFrame:
    """Per interval: onset and wakeup steps, the onset's UTC time, minutes asleep."""
    onset_times = (
        annotations.where((F.col("event") == "onset") & F.col("step").isNotNull())
        .groupBy("series_id", F.col("step").alias("onset"))
        .agg(F.min("timestamp").alias("onset_time"))
    )
    return intervals.join(onset_times, ["series_id", "onset"], "left").select(
        "series_id",
        "interval",
        "onset",
        "wakeup",
        "onset_time",
        ((F.col("wakeup") - F.col("onset")) * F.lit(5.0) / F.lit(60.0)).alias("minutes"),
    )


def interval_confidence(intervals: DataFrame, scored: DataFrame) -> DataFrame:
    """Per interval: ``scored`` rows from onset to wakeup and their mean ``probability``, null without any.

    Both come from running totals at the interval's ends, so rows in several
    overlapping intervals count in each. Probabilities are added in billionths:
    sums are exact and don't depend on the order.
    """
    rows = scored.select("series_id", "step", F.round(F.col("probability") * 1e9).cast("long").alias("billionths"), F.lit(1).alias("rows"), F.col("probability").isNotNull().cast("int").alias("known"))
    ends = intervals.where("onset <= wakeup")
    points = ends.select("series_id", F.explode(F.array(F.col("onset") - 1, "wakeup")).alias("step"))
    values = ["billionths", "rows", "known"]
    totals = totals_upto(points, rows, values).checkpoint()
    at = lambda name, side: totals.select("series_id", F.col("step").alias(name), *[F.col(v).alias(f"{side}_{v}") for v in values])
    found = intervals.withColumn("before", F.when(F.col("onset") <= F.col("wakeup"), F.col("onset") - 1))
    found = found.join(at("before", "low"), ["series_id", "before"], "left").join(at("wakeup", "high"), ["series_id", "wakeup"], "left")
    inside = {v: F.when(F.col("before").isNotNull(), F.col(f"high_{v}") - F.col(f"low_{v}")).otherwise(0) for v in values}
    mean = F.when(inside["known"] > 0, inside["billionths"] / inside["known"] / 1e9)
    return found.select("series_id", "interval", "onset", "wakeup", inside["rows"].cast("long").alias("rows"), mean.alias("mean_probability"))


def label_balance(labels: DataFrame) -> DataFrame:
    """Per series: samples, asleep samples and their share."""
    return labels.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("asleep"), 1)).alias("asleep_samples"),
    ).withColumn("asleep_share", F.col("asleep_samples") / F.col("samples"))


def asleep_share_by_hour(labels: DataFrame) -> DataFrame:
    """Per UTC hour of day: samples, asleep samples and their share."""
    return labels.groupBy("hour").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("asleep"), 1)).alias("asleep_samples"),
    ).withColumn("share", F.col("asleep_samples") / F.col("samples"))
