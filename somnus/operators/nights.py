"""Detected sleep night by night: a diary, and annotations whose other half was never noted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnus.functions.columns import parse_local_timestamp
from somnus.operators.annotations import label_samples
from somnus.operators.evaluation import HALF_DAY_STEPS
from somnus.plans.ordered import totals_upto

MINUTE_STEPS = 12


def night_steps(annotations: DataFrame) -> DataFrame:
    """Annotated ``onset`` and ``wakeup`` step of each recording's night, and which of them is ``missing`` alone."""
    step = lambda kind: F.max(F.when(F.col("event") == kind, F.col("step"))).alias(kind)
    none = {kind: F.col(kind).isNull() for kind in ("onset", "wakeup")}
    missing = F.when(none["onset"] & ~none["wakeup"], "onset").when(none["wakeup"] & ~none["onset"], "wakeup")
    return annotations.groupBy("series_id", "night").agg(step("onset"), step("wakeup")).withColumn("missing", missing)


def complete_nights(nights: DataFrame, periods: DataFrame) -> DataFrame:
    """Fill a night's missing step from the longest detected period within half a day of the other one.

    Ties go to the earlier period. Periods and gaps meet in buckets of half a
    day, so a recording's nights aren't paired with all of its periods.
    """
    start = F.when(F.col("missing") == "wakeup", F.col("onset")).otherwise(F.col("wakeup") - HALF_DAY_STEPS)
    buckets = lambda first, last: F.explode(F.sequence(F.floor(first / HALF_DAY_STEPS), F.floor(last / HALF_DAY_STEPS))).alias("bucket")
    gaps = nights.where("missing IS NOT NULL").select("series_id", "night", start.alias("start"))
    gaps = gaps.select("*", buckets(F.col("start"), F.col("start") + HALF_DAY_STEPS))
    found = periods.select("series_id", F.col("onset").alias("from"), F.col("wakeup").alias("to"), buckets(F.col("onset"), F.col("wakeup")))
    near = gaps.join(found, ["series_id", "bucket"]).where((F.col("to") > F.col("start")) & (F.col("from") < F.col("start") + HALF_DAY_STEPS))
    longest = near.groupBy("series_id", "night").agg(F.max_by(F.struct("from", "to"), F.struct(F.col("to") - F.col("from"), -F.col("from"))).alias("best"))
    filled = lambda kind, end: F.when(F.col("missing") == kind, F.col(f"best.{end}")).otherwise(F.col(kind)).alias(kind)
    return nights.join(longest, ["series_id", "night"], "left").select("series_id", "night", filled("onset", "from"), filled("wakeup", "to"), "missing")


def annotation_rows(nights: DataFrame, annotated: DataFrame, samples: DataFrame) -> DataFrame:
    """Two annotations for each night that has both steps, with time texts from ``annotated`` or else from the samples."""
    each = F.explode(F.array(*[F.struct(F.lit(kind).alias("event"), F.col(kind).alias("step")) for kind in ("onset", "wakeup")]))
    rows = nights.where("onset IS NOT NULL AND wakeup IS NOT NULL").select("series_id", "night", each.alias("e")).select("series_id", "night", "e.*")
    noted = annotated.groupBy("series_id", "step").agg(F.min("timestamp").alias("noted"))
    wanted = rows.select("series_id", "step").distinct()
    sampled = samples.join(wanted, ["series_id", "step"], "left_semi").groupBy("series_id", "step").agg(F.min("timestamp").alias("sampled"))
    timed = rows.join(noted, ["series_id", "step"], "left").join(sampled, ["series_id", "step"], "left")
    return timed.select("series_id", "night", "event", "step", F.coalesce("noted", "sampled").alias("timestamp"))


def local_night(text: str) -> Column:
    """The date on which the night of a local time text began; nights run from noon to noon. Null for unreadable text."""
    morning = F.substring(text, 12, 2).try_cast("int") < 12
    return F.when(parse_local_timestamp(text).isNotNull(), F.date_sub(F.substring(text, 1, 10).try_cast("date"), morning.cast("int")))


def sleep_diary(samples: DataFrame, nonwear: DataFrame, periods: DataFrame) -> DataFrame:
    """One row for each recording's night with samples: time worn, sleep periods and the ends of the longest.

    A period belongs to the night of its onset. It is left out if the device
    was off for more than half of its samples.
    """
    distinct = samples.select("series_id", "step", "timestamp").dropDuplicates(["series_id", "step"])
    off = nonwear.select("series_id", F.col("first_step").alias("onset"), F.col("last_step").alias("wakeup"))
    rows = label_samples(distinct, off).select("series_id", "step", "timestamp", local_night("timestamp").alias("night"), F.lit(1).alias("samples"), F.col("asleep").cast("int").alias("off"))
    rows = rows.checkpoint()  # read for nights, for periods and for their ends
    at = lambda *steps: periods.select("series_id", F.explode(F.array(*steps)).alias("step")).distinct()
    sums = totals_upto(at(F.col("onset") - 1, F.col("wakeup") - 1), rows, ["samples", "off"])
    ends = rows.join(at("onset", "wakeup"), ["series_id", "step"]).select("series_id", "step", "timestamp", "night")
    worn = periods
    for kind in ("onset", "wakeup"):
        named = lambda table, shift, *columns: table.select("series_id", (F.col("step") + shift).alias(kind), *[F.col(c).alias(f"{kind}_{c}") for c in columns])
        worn = worn.join(named(sums, 1, "samples", "off"), ["series_id", kind]).join(named(ends, 0, "timestamp", "night"), ["series_id", kind])
    inside = lambda c: F.col(f"wakeup_{c}") - F.col(f"onset_{c}")
    length = F.col("wakeup") - F.col("onset")
    slept = worn.where(2 * inside("off") <= inside("samples")).groupBy("series_id", F.col("onset_night").alias("night")).agg(
        F.count("*").alias("sleep_periods"),
        (F.sum(length) / MINUTE_STEPS).alias("sleep_minutes"),
        F.max_by(F.struct("onset_timestamp", "wakeup_timestamp"), F.struct(length, -F.col("onset"))).alias("longest"),
    )
    nights = rows.where("night IS NOT NULL").groupBy("series_id", "night").agg(F.count("*").alias("samples"), F.sum("off").alias("nonwear_samples"))
    return nights.join(slept, ["series_id", "night"], "left").select(
        "series_id", "night", "samples", "nonwear_samples",
        F.coalesce("sleep_periods", F.lit(0)).alias("sleep_periods"),
        F.coalesce("sleep_minutes", F.lit(0.0)).alias("sleep_minutes"),
        F.col("longest.onset_timestamp").alias("onset"),
        F.col("longest.wakeup_timestamp").alias("wakeup"),
    )
