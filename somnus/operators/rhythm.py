"""Measures of the daily rhythm of rest and activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnus.operators.annotations import label_samples


def hourly_motion(prepared: DataFrame, nonwear: DataFrame) -> DataFrame:
    """Mean motion ``x`` per recording and clock hour ``h`` (hours since 1970, UTC), without the periods in ``nonwear``."""
    samples = prepared.where("enmo IS NOT NULL AND timestamp IS NOT NULL").select("series_id", "step", "timestamp", "enmo")
    periods = nonwear.select("series_id", F.col("first_step").alias("onset"), F.col("last_step").alias("wakeup"))
    worn = label_samples(samples, periods).where("NOT asleep")
    return worn.groupBy("series_id", F.floor(F.unix_seconds("timestamp") / 3600).alias("h")).agg(F.avg("enmo").alias("x"))


def _spans(day: str, hours: int, sign: int) -> Column:
    """For each hour of day: the mean of ``day`` over ``hours`` hours from there on, and ``sign`` times that hour."""
    twice = F.concat(day, day)
    total = lambda start: F.aggregate(F.slice(twice, start + 1, hours), F.lit(0.0), lambda a, b: a + b)
    return F.transform(F.sequence(F.lit(0), F.lit(23)), lambda s: F.struct((total(s) / hours).alias("mean"), (s * sign).alias("hour")))


def daily_rhythm(hourly: DataFrame, series: DataFrame) -> DataFrame:
    """One row of rhythm measures for each recording in ``series``.

    Stability compares the average day with all hours, variability successive
    hours with all hours. ``m10`` and ``l5`` are the ten most and five least
    active hours in a row of the average day. What has nothing to average or
    would be divided by 0 is null, as is every measure of the average day
    unless each hour of it has samples.
    """
    whole = Window.partitionBy("series_id")
    before = F.lag(F.struct("h", "x")).over(whole.orderBy("h"))
    rows = hourly.select("*", F.avg("x").over(whole).alias("mean"), before.alias("before"))
    spread = F.when(F.max("x") > F.min("x"), F.avg((F.col("x") - F.col("mean")) ** 2))
    change = F.when(F.col("before.h") == F.col("h") - 1, (F.col("x") - F.col("before.x")) ** 2)
    overall = rows.groupBy("series_id").agg(F.count("*").alias("hours"), F.first("mean").alias("mean"), spread.alias("spread"), F.avg(change).alias("change"))
    average = hourly.groupBy("series_id", (F.col("h") % 24).alias("hour")).agg(F.avg("x").alias("x"))
    days = average.groupBy("series_id").agg(F.sort_array(F.collect_list(F.struct("hour", "x"))).alias("day")).where(F.size("day") == 24)
    days = days.select("series_id", F.col("day.x").alias("day"))
    days = days.select("*", F.array_max(_spans("day", 10, -1)).alias("most"), F.array_min(_spans("day", 5, 1)).alias("least"))
    squares = F.aggregate("day", F.lit(0.0), lambda total, x: total + (x - F.col("mean")) ** 2)
    m10, l5 = F.col("most.mean"), F.col("least.mean")
    return series.select("series_id").distinct().join(overall, "series_id", "left").join(days, "series_id", "left").select(
        "series_id",
        F.coalesce("hours", F.lit(0)).alias("hours"),
        (F.col("change") / F.col("spread")).alias("intradaily_variability"),
        (squares / 24 / F.col("spread")).alias("interdaily_stability"),
        m10.alias("m10"),
        (-F.col("most.hour")).alias("m10_hour"),
        l5.alias("l5"),
        F.col("least.hour").alias("l5_hour"),
        ((m10 - l5) / F.nullif(m10 + l5, F.lit(0.0))).alias("relative_amplitude"),
    )
