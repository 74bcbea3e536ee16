"""A data folder of made-up recordings: the wearer sleeps from 22:00 to 06:00 and moves at other times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY = 17_280
NIGHT = (int(10 / 24 * DAY), int(18 / 24 * DAY))  # recordings start at noon


def _samples(spark: SparkSession, names: list[str], days: int) -> DataFrame:
    rows = spark.range(days * DAY).withColumn("series_id", F.explode(F.array(*map(F.lit, names))))
    draw = lambda salt: F.pmod(F.xxhash64("series_id", "id", F.lit(salt)), F.lit(10_000)) / 10_000
    asleep = (F.col("id") % DAY).between(*NIGHT)
    time = F.timestamp_seconds(F.lit(1_552_132_800) + 5 * F.col("id"))
    return rows.select(
        "series_id",
        F.col("id").alias("step"),
        F.concat(F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+0000")).alias("timestamp"),
        F.when(asleep, 20 + draw(1)).otherwise(180 * draw(1) - 90).cast("float").alias("anglez"),
        F.when(asleep, 0.002 * draw(2)).otherwise(0.2 * draw(2)).cast("float").alias("enmo"),
    )


def write_recordings(spark: SparkSession, folder: str, train: list[str], test: list[str], days: int = 3) -> None:
    _samples(spark, train, days).write.parquet(f"{folder}/train_series.parquet")
    _samples(spark, test, days).write.parquet(f"{folder}/test_series.parquet")
    events = [(s, d + 1, kind, d * DAY + at) for s in train for d in range(days) for kind, at in zip(("onset", "wakeup"), NIGHT)]
    time = F.timestamp_seconds(F.lit(1_552_132_800) + 5 * F.col("step"))
    table = spark.createDataFrame(events, "series_id string, night int, event string, step long")
    table.withColumn("timestamp", F.concat(F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+0000"))).write.parquet(f"{folder}/train_events.parquet")
    # One submission finds every event, the other a third of them, and one of its rows has no score.
    found = [(i, 0, s, step, kind, 0.9) for i, (s, _, kind, step) in enumerate(events)]
    found += [(1000 + i, 1, s, step + 20, kind, 0.5 if i else None) for i, (s, _, kind, step) in enumerate(events[::3])]
    spark.createDataFrame(found, "row_id long, submission_id int, series_id string, step long, event string, score double").write.parquet(f"{folder}/candidate_events.parquet")
