"""Diaries and completed nights on a few rows."""

from __future__ import annotations

import datetime

from somnus.operators import nights

PERIODS = "series_id string, onset long, wakeup long"


def test_diary_leaves_out_sleep_without_the_device(spark):
    # Made-up samples, one each minute from 11:00 local time, each delivered twice; the last has no readable time.
    times = [f"2024-03-0{1 + (11 + i // 60) // 24}T{(11 + i // 60) % 24:02d}:{i % 60:02d}:00+0300" for i in range(2000)] + ["?"]
    samples = spark.createDataFrame([("a", i, t) for i, t in enumerate(times)] * 2, "series_id string, step long, timestamp string")
    off = spark.createDataFrame([("a", 100, 299)], "series_id string, first_step long, last_step long")
    # Of the first period 50 of 90 samples are without the device, of the second 50 of 100. The third is as long as the second.
    slept = spark.createDataFrame([("a", 60, 150), ("a", 250, 350), ("a", 400, 500), ("a", 1600, 1660)], PERIODS)
    rows = [tuple(r) for r in nights.sleep_diary(samples, off, slept).orderBy("night").collect()]
    day = lambda d: datetime.date(2024, 3, d) if d else datetime.date(2024, 2, 29)
    assert rows == [
        ("a", day(0), 60, 0, 0, 0.0, None, None),
        ("a", day(1), 1440, 200, 2, 200 / 12, times[250], times[350]),
        ("a", day(2), 500, 0, 1, 60 / 12, times[1600], times[1660]),
    ]
    assert nights.sleep_diary(samples.where("false"), off, slept).count() == 0


def test_longest_and_earliest_period_fills_a_night(spark):
    known = spark.createDataFrame(
        [("a", 1, 10_000, None, "wakeup"), ("a", 2, None, 40_000, "onset"), ("a", 3, None, None, None), ("b", 1, 5, None, "wakeup"), ("a", 4, 90_000, None, "wakeup")],
        "series_id string, night int, onset long, wakeup long, missing string",
    )
    periods = spark.createDataFrame([("a", 9_000, 10_000), ("a", 10_500, 11_000), ("a", 18_639, 19_200), ("a", 30_000, 31_400), ("a", 33_000, 34_400), ("a", 98_640, 99_999)], PERIODS)
    got = {(r["series_id"], r["night"]): (r["onset"], r["wakeup"]) for r in nights.complete_nights(known, periods).collect()}
    assert got == {("a", 1): (10_000, 19_200), ("a", 2): (30_000, 40_000), ("a", 3): (None, None), ("b", 1): (5, None), ("a", 4): (90_000, None)}
