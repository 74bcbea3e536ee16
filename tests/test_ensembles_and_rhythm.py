"""Resampled leaderboards, merged submissions and rhythm measures against plain versions."""

from __future__ import annotations

import random

import duckdb
import pytest

from somnus.jobs import quality
from somnus.jobs.reference_sql import REST_ACTIVITY_RHYTHM
from somnus.operators import ensemble
from tests.frames import same_rows
from tests.recordings import write_recordings

EVENT = "row_id long, submission_id int, series_id string, event string, step long, score double"


def test_every_resample_has_as_many_recordings(spark):
    series = spark.createDataFrame([(f"s{i % 7}",) for i in range(20)], "series_id string")
    drawn = ensemble.resamples(series, 300).toPandas()
    assert (drawn.groupby("pool").size() == 7).all() and drawn["pool"].nunique() == 300
    assert drawn["series_id"].value_counts().between(220, 380).all() and drawn["series_id"].nunique() == 7
    assert ensemble.resamples(series.where("false"), 5).count() == 0


def test_confidence_laws(spark, small_dir):
    board = quality.leaderboard_confidence(spark, small_dir).toPandas()
    exact = quality.event_detection_ap(spark, small_dir).toPandas().set_index("submission_id")["ap"]
    assert board.set_index("submission_id")["ap"].to_dict() == exact.to_dict()
    assert (0 <= board["low"]).all() and (board["low"] <= board["high"]).all() and (board["high"] <= 1).all()
    assert board["first_share"].sum() == pytest.approx(1)


def _merged(rows, apart):
    out, left = [], list(rows)
    while left:
        top = min(left, key=lambda r: (-r[5], r[4], r[0]))
        group = [r for r in left if r[2:4] == top[2:4] and abs(r[4] - top[4]) < apart]
        best = {s: max(r[5] for r in group if r[1] == s) for s in {r[1] for r in group}}
        out.append((top[2], top[4], top[3], sum(best.values()) / 2))
        left = [r for r in left if r not in group]
    return sorted(out)


def test_merged_detections_equal_a_plain_merge(spark):
    draw = random.Random(2)  # made-up detections, many of them close together, tied or on one step
    rows = [(i, draw.randrange(3), draw.choice("ab"), draw.choice(("onset", "wakeup")), draw.randrange(3000), draw.randrange(8) / 16) for i in range(200)]
    found = spark.createDataFrame(rows, EVENT.replace("score", "value")).selectExpr("*", "2D AS total")
    got = ensemble.merge_detections(found, apart=40).orderBy("row_id").collect()
    assert [r["row_id"] for r in got] == list(range(len(got)))
    assert [tuple(r)[1:4] for r in got] == [r[:3] for r in _merged(rows, 40)]
    assert [r["score"] for r in got] == pytest.approx([r[3] for r in _merged(rows, 40)])
    assert ensemble.merge_detections(found.where("false")).count() == 0


def test_lone_detections_are_merged_many_at_once_on_all_cores(spark):
    found = spark.range(2500).selectExpr("id AS row_id", "'a' AS series_id", "'onset' AS event", "id * 500 AS step")
    dealt = ensemble._dealt(found, 360)
    assert sorted(r["count"] for r in dealt.groupBy(*ensemble.GROUP).count().collect()) == [500, 1000, 1000]
    assert dealt.rdd.getNumPartitions() == 4 * spark.sparkContext.defaultParallelism


def test_weights_without_any_match_are_equal(spark):
    by_pool = spark.createDataFrame([(0, 0, 0.0), (1, 0, 0.0), (0, 1, 0.0), (1, 1, 0.5)], "submission_id int, pool int, ap double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in ensemble.weights(by_pool).collect()}
    assert got == {(0, 0): (1.0, 2.0), (1, 0): (1.0, 2.0), (0, 1): (0.0, 0.5), (1, 1): (0.5, 0.5)}


def test_ensemble_on_the_small_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        events = quality.ensemble_submission(spark, folder).toPandas().sort_values("row_id")
        valid = quality.checked_candidates(spark, folder).where("ok").toPandas()
        assert events["score"].between(0, 1).all() and set(events["series_id"]) == set(valid["series_id"])
        for _, rows in events.groupby(["series_id", "event"]):
            assert (rows["step"].diff().dropna() >= 360).all()


def test_rhythm_of_whole_days_equals_sql(spark, tmp_path):
    write_recordings(spark, str(tmp_path), ["first", "second"], ["other"])
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW train_series AS FROM read_parquet('{tmp_path}/train_series.parquet/*.parquet')")
    got = quality.rest_activity_rhythm(spark, str(tmp_path)).toPandas()
    ok, message = same_rows(got, con.execute(REST_ACTIVITY_RHYTHM).fetchdf())
    assert ok, message
    assert got["hours"].tolist() == [72, 72] and (got["interdaily_stability"] > 0.9).all() and got["l5_hour"].isin([22, 23, 0, 1]).all()  # asleep from 22 to 6
    assert not got.isna().any().any()
