"""Laws of the model jobs on made-up recordings, of which some are held out of fitting."""

from __future__ import annotations

import hashlib

import pytest

from somnus.jobs import modelling, quality
from somnus.jobs.inputs import annotations, path
from somnus.operators import models as mdl
from tests.recordings import  write_recordings


def _ids(fold: int, size: int) -> list[str]:
    found = (f"recording{i}" for i in range(1000) if int(hashlib.md5(f"recording{i}".encode()).hexdigest()[:8], 16) % 5 == fold)
    return [next(found) for _ in range(size)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two recordings in fold 0 and three in others, and models with few trees."""
    where = str(tmp_path_factory.mktemp("recordings"))
    write_recordings(spark, where, [*_ids(0, 2), *_ids(1, 1), *_ids(3, 2)], ["test1", "test2", "test3"])
    forest, boosted = mdl.forest, mdl.boosted
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mdl, "forest", lambda: forest(trees=12, max_depth=6))
        patch.setattr(mdl, "boosted", lambda *a: boosted(rounds=3, max_depth=3))
        yield where


def _in_pairs(events) -> None:
    assert len(events) and events["score"].between(0, 1).all()
    for _, rows in events.groupby("series_id"):
        rows = rows.sort_values("step")
        assert rows["event"].tolist() == ["onset", "wakeup"] * (len(rows) // 2)
        assert (rows["step"].diff().iloc[1::2] >= 360).all()


def test_a_stopped_submission_goes_on_where_it_was(spark, folder, monkeypatch):
    stopped = monkeypatch.context()
    with stopped as patch:
        patch.setattr(modelling, "detect_events", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            modelling.sleep_submission(spark, folder)
    monkeypatch.setattr(mdl, "fit", lambda *a, **k: pytest.fail("fitted again"))
    events = modelling.sleep_submission(spark, folder).toPandas()
    _in_pairs(events)
    assert sorted(events["row_id"]) == list(range(len(events))) and set(events["series_id"]) == {"test1", "test2", "test3"}


def test_forest_learns(spark, folder):
    fitted = modelling.train_sleep_forest(spark, folder).first()
    assert fitted["training_rows"] == 5 * 3 * 288 and fitted["training_accuracy"] > 0.9
    held = modelling.forest_holdout_accuracy(spark, folder).first()
    assert held["holdout_rows"] == 2 * 3 * 288 and held["accuracy"] > max(0.9, held["majority_share"])
    importances = modelling.forest_feature_importances(spark, folder).toPandas()
    assert sorted(importances["feature"]) == sorted(modelling.FOREST_INPUTS)
    assert importances["importance"].sum() == pytest.approx(1) and importances.sort_values("rank")["importance"].is_monotonic_decreasing


def test_boosted_trees_learn(spark, folder):
    fitted = modelling.train_sleep_boosted(spark, folder).first()
    assert fitted["training_rows"] == 5 * 3 * 17_280 and fitted["training_accuracy"] > 0.9
    _in_pairs(modelling.boosted_sleep_submission(spark, folder).toPandas())


def test_leaderboard_counts_rejected_rows(spark, folder):
    board = quality.submission_leaderboard(spark, folder).toPandas().set_index("submission_id")
    assert board["rank"].to_dict() == {0: 1, 1: 2} and board["rejected_rows"].to_dict() == {0: 0, 1: 1} and board.loc[0, "ap"] == 1
