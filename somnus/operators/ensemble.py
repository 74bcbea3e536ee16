"""How far to trust event files, and one file made of all of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.operators.evaluation import TOLERANCES
from somnus.plans.ordered import dense_row_ids, rows_before

MERGED = "series_id string, event string, step long, score double"
#: Runs of near detections that are merged in one call; most hold a few rows, which take less time than a call.
RUNS = 1_000
GROUP = ["series_id", "event", "_runs"]


def resamples(series: DataFrame, draws: int) -> DataFrame:
    """``draws`` pools (``pool``, from 0), each of as many recordings as ``series`` has, drawn with replacement."""
    ids = series.select("series_id").distinct().withColumn("_n", F.lit(1))
    placed = rows_before(ids, ["series_id"], "_n", "place").checkpoint()
    slots = placed.select("place", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("pool"))
    drawn = F.pmod(F.xxhash64("pool", "place"), F.lit(max(1, placed.count())))
    return slots.select("pool", drawn.alias("place")).join(placed.hint("merge"), "place").select("series_id", "pool")


def confidence(ap: DataFrame, by_pool: DataFrame) -> DataFrame:
    """Each submission's ``ap`` with the middle 95 % of its values in all pools and the share of pools it wins."""
    best = Window.partitionBy("pool").orderBy(F.round("ap", 12).desc(), "submission_id")
    ranked = by_pool.withColumn("rank", F.row_number().over(best))
    spread = ranked.groupBy("submission_id").agg(
        F.percentile("ap", F.lit(0.025)).alias("low"),
        F.percentile("ap", F.lit(0.975)).alias("high"),
        F.avg((F.col("rank") == 1).cast("int")).alias("first_share"),
    )
    return ap.join(spread, "submission_id").select("submission_id", "ap", "low", "high", "first_share")


def weights(by_pool: DataFrame) -> DataFrame:
    """Average precisions as weights within each pool, all 1 where none is above 0, and their ``total``."""
    pool = Window.partitionBy("pool")
    weight = F.when(F.max("ap").over(pool) > 0, F.col("ap")).otherwise(1.0)
    return by_pool.select("submission_id", "pool", weight.alias("weight")).withColumn("total", F.sum("weight").over(pool))


def _merge(near: pd.DataFrame, apart: int) -> pd.DataFrame:
    near = near.sort_values("step", kind="stable")
    steps, values, free, out = near["step"].to_numpy(), near["value"].to_numpy(), np.ones(len(near), bool), []
    files, total = np.unique(near["submission_id"], return_inverse=True)[1], near["total"].iloc[0]
    starts, ends = np.searchsorted(steps, steps - apart, "right"), np.searchsorted(steps, steps + apart, "left")
    for i in np.lexsort((near["row_id"], steps, -values)):
        if free[i]:
            group = starts[i] + np.flatnonzero(free[starts[i] : ends[i]])
            free[group] = False
            group = group[np.argsort(files[group], kind="stable")]
            highest = np.maximum.reduceat(values[group], np.flatnonzero(np.diff(files[group], prepend=-1)))
            out.append((steps[i], min(1.0, highest.sum() / total)))
    return pd.DataFrame(out, columns=["step", "score"]).assign(series_id=near["series_id"].iloc[0], event=near["event"].iloc[0])


def _dealt(detections: DataFrame, apart: int) -> DataFrame:
    """``detections`` with the number of their ``_runs``, dealt out by ``GROUP``."""
    w = Window.partitionBy("series_id", "event").orderBy("step", "row_id")
    starts = F.coalesce(F.col("step") - F.lag("step").over(w) >= apart, F.lit(True)).cast("int")
    run = F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1
    # Little data, much work: small parts must not be merged.
    parts = 4 * detections.sparkSession.sparkContext.defaultParallelism
    return detections.withColumn("_new", starts).withColumn("_runs", F.floor(run / RUNS)).repartition(parts, *GROUP)


def merge_detections(detections: DataFrame, apart: int = max(TOLERANCES)) -> DataFrame:
    """Events agreed on by several files, numbered by recording, step and kind.

    The detection with the highest ``value`` (weight times score) stands for
    all that are left less than ``apart`` steps from it, and so on. An event's
    score is the sum of each file's highest value there, by the ``total``
    weight. Detections are dealt out in runs without a gap of ``apart`` steps,
    which can't influence each other, ``RUNS`` of a recording at once.
    """
    events = _dealt(detections, apart).groupBy(*GROUP).applyInPandas(lambda rows: _merge(rows, apart), MERGED)
    ordered = events.withColumn("_place", 2 * F.col("step") + (F.col("event") == "wakeup").cast("long"))
    return dense_row_ids(ordered.checkpoint(), order="_place").select("row_id", "series_id", "step", "event", "score")
