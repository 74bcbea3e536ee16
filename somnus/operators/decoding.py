"""Decoding per-sample sleep predictions into scored onset / wakeup events.

Per recording, in step order: an onset is a row predicted asleep after a row
predicted awake, a wakeup the reverse, and the first row is neither. Each
onset pairs with the next transition, which is always a wakeup; a leading
wakeup and a trailing onset stay unpaired. Periods shorter than
``min_steps`` are dropped, interruptions are not merged. A period's score is
the mean probability over its rows from onset to wakeup, both included.

Everything runs on position-chunked recordings: transitions need the previous
row (a one-row halo), scores need recording-wide running sums (per-chunk
running sums plus a small table of chunk offsets), and pairing needs the next
transition across chunks (``plans.next_in_series``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.operators.features import Rolling, rolling_means
from somnus.plans.ordered import CHUNK_ROWS, chunk_with_halo, dense_row_ids, next_in_series, prefix_over_chunks
from somnus.schemas import MIN_PERIOD_STEPS, STEPS_PER_MINUTE

# Stand-in scorer: motion means below ten milli-g over five minutes count as
# asleep; the probability falls linearly from 1 at zero motion to 0 at 20.
STANDIN_LIMIT = 20


def standin_frame(prepared: DataFrame, minutes: int = 5, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Chunked frame with the stand-in scores on every row.

    ``m`` is the centred ``minutes`` motion mean; ``probability`` is
    ``(20 - least(20, m)) / 20`` (0 when ``m`` is null) and ``prediction`` is
    1 when the probability exceeds one half. ``_units`` holds the probability
    in twentieths, an integer, so that period scores are exact.
    """
    width = STEPS_PER_MINUTE * minutes
    req = [Rolling("enmo", "mean", width, "standin_mean", 1, "int")]
    frame = rolling_means(prepared, req, ["series_id", "step", "pos"], chunk_rows=chunk_rows, extra_halo=1)
    m = F.col("standin_mean")
    units = F.when(m.isNull(), F.lit(0)).otherwise(F.lit(STANDIN_LIMIT) - F.least(F.lit(STANDIN_LIMIT), m))
    return frame.withColumn("_units", units.cast("long")).select(
        "series_id",
        "step",
        "pos",
        "_chunk",
        "_own",
        (F.col("_units") / F.lit(float(STANDIN_LIMIT))).alias("probability"),
        F.when(F.col("_units") * 2 > STANDIN_LIMIT, 1).otherwise(0).cast("tinyint").alias("prediction"),
        "_units",
    )


def rechunk_scores(scored: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Chunk per-row model output (with ``pos``) for decoding: one-row halo.

    The shuffle splits recordings that an earlier join has put into one task each.
    """
    return chunk_with_halo(scored, "pos", chunk_rows, 1).withColumn("_units", F.col("probability")).repartition("series_id", "_chunk")


def transitions(frame: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """Transition rows of a chunked scored frame, with running score sums.

    Returns owned rows where the prediction changes: series_id, step, pos,
    event, ``_chunk``, ``_cum`` (recording-wide running sum of ``_units``
    through the row) and ``_units``.

    With ``thresholds`` a row is asleep when its probability exceeds the
    threshold, and each threshold has its own transitions. ``series_id`` is then
    a struct of ``threshold`` and ``series_id``.

    The frame is read once: one window pass marks transitions and the last
    owned row of every chunk, which carries the chunk's total. Only those
    rows, a small fraction, are kept and checkpointed; chunk offsets and the
    pairing work on them alone.
    """
    w = Window.partitionBy("series_id", "_chunk").orderBy("pos")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own_units = F.when(F.col("_own"), F.col("_units")).otherwise(F.lit(0))
    framed = frame.withColumns(
        {
            "_prev": F.lag("probability" if thresholds else "prediction").over(w),
            "_cum_own": F.sum(own_units).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_chunk_total": F.sum(own_units).over(whole),
            "_last_pos": F.max(F.when(F.col("_own"), F.col("pos"))).over(whole),
        }
    )
    now, levels = ("probability", thresholds) if thresholds else ("prediction", [0.0])
    changes = [
        F.when(
            (F.col("pos") > 0) & ((F.col(now) > t) != (F.col("_prev") > t)),
            F.struct(F.lit(t).alias("threshold"), F.when(F.col(now) > t, "onset").otherwise("wakeup").alias("event")),
        )
        for t in levels
    ]
    changes = F.filter(F.array(*changes), lambda c: c.isNotNull())
    marked = (
        framed.withColumn("_changes", changes)
        .where(F.col("_own") & ((F.size("_changes") > 0) | (F.col("pos") == F.col("_last_pos"))))
        .select(
            "series_id",
            "step",
            "pos",
            "_chunk",
            "_units",
            "_cum_own",
            "_chunk_total",
            "_changes",
        )
        .checkpoint()
    )
    totals = marked.groupBy("series_id", "_chunk").agg(F.max("_chunk_total").alias("_units"))
    offsets = prefix_over_chunks(totals, "_units")
    each = marked.withColumn("_change", F.explode("_changes"))
    series = F.struct("_change.threshold", "series_id").alias("series_id") if thresholds else "series_id"
    return each.join(offsets, ["series_id", "_chunk"]).select(
        series,
        "step",
        "pos",
        "_change.event",
        "_chunk",
        (F.col("_cum_own") + F.col("_chunk_offset")).alias("_cum"),
        "_units",
    )


def transition_bounds(trans: DataFrame) -> DataFrame:
    """Per series with transitions: first and last onset and wakeup steps."""
    on = F.when(F.col("event") == "onset", F.col("step"))
    off = F.when(F.col("event") == "wakeup", F.col("step"))
    return trans.groupBy("series_id").agg(
        F.min(on).alias("first_onset"),
        F.max(on).alias("last_onset"),
        F.min(off).alias("first_wakeup"),
        F.max(off).alias("last_wakeup"),
    )


def periods(trans: DataFrame, min_steps: int = MIN_PERIOD_STEPS, unit: float = 1.0) -> DataFrame:
    """Complete periods of at least ``min_steps`` steps with their scores.

    The score is the sum of ``_units`` from onset to wakeup over the row
    count, divided by ``unit`` (the stand-in counts in twentieths).
    """
    paired = next_in_series(trans, ["step", "_cum", "event"])
    kept = paired.where(
        (F.col("event") == "onset")
        & F.col("next_pos").isNotNull()
        & (F.col("next_step") - F.col("step") >= min_steps)
    )
    total = F.col("next__cum") - F.col("_cum") + F.col("_units")
    rows = F.col("next_pos") - F.col("pos") + 1
    return kept.select(
        "series_id",
        F.col("step").alias("onset"),
        F.col("next_step").alias("wakeup"),
        (total / rows / F.lit(unit)).cast("double").alias("score"),
    )


def event_rows(scored_periods: DataFrame) -> DataFrame:
    """Two events per period, onset then wakeup, sharing the period's score."""
    return scored_periods.select(
        "series_id",
        F.explode(
            F.array(
                F.struct(F.col("onset").alias("step"), F.lit("onset").alias("event")),
                F.struct(F.col("wakeup").alias("step"), F.lit("wakeup").alias("event")),
            )
        ).alias("_e"),
        "score",
    ).select("series_id", "_e.step", "_e.event", "score")


def number_events(events: DataFrame) -> DataFrame:
    """Dense 0-based ``row_id`` in (series_id, step) order, the submission format."""
    return dense_row_ids(events).select("row_id", "series_id", "step", "event", "score")


def period_events(scored_periods: DataFrame) -> DataFrame:
    """Two events per period, onset then wakeup, sharing the score, with dense row ids."""
    return number_events(event_rows(scored_periods))


def sleep_summary(series_ids: DataFrame, scored_periods: DataFrame) -> DataFrame:
    """Per series: periods, steps asleep, hours asleep and mean period score."""
    agg = scored_periods.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("wakeup") - F.col("onset")).alias("_steps"),
        F.avg("score").alias("mean_score"),
    )
    return series_ids.join(agg, "series_id", "left").select(
        "series_id",
        F.coalesce("_n", F.lit(0)).cast("long").alias("periods"),
        F.coalesce("_steps", F.lit(0)).cast("long").alias("sleep_steps"),
        (F.coalesce("_steps", F.lit(0)) * F.lit(5.0) / F.lit(3600.0)).alias("sleep_hours"),
        "mean_score",
    )
