"""Data-quality audits of the sample tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.functions.columns import offset_text
from somnus.plans.ordered import BUCKET_STEPS, add_positions, bucket_of, chunk_with_halo
from somnus.schemas import SECONDS_PER_STEP, STEPS_PER_DAY


def raw_row_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy("series_id").agg(F.count(F.lit(1)).alias("rows"))


def sample_profile(prepared: DataFrame) -> DataFrame:
    """Per recording over distinct samples: count, step and time range, null signals."""
    return prepared.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.min_by("timestamp", "step").alias("first_time"),
        F.max_by("timestamp", "step").alias("last_time"),
        F.count(F.when(F.col("anglez").isNull(), 1)).alias("null_anglez"),
        F.count(F.when(F.col("enmo").isNull(), 1)).alias("null_enmo"),
    )


def combine_profile(row_counts: DataFrame, samples: DataFrame) -> DataFrame:
    """Join raw row counts with the sample profile; ``days`` is samples / 17,280."""
    return row_counts.join(samples, "series_id").select(
        "series_id",
        "rows",
        "samples",
        "first_step",
        "last_step",
        "first_time",
        "last_time",
        "null_anglez",
        "null_enmo",
        (F.col("samples") / F.lit(float(STEPS_PER_DAY))).alias("days"),
    )


def series_profile(raw: DataFrame, prepared: DataFrame) -> DataFrame:
    """Per recording: raw and distinct rows, step and time range, null signals, days."""
    return combine_profile(raw_row_counts(raw), sample_profile(prepared))


def _with_previous(positioned: DataFrame, cols: list[str]) -> DataFrame:
    """Owned rows with ``prev_<c>`` of the previous row of the recording (one-row halo)."""
    framed = chunk_with_halo(positioned, "pos", halo=1)
    w = Window.partitionBy("series_id", "_chunk").orderBy("pos")
    return framed.withColumns({f"prev_{c}": F.lag(c).over(w) for c in cols}).where("_own").drop("_chunk", "_own")


def step_regularity(raw: DataFrame, prepared: DataFrame) -> DataFrame:
    """Per recording: samples, step gaps, missing steps, time mismatches, repeats.

    A time mismatch is a neighbour pair whose UTC time difference is not five
    seconds per step; a daylight-saving switch changes only local time.
    """
    pairs = _with_previous(prepared.select("series_id", "step", "timestamp", "pos"), ["step", "timestamp"])
    dstep = F.col("step") - F.col("prev_step")
    dsec = F.unix_seconds(F.col("timestamp")) - F.unix_seconds(F.col("prev_timestamp"))
    has_prev = F.col("prev_step").isNotNull()
    mismatch = has_prev & (
        F.col("timestamp").isNull()
        | F.col("prev_timestamp").isNull()
        | (dsec != dstep * F.lit(SECONDS_PER_STEP))
    )
    agg = pairs.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(has_prev & (dstep > 1), 1)).alias("gaps"),
        (F.max("step") - F.min("step") + 1 - F.count(F.lit(1))).alias("missing_steps"),
        F.count(F.when(mismatch, 1)).alias("time_mismatches"),
    )
    return agg.join(raw_row_counts(raw), "series_id").select(
        "series_id",
        "samples",
        "gaps",
        F.col("missing_steps").cast("long").alias("missing_steps"),
        "time_mismatches",
        (F.col("rows") - F.col("samples")).alias("repeated_rows"),
    )


def offset_changes(raw: DataFrame) -> DataFrame:
    """Samples whose UTC offset text differs from the previous sample's."""
    distinct = add_positions(
        raw.select("series_id", "step", offset_text("timestamp").alias("offset")), dedup=True
    )
    pairs = _with_previous(distinct, ["offset"])
    return pairs.where(F.col("prev_offset").isNotNull() & (F.col("offset") != F.col("prev_offset"))).select(
        "series_id", "step", F.col("prev_offset").alias("old_offset"), F.col("offset").alias("new_offset")
    )


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Per recording with repeats or conflicts: repeated rows and conflicting keys.

    Distinct rows compare nulls as equal; a conflicting key is a
    (series_id, step) with two or more different rows.
    """
    distinct = raw.distinct()
    per_key = distinct.groupBy("series_id", "step").agg(F.count(F.lit(1)).alias("_variants"))
    conflicts = per_key.groupBy("series_id").agg(
        F.count(F.when(F.col("_variants") > 1, 1)).alias("conflicting_keys"),
        F.sum("_variants").alias("_distinct_rows"),
    )
    report = raw_row_counts(raw).join(conflicts, "series_id")
    return report.select(
        "series_id",
        (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
        "conflicting_keys",
    ).where((F.col("repeated_rows") > 0) | (F.col("conflicting_keys") > 0))


def motionless_periods(prepared: DataFrame, least: int = 360, bucket_width: int = BUCKET_STEPS) -> DataFrame:
    """Longest runs of at least ``least`` samples without motion at one arm angle.

    Samples without a signal are left out and don't end a run. Runs are found
    per (recording, step bucket). Those at the edges of a bucket, at most two
    for each, are then joined with their neighbours.
    """
    # Prepared tables are stored by their own step buckets: ranking in these needs no shuffle.
    bucket = F.col("step_bucket") if "step_bucket" in prepared.columns else bucket_of("step", bucket_width)
    rows = prepared.where("anglez IS NOT NULL AND enmo IS NOT NULL").select("series_id", bucket.alias("bucket"), "step", "anglez", (F.col("enmo") == 0).alias("still"))
    w = Window.partitionBy("series_id", "bucket").orderBy("step")
    before = F.lag(F.struct("still", "anglez")).over(w)
    goes_on = F.col("still") & F.coalesce(before["still"] & (before["anglez"] == F.col("anglez")), F.lit(False))
    marked = rows.select("*", (~goes_on).cast("int").alias("new"), before.isNull().alias("first"), F.lead("step").over(w).isNull().alias("last"))
    marked = marked.withColumn("run", F.sum("new").over(w)).where("still OR first OR last")
    size = [F.min("first_step").alias("first_step"), F.max("last_step").alias("last_step"), F.sum("samples").alias("samples")]
    runs = marked.groupBy("series_id", "bucket", "run", "anglez", "still").agg(
        F.min("step").alias("first_step"), F.max("step").alias("last_step"), F.count("*").alias("samples"), F.max("first").alias("first"), F.max("last").alias("last")
    )
    by_bucket = Window.partitionBy("series_id").orderBy("first_step")  # at most two rows for each bucket
    before = F.lag(F.struct("still", "anglez", "last")).over(by_bucket)
    joins = F.col("first") & F.col("still") & before["last"] & before["still"] & (before["anglez"] == F.col("anglez"))
    edges = runs.where("first OR last").withColumn("new", (~F.coalesce(joins, F.lit(False))).cast("int"))
    joined = edges.withColumn("period", F.sum("new").over(by_bucket)).where("still").groupBy("series_id", "period", "anglez").agg(*size)
    inside = runs.where("still AND NOT first AND NOT last")
    columns = ["series_id", "first_step", "last_step", "samples", "anglez"]
    return joined.select(*columns).unionByName(inside.select(*columns)).where(F.col("samples") >= least)
