"""Ordered operations inside recordings that do not put a recording in one task.

``add_positions``  0-based row position of every row within its recording.
                   Rows are ranked inside buckets of ``bucket_width`` steps;
                   a small per-bucket count table, prefix-summed per
                   recording, turns bucket ranks into positions.
``chunk_with_halo`` cuts recordings into chunks of ``chunk_rows`` positions and
                   copies the ``halo`` rows on either side of a chunk into it,
                   so window frames up to ``halo`` rows wide are exact for the
                   chunk's own rows.
``next_in_series`` the next row of the recording, across chunk boundaries.
``prefix_over_chunks`` recording-wide running sums from per-chunk sums.
``dense_row_ids``  0-based ids over a whole table ordered by key, then order.

Every shuffle is keyed by (recording, bucket) or (recording, chunk); only the
per-bucket and per-chunk summary tables, one row per bucket or chunk, are ever
grouped by recording alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_STEPS = 1 << 17
CHUNK_ROWS = 1 << 17

_UNBOUNDED = Window.unboundedPreceding


def bucket_of(order_col: str, width: int):
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def bucket_starts(counts: DataFrame, keys: str | list[str], bucket: str, rows: str, out: str) -> DataFrame:
    """Per (keys, bucket): the sum of ``rows`` over all earlier buckets of the same keys."""
    keys = [keys] if isinstance(keys, str) else keys
    before = F.sum(rows).over(Window.partitionBy(*keys).orderBy(bucket).rowsBetween(_UNBOUNDED, -1))
    return counts.select(*keys, bucket, F.coalesce(before, F.lit(0)).alias(out))


def totals_upto(points: DataFrame, rows: DataFrame, values: list[str], key: str = "series_id", order: str = "step", bucket_width: int = BUCKET_STEPS) -> DataFrame:
    """For each distinct (key, order) in ``points``: sums of ``values`` over the key's ``rows`` up to there, itself included."""
    none = [F.lit(0).cast("long").alias(v) for v in values]
    both = rows.select(key, order, *[F.col(v).cast("long").alias(v) for v in values], F.lit(False).alias("_point"))
    both = both.unionByName(points.select(key, order).distinct().select(key, order, *none, F.lit(True).alias("_point")))
    both = both.withColumn("_bucket", bucket_of(order, bucket_width))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(_UNBOUNDED, -1)
    starts = both.groupBy(key, "_bucket").agg(*[F.sum(v).alias(v) for v in values])
    starts = starts.select(key, "_bucket", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    upto = Window.partitionBy(key, "_bucket").orderBy(order, "_point").rowsBetween(_UNBOUNDED, Window.currentRow)
    inside = both.select(key, order, "_bucket", "_point", *[F.sum(v).over(upto).alias(v) for v in values]).where("_point")
    return inside.join(starts, [key, "_bucket"]).select(key, order, *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])


def rows_before(counts: DataFrame, order: list[str], rows: str, out: str) -> DataFrame:
    """``order`` columns and ``out``: the sum of ``rows`` over all rows of ``counts`` that sort before, in the whole table.

    ``counts`` is cut into ranges, which are written, so that only one number
    for each range is summed in a single task.
    """
    ranges = counts.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranges.groupBy("_range").agg(F.sum(rows).alias("_total"))
    earlier = totals.select("_range", F.sum("_total").over(Window.orderBy("_range").rowsBetween(_UNBOUNDED, -1)).alias("_earlier"))
    inside = F.sum(rows).over(Window.partitionBy("_range").orderBy(*order).rowsBetween(_UNBOUNDED, -1))
    placed = ranges.withColumn("_inside", inside).join(earlier, "_range")
    return placed.select(*order, (F.coalesce("_inside", F.lit(0)) + F.coalesce("_earlier", F.lit(0))).alias(out))


def add_positions(
    df: DataFrame,
    key: str | list[str] = "series_id",
    order: str = "step",
    pos: str = "pos",
    bucket_width: int = BUCKET_STEPS,
    dedup: bool = False,
) -> DataFrame:
    """Add ``pos``: the 0-based rank of ``order`` within ``key``.

    With ``dedup`` rows repeating (key, order) are reduced to one (they must be
    copies), otherwise (key, order) must be unique. A bucket spans
    ``bucket_width`` values of ``order``, which bounds the rows one task ranks.
    """
    keys = [key] if isinstance(key, str) else list(key)
    b = "_bucket"
    # Rows that a join has dealt out by ``key`` alone would otherwise stay so, a whole key in one task.
    rows = df.withColumn(b, bucket_of(order, bucket_width)).repartition(*keys, b)
    w = Window.partitionBy(*keys, b).orderBy(order)
    if dedup:
        rows = (
            rows.withColumn("_brank", F.dense_rank().over(w))
            .withColumn("_first", F.rank().over(w) == F.row_number().over(w))
            .where("_first")
            .drop("_first")
        )
        counts = rows.groupBy(*keys, b).agg(F.max("_brank").alias("_n"))
    else:
        rows = rows.withColumn("_brank", F.row_number().over(w))
        counts = df.withColumn(b, bucket_of(order, bucket_width)).groupBy(*keys, b).agg(
            F.count(F.lit(1)).alias("_n")
        )
    offsets = bucket_starts(counts, keys, b, "_n", "_off")
    return (
        rows.join(offsets, [*keys, b])
        .withColumn(pos, (F.col("_off") + F.col("_brank") - 1).cast("long"))
        .drop(b, "_brank", "_off")
    )


def chunk_with_halo(
    df: DataFrame,
    pos: str = "pos",
    chunk_rows: int = CHUNK_ROWS,
    halo: int = 2882,
    chunk: str = "_chunk",
    own: str = "_own",
) -> DataFrame:
    """Assign rows to chunks of ``chunk_rows`` positions and copy halo rows.

    A row is owned by chunk ``pos div chunk_rows``; it is also copied into the
    previous chunk when it lies in the first ``halo`` positions of its chunk,
    and into the next chunk when it lies in the last ``halo``. One pass, no
    self-union. Results must be kept only for rows where ``own`` is true.
    """
    if halo > chunk_rows:
        raise ValueError("halo must not exceed the chunk size")
    c = F.floor(F.col(pos) / F.lit(chunk_rows)).cast("long")
    r = F.col(pos) - c * F.lit(chunk_rows)
    shifts = F.array(
        F.lit(0),
        F.when((r < halo) & (c > 0), F.lit(-1)),
        F.when(r >= chunk_rows - halo, F.lit(1)),
    )
    return (
        df.withColumn("_shift", F.explode(F.filter(shifts, lambda s: s.isNotNull())))
        .withColumn(chunk, c + F.col("_shift"))
        .withColumn(own, F.col("_shift") == 0)
        .drop("_shift")
    )


def prefix_over_chunks(
    owned: DataFrame,
    value: str,
    key: str = "series_id",
    chunk: str = "_chunk",
    out: str = "_chunk_offset",
) -> DataFrame:
    """Per (key, chunk): the sum of ``value`` over all earlier chunks of the key.

    ``owned`` must hold owned rows only. The result has one row per chunk.
    """
    totals = owned.groupBy(key, chunk).agg(F.sum(value).alias("_tot"))
    return totals.select(
        key,
        chunk,
        F.coalesce(
            F.sum("_tot").over(Window.partitionBy(key).orderBy(chunk).rowsBetween(_UNBOUNDED, -1)),
            F.lit(0),
        ).alias(out),
    )


def next_in_series(
    df: DataFrame,
    cols: list[str],
    key: str = "series_id",
    chunk: str = "_chunk",
    order: str = "pos",
    prefix: str = "next_",
) -> DataFrame:
    """Add ``next_<c>`` for ``order`` and each of ``cols``: the next row of the key.

    Rows are grouped by (key, chunk), so a long recording is spread over many
    tasks; the last row of a chunk takes the first row of the next chunk that
    has rows, found in a table with one row per chunk.
    """
    carried = [order] + [c for c in cols if c != order]
    w = Window.partitionBy(key, chunk).orderBy(order)
    inner = df.select(
        "*", *[F.lead(c).over(w).alias(prefix + c) for c in carried]
    )
    firsts = df.groupBy(key, chunk).agg(
        F.min_by(F.struct(*carried), F.col(order)).alias("_first")
    )
    following = firsts.select(
        key,
        chunk,
        F.lead("_first").over(Window.partitionBy(key).orderBy(chunk)).alias("_following"),
    )
    joined = inner.join(following, [key, chunk], "left")
    last = F.col(prefix + order).isNull()
    return joined.select(
        *[c for c in inner.columns if c not in {prefix + x for x in carried}],
        *[
            F.when(last, F.col("_following")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
            for c in carried
        ],
    )


def dense_row_ids(
    df: DataFrame,
    key: str = "series_id",
    order: str = "step",
    out: str = "row_id",
    bucket_width: int = BUCKET_STEPS,
    pos: str | None = None,
) -> DataFrame:
    """Number all rows 0, 1, 2, ... ordered by ``key``, then ``order``.

    (key, order) must be unique. Rows are ranked in buckets of ``order``, and a
    table with one row per (key, bucket) has the number of rows before each
    bucket, those of all earlier keys included. Where ``pos`` names the row
    positions within the key, without gaps, nothing is ranked.
    """
    b = "_bucket"
    rows = df.withColumn(b, bucket_of(pos or order, bucket_width))
    starts = rows_before(rows.groupBy(key, b).agg(F.count(F.lit(1)).alias("_n")), [key, b], "_n", "_before")
    if pos:
        rank = F.col(pos) - F.col(b) * bucket_width
    else:
        rows = rows.repartition(key, b).withColumn("_rank", F.row_number().over(Window.partitionBy(key, b).orderBy(order)) - 1)
        rank = F.col("_rank")
    return rows.join(starts, [key, b]).withColumn(out, (F.col("_before") + rank).cast("long")).select(*df.columns, out)
