"""Row sampling: strides, an exact-size hash sample and a Bernoulli sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.plans.ordered import add_positions, dense_row_ids

# The exact-size sample first counts rows per key prefix in a histogram of
# 2**HASH_BIN_BITS bins, a fixed size whatever the data size.
HASH_BIN_BITS = 20


def stride_per_series(df: DataFrame, every: int = 60, pos: str = "pos") -> DataFrame:
    """Keep positions 0, every, 2 x every, ... of each recording (``pos`` from ingest)."""
    return df.where(F.col(pos) % every == 0)


def stride_global(df: DataFrame, every: int = 60, pos: str | None = None) -> DataFrame:
    """Keep rows 0, every, ... of the whole table ordered by series_id, then step.

    ``pos`` may name each row's position within its recording, from ingest.
    """
    numbered = dense_row_ids(df, "series_id", "step", "_row", pos=pos)
    return numbered.where(F.col("_row") % every == 0).drop("_row")


def sample_key(seed: int) -> F.Column:
    """Lower-case hex MD5 of '<seed>:<series_id>:<step>'."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("series_id"), F.col("step").cast("string")))


def hash_sample(df: DataFrame, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    """The ``n`` rows with the smallest sample keys, or all rows if there are fewer.

    Exact and independent of partitioning. A histogram of key prefixes finds
    the bin holding the n-th key; rows of earlier bins are kept outright and
    only that one bin is ranked. No step sorts the table or sends it to one task.
    """
    keyed = df.withColumn("_key", sample_key(seed)).withColumn(
        "_bin", F.conv(F.substring("_key", 1, HASH_BIN_BITS // 4), 16, 10).cast("long")
    )
    hist = keyed.groupBy("_bin").agg(F.count(F.lit(1)).alias("_n"))
    cum = hist.select(
        "_bin",
        "_n",
        F.sum("_n").over(Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
    )
    crossing = cum.where(F.col("_cum") >= n).orderBy("_bin").limit(1).collect()
    if not crossing:
        return keyed.drop("_key", "_bin")
    b, size, total = crossing[0]["_bin"], crossing[0]["_n"], crossing[0]["_cum"]
    need = n - (total - size)
    below = keyed.where(F.col("_bin") < b)
    edge = keyed.where(F.col("_bin") == b).withColumn(
        "_r", F.row_number().over(Window.partitionBy("_bin").orderBy("_key"))
    ).where(F.col("_r") <= need).drop("_r")
    return below.unionByName(edge).drop("_key", "_bin")


def _common_quota(sizes: DataFrame, limit: int) -> int:
    """The largest quota, at least 1, with which ``sizes`` cut to it add up to ``limit`` rows or fewer."""
    low, high = 1, limit
    while low < high:
        tried = sorted({low + -(-(high - low) * i // 32) for i in range(1, 33)})
        totals = sizes.agg(*[F.sum(F.least("_size", F.lit(q))) for q in tried]).first()
        fits = [q for q, total in zip(tried, totals) if total <= limit]
        low, high = max([low, *fits]), min([high, *(q - 1 for q in tried if q not in fits)])
    return low


def quota_sample(df: DataFrame, limit: int, key: str = "series_id", order: str = "step") -> DataFrame:
    """``df`` if it has at most ``limit`` rows, else exactly ``limit`` rows with a common quota for each ``key``.

    A key with fewer rows than the quota keeps them all. Of others, rows at
    even distances are taken, so every part of a long recording is represented.
    With more keys than ``limit``, each keeps one row.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_size")).checkpoint()
    total, keys = sizes.agg(F.sum("_size"), F.count(F.lit(1))).first()
    if (total or 0) <= limit:
        return df
    quota = _common_quota(sizes, limit)
    cut = sizes.where(F.col("_size") > quota)
    spare = max(0, limit - sizes.agg(F.sum(F.least("_size", F.lit(quota)))).first()[0])
    one_more = hash_sample(cut.select(F.col(key).alias("series_id"), F.lit(0).alias("step")), spare) if spare else cut.select(F.col(key).alias("series_id")).where("false")
    quotas = cut.join(one_more.select(F.col("series_id").alias(key), F.lit(1).alias("_more")), key, "left")
    quotas = quotas.select(key, "_size", (F.lit(quota) + F.coalesce("_more", F.lit(0))).alias("_quota")).checkpoint()
    rows = add_positions(df.join(quotas.select(key), key, "left_semi"), key, order, "_row").join(quotas, key)
    kept = rows.where("(_row + 1) * _quota div _size > _row * _quota div _size")
    return df.join(quotas.select(key), key, "left_anti").unionByName(kept.select(*df.columns))


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably.

    The draw is a hash of (seed, series_id, step), so it does not depend on
    partitioning or file order.
    """
    h = F.xxhash64(F.lit(seed), F.col("series_id"), F.col("step"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))


def inspection_rows(features: DataFrame, annotations: DataFrame, feature_cols: list[str]) -> DataFrame:
    """All annotated samples and every 10th other sample of each recording.

    Annotated samples get the annotation's kind in ``event``; the others are
    numbered in step order per recording and positions 0, 10, 20, ... kept.
    """
    ann = annotations.where(F.col("step").isNotNull()).select("series_id", "step", "event")
    rows = features.join(ann, ["series_id", "step"], "left")
    marked = rows.where(F.col("event").isNotNull())
    plain = add_positions(rows.where(F.col("event").isNull()), "series_id", "step", "_p")
    plain = plain.where(F.col("_p") % 10 == 0).drop("_p")
    cols = ["series_id", "step", "timestamp", "event", *feature_cols]
    return marked.select(*cols).unionByName(plain.select(*cols))
