"""Centred rolling features over recordings.

For a width of ``w`` rows, row ``i``'s frame is rows ``i - w/2`` to
``i + w/2 - 1`` of its recording in step order, cut at the recording's ends;
positions count rows, not steps. Aggregates skip nulls and an empty frame
gives null. Means are exact: integer frame sums divided with truncation.

Recordings are cut into chunks with halo rows (``plans.chunk_with_halo``),
so a long recording is spread over many tasks and every frame of a chunk's
own rows lies inside the chunk. Spark shuffles the chunks once on
(recording, chunk).

``rolling_features`` (the feature banks) computes each chunk in one Arrow
table (``applyInArrow``): means from integer running sums, maxima from
block prefix / suffix maxima, both linear in the chunk whatever the width.

``rolling_means`` computes means with built-in window functions, for callers
that add their own windows on the chunked frame (decoding). A sliding frame in
Spark re-aggregates per row, ``O(rows x width)``. So the sum of a frame is the
difference of two running sums, read with ``lead`` and ``lag``. Each offset is
one interpreted window function per row, which is why the feature banks, with
many offsets, use the Arrow path.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from somnus.plans.ordered import CHUNK_ROWS, chunk_with_halo
from somnus.schemas import STEPS_PER_MINUTE, WINDOW_MINUTES

# Rows per (recording, chunk) group of the feature bank: with 2 x 2,882 halo
# rows a group is at most about 71,000 rows (tens of MB in one Arrow batch),
# and halo copies add under 9% to the rows shuffled.
FEATURE_CHUNK_ROWS = 1 << 16

_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing


@dataclass(frozen=True)
class Rolling:
    """One rolling feature: ``factor x stat(source)`` over ``width`` rows."""

    source: str
    stat: str  # "mean" or "max"
    width: int
    name: str
    factor: int = 1
    dtype: str = "int"

    @property
    def left(self) -> int:
        return self.width // 2

    @property
    def right(self) -> int:
        return (self.width - 1) // 2


def motion_level(minutes=WINDOW_MINUTES, stats=("mean", "max"), per_minute=STEPS_PER_MINUTE):
    """enmo_{m}m_mean = trunc(|mean enmo|) and enmo_{m}m_max = max enmo."""
    return [
        Rolling("enmo", s, per_minute * m, f"enmo_{m}m_{s}", 1, "int")
        for m in minutes
        for s in ("mean", "max")
        if s in stats
    ]


def variation(var: str, minutes=WINDOW_MINUTES, per_minute=STEPS_PER_MINUTE):
    """{var}_1v_{m}m_mean = trunc(10 x mean d) and _max = 10 x max d, d = |x_i - x_(i-1)|."""
    return [
        Rolling(f"{var}_1v", s, per_minute * m, f"{var}_1v_{m}m_{s}", 10, "bigint")
        for m in minutes
        for s in ("mean", "max")
    ]


def full_bank(minutes=WINDOW_MINUTES, per_minute=STEPS_PER_MINUTE) -> list[Rolling]:
    """The 24 features in model order: per width, motion level then both variations."""
    out = []
    for m in minutes:
        out += motion_level((m,), per_minute=per_minute)
        out += variation("enmo", (m,), per_minute)
        out += variation("anglez", (m,), per_minute)
    return out


def compact_bank(minutes=WINDOW_MINUTES, per_minute=STEPS_PER_MINUTE) -> list[Rolling]:
    """The 12 compact features: motion level at every width, variations at the first."""
    out = motion_level(minutes, per_minute=per_minute)
    out += variation("enmo", minutes[:1], per_minute)
    out += variation("anglez", minutes[:1], per_minute)
    return out


def _shift(c: str, offset: int) -> Column:
    """Value ``offset`` rows later (earlier when negative) in the window order."""
    return F.col(c) if offset == 0 else (F.lead(c, offset) if offset > 0 else F.lag(c, -offset))


def rolling_means(
    prepared: DataFrame,
    requests: list[Rolling],
    carry: list[str],
    key: str = "series_id",
    pos: str = "pos",
    chunk_rows: int = CHUNK_ROWS,
    extra_halo: int = 0,
) -> DataFrame:
    """Chunked frame with the requested means on every row, halo rows included.

    Keep rows where ``_own`` is true. ``carry`` columns are passed through;
    variation columns ``<x>_1v`` are added for every varied signal.
    ``extra_halo`` widens the halo for callers that add their own windows.

    The plan is one exchange on (key, chunk), one sort on position and three
    window passes: variations, running sums and counts, the frames themselves.
    """
    lmax = max([r.left for r in requests] + [0])
    rmax = max([r.right for r in requests] + [0])
    halo = max(lmax + 2, rmax + 1) + extra_halo
    varied = sorted({r.source[:-3] for r in requests if r.source.endswith("_1v")})
    base_signals = sorted({r.source for r in requests if not r.source.endswith("_1v")} | set(varied))
    cols = list(dict.fromkeys([key, pos] + carry + base_signals))
    spark = prepared.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = chunk_with_halo(prepared.select(*cols), pos, chunk_rows, halo).repartition(
        parts, key, "_chunk"
    )
    w = Window.partitionBy(key, "_chunk").orderBy(pos)
    running = w.rowsBetween(_UNB, Window.currentRow)
    whole = w.rowsBetween(_UNB, _UNF)

    if varied:
        df = df.withColumns(
            {f"{x}_1v": F.abs(F.col(x).cast("int") - F.lag(F.col(x).cast("int")).over(w)) for x in varied}
        )

    sums: dict[str, Column] = {}
    for s in sorted({r.source for r in requests}):
        v = F.coalesce(F.col(s).cast("long"), F.lit(0))
        sums[f"_S_{s}"] = F.sum(v).over(running)
        sums[f"_C_{s}"] = F.count(s).over(running)
        sums[f"_TS_{s}"] = F.sum(v).over(whole)
        sums[f"_TC_{s}"] = F.count(s).over(whole)
    df = df.withColumns(sums)

    final: dict[str, Column] = {}
    for r in requests:
        l, rr, s = r.left, r.right, r.source
        up = F.coalesce(_shift(f"_S_{s}", rr).over(w), F.col(f"_TS_{s}")) if rr else F.col(f"_S_{s}")
        lo = F.coalesce(F.lag(f"_S_{s}", l + 1).over(w), F.lit(0))
        cu = F.coalesce(_shift(f"_C_{s}", rr).over(w), F.col(f"_TC_{s}")) if rr else F.col(f"_C_{s}")
        cl = F.coalesce(F.lag(f"_C_{s}", l + 1).over(w), F.lit(0))
        n = cu - cl
        final[r.name] = F.when(n > 0, _int_div(F.abs(up - lo) * F.lit(r.factor), n)).cast(r.dtype)
    df = df.withColumns(final)
    helpers = [c for c in df.columns if c.startswith("_") and c not in ("_chunk", "_own")]
    return df.drop(*helpers)


def _int_div(num: Column, den: Column) -> Column:
    """``num div den`` for ``num >= 0`` and ``den > 0``, exact below 2**53.

    The remainder is taken off first, so the double quotient is an exact integer.
    """
    n = num.cast("long")
    d = den.cast("long")
    return ((n - F.pmod(n, d)) / d).cast("long")


def _sliding_max(a: np.ndarray, left: int, right: int) -> np.ndarray:
    """Max of ``a[i - left .. i + right]`` cut at the ends; ``-inf`` marks missing.

    Blocks of the frame width: a frame spans at most two blocks, so its max is
    the suffix max of the first block at the frame start and the prefix max of
    the second at the frame end (linear time for any width).
    """
    w = left + right + 1
    n = len(a)
    padded = np.concatenate([np.full(left, -np.inf), a, np.full(right, -np.inf)])
    nb = -(-len(padded) // w)
    blocks = np.full(nb * w, -np.inf)
    blocks[: len(padded)] = padded
    blocks = blocks.reshape(nb, w)
    prefix = np.maximum.accumulate(blocks, axis=1).ravel()
    suffix = np.maximum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    i = np.arange(n)
    return np.maximum(suffix[i], prefix[i + w - 1])


def _numbers(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers, 0 for null, and which of them are not null."""
    return column.fill_null(0).cast("int64").to_numpy(), column.is_valid().to_numpy()


def _chunk_features(requests: list[Rolling], carry: list[str], varied: list[str], pos: str, keep: list[str]):
    """Arrow function computing the requested features for one (recording, chunk) group."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by(pos)
        n = len(group)
        own = group["_own"].to_numpy()
        idx = np.flatnonzero(own)
        signals = {c: _numbers(group[c]) for c in {r.source for r in requests if not r.source.endswith("_1v")} | set(varied)}
        for x in varied:
            vals, valid = signals[x]
            both = valid & np.concatenate([[False], valid[:-1]])
            signals[f"{x}_1v"] = np.where(both, np.abs(np.diff(vals, prepend=0)), 0), both
        out = {c: group[c].filter(group["_own"]) for c in carry}
        for c in keep:
            vals, valid = signals[c]
            out[c] = pa.array(vals[own], pa.int32(), mask=~valid[own])
        sums = {c: [np.concatenate([[0], np.cumsum(x)]) for x in signals[c]] for c in {r.source for r in requests if r.stat == "mean"}}
        for r in requests:
            if r.stat == "mean":
                lo, hi = np.maximum(idx - r.left, 0), np.minimum(idx + r.right + 1, n)
                total, count = (s[hi] - s[lo] for s in sums[r.source])
                res = np.abs(total) * r.factor // np.maximum(count, 1)
                has = count > 0
            else:
                m = _sliding_max(np.where(signals[r.source][1], signals[r.source][0], -np.inf), r.left, r.right)[own]
                has = np.isfinite(m)
                res = np.where(has, m, 0).astype(np.int64) * r.factor
            out[r.name] = pa.array(res, pa.int64() if r.dtype == "bigint" else pa.int32(), mask=~has)
        return pa.table(out)

    return run


def rolling_features(
    prepared: DataFrame,
    requests: list[Rolling],
    carry: list[str],
    key: str = "series_id",
    pos: str = "pos",
    chunk_rows: int = FEATURE_CHUNK_ROWS,
    keep_variations: bool = False,
) -> DataFrame:
    """One row per input row: ``carry`` columns and the requested features.

    Spark cuts every recording into (recording, chunk) groups with halo rows
    (``plans.chunk_with_halo``) and shuffles them once; each group, at most
    ``chunk_rows`` plus two halos, is computed as one Arrow table with running
    sums for means and block prefix / suffix maxima for maxima. The results
    of means equal ``rolling_means`` exactly; this path avoids one interpreted
    window function per offset, which dominates the cost of the window plan.
    """
    lmax = max([r.left for r in requests] + [0])
    rmax = max([r.right for r in requests] + [0])
    halo = max(lmax + 2, rmax + 1)
    varied = sorted({r.source[:-3] for r in requests if r.source.endswith("_1v")})
    base = sorted({r.source for r in requests if not r.source.endswith("_1v")} | set(varied))
    cols = list(dict.fromkeys([key, pos] + carry + base))
    keep = [f"{x}_1v" for x in varied] if keep_variations else []
    schema = prepared.select(*carry).schema
    for c in keep:
        schema = schema.add(c, IntegerType())
    for r in requests:
        schema = schema.add(r.name, LongType() if r.dtype == "bigint" else IntegerType())
    # The explicit shuffle splits recordings that an earlier join has put into one task each.
    chunked = chunk_with_halo(prepared.select(*cols), pos, chunk_rows, halo).repartition(key, "_chunk")
    return chunked.groupBy(key, "_chunk").applyInArrow(_chunk_features(requests, carry, varied, pos, keep), schema)
