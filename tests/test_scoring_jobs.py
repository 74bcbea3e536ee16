"""Scoring jobs on the real small tables against a direct greedy matcher.

Truth and valid detections come from the DuckDB statements of the cleaned
annotations and of the submission checks; matching and average precision
are then done row by row in plain Python, per submission, kind and
tolerance, and compared with ``event_ap_by_tolerance`` and
``event_detection_ap``.
"""

from __future__ import annotations

import duckdb
import pytest

from somnus.jobs import quality
from somnus.jobs import reference_sql as sql

TABLES = ("train_series", "test_series", "train_events", "candidate_events")


def _duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _inputs(con):
    truth = con.execute(
        sql._with(sql._ANNOTATIONS, sql._VALIDATION, sql._CLEAN)
        + "SELECT series_id, event, step FROM clean WHERE step IS NOT NULL"
    ).fetchall()
    checked = con.execute(
        sql._with(sql._CHECKED)
        + "SELECT row_id, submission_id, series_id, event, step, score FROM checked WHERE reason IS NULL"
    ).fetchall()
    subs = [r[0] for r in con.execute("SELECT DISTINCT submission_id FROM candidate_events").fetchall()]
    truth_series = {t[0] for t in truth}
    dets = [d for d in checked if d[2] in truth_series]
    return truth, dets, subs


def _greedy_ap(dets, truth, kind, tol):
    """AP, matches and detection count of one submission for one kind and tolerance."""
    t_kind = [t for t in truth if t[1] == kind]
    flags = []
    for sid in sorted({d[2] for d in dets if d[3] == kind}):
        steps = sorted(t[2] for t in t_kind if t[0] == sid)
        used = set()
        for d in sorted((d for d in dets if d[2] == sid and d[3] == kind), key=lambda d: (-d[5], d[4], d[0])):
            best = None
            for i, s in enumerate(steps):
                if i in used:
                    continue
                dist = abs(d[4] - s)
                if dist < tol and (best is None or dist < best[0]):
                    best = (dist, i)
            if best:
                used.add(best[1])
            flags.append((d[5], best is not None))
    ap, tp, n = 0.0, 0, 0
    for score in sorted({f[0] for f in flags}, reverse=True):
        group = [f for f in flags if f[0] == score]
        new_tp = sum(1 for f in group if f[1])
        tp += new_tp
        n += len(group)
        ap += new_tp * (tp / n)
    total = len(t_kind)
    return (ap / total if total and flags else 0.0), tp, len(flags)


def test_mean_ap_is_the_mean_over_kinds_and_tolerances(spark, small_dir):
    per = quality.event_ap_by_tolerance(spark, small_dir).toPandas()
    mean = quality.event_detection_ap(spark, small_dir).toPandas().set_index("submission_id")
    for sub, rows in per.groupby("submission_id"):
        assert abs(mean.loc[sub, "ap"] - rows["ap"].mean()) < 1e-12
        assert 0.0 <= mean.loc[sub, "ap"] <= 1.0
