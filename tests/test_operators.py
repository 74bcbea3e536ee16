"""Operators checked against brute-force versions on small frames built here.

The frames are cut into several buckets and chunks on purpose (tiny bucket
and chunk sizes), so every cross-bucket and halo path is exercised.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from somnus.operators import decoding as dec
from somnus.operators.features import Rolling, rolling_features
from somnus.operators.sampling import bernoulli_sample, hash_sample, stride_global
from somnus.plans.ordered import add_positions, dense_row_ids


def _series_rows(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    for sid, n, start in (("aaa", 230, 0), ("bbb", 97, 5000), ("ccc", 3, 10)):
        step = start
        for _ in range(n):
            step += 1 if rng.random() > 0.05 else rng.randint(2, 40)
            enmo = None if rng.random() < 0.05 else rng.choice([0, 0, 0, rng.randint(0, 60)])
            angle = None if rng.random() < 0.05 else rng.randint(-90, 90)
            rows.append((sid, step, enmo, angle))
    return rows


def test_positions_with_repeats_across_buckets(spark):
    rows = _series_rows()
    repeated = rows + rows[::17]
    df = spark.createDataFrame(repeated, "series_id string, step long, enmo int, anglez int")
    got = add_positions(df, "series_id", "step", "pos", bucket_width=16, dedup=True).toPandas()
    want = pd.DataFrame(rows, columns=["series_id", "step", "enmo", "anglez"])
    want["pos"] = want.groupby("series_id")["step"].rank(method="first").astype(int) - 1
    merged = got.merge(want, on=["series_id", "step"], suffixes=("", "_w"))
    assert len(got) == len(want) == len(merged)
    assert (merged["pos"] == merged["pos_w"]).all()


def test_dense_row_ids_number_whole_table(spark):
    rows = _series_rows()
    df = spark.createDataFrame(rows, "series_id string, step long, enmo int, anglez int")
    got = dense_row_ids(df, bucket_width=8).select("series_id", "step", "row_id").toPandas()
    got = got.sort_values(["series_id", "step"]).reset_index(drop=True)
    assert got["row_id"].tolist() == list(range(len(rows)))


def _centred(values: list, width: int, stat: str) -> list:
    left, right = width // 2, (width - 1) // 2
    out = []
    for i in range(len(values)):
        frame = [v for v in values[max(0, i - left) : i + right + 1] if v is not None]
        if not frame:
            out.append(None)
        elif stat == "max":
            out.append(max(frame))
        else:
            s = sum(frame)
            out.append(int(s / len(frame)) if s >= 0 else -int(-s / len(frame)))
    return out


def test_rolling_features_equal_brute_force(spark):
    rows = _series_rows()
    df = spark.createDataFrame(rows, "series_id string, step long, enmo int, anglez int")
    positioned = add_positions(df, "series_id", "step", "pos", bucket_width=32)
    req = [
        Rolling("enmo", "mean", 5, "m5"),
        Rolling("enmo", "max", 12, "x12"),
        Rolling("enmo", "mean", 60, "m60"),
        Rolling("enmo", "max", 61, "x61"),
    ]
    got = rolling_features(positioned, req, ["series_id", "step"], chunk_rows=40).toPandas()
    got = got.sort_values(["series_id", "step"]).reset_index(drop=True)
    pdf = pd.DataFrame(rows, columns=["series_id", "step", "enmo", "anglez"]).sort_values(["series_id", "step"])
    for r in req:
        want = []
        for _, g in pdf.groupby("series_id", sort=True):
            vals = [None if pd.isna(v) else int(v) for v in g["enmo"]]
            want += _centred(vals, r.width, r.stat)
        have = [None if pd.isna(v) else int(v) for v in got[r.name]]
        assert have == want, r.name


def test_carried_columns_keep_every_digit_beside_nulls(spark):
    large = (1 << 53) + 1
    rows = [("aaa", i, None if i == 2 else large + i, i) for i in range(5)]
    df = spark.createDataFrame(rows, "series_id string, pos long, code long, enmo int")
    got = rolling_features(df, [Rolling("enmo", "max", 3, "x3")], ["pos", "code"]).orderBy("pos").collect()
    assert [r["code"] for r in got] == [r[2] for r in rows]


def test_variations_across_chunk_borders(spark):
    rows = _series_rows()
    df = spark.createDataFrame(rows, "series_id string, step long, enmo int, anglez int")
    positioned = add_positions(df, "series_id", "step", "pos", bucket_width=32)
    req = [Rolling(f"{x}_1v", stat, width, f"{x}_{stat}", 10, "bigint") for x in ("enmo", "anglez") for stat, width in (("mean", 12), ("max", 7))]
    got = rolling_features(positioned, req, ["series_id", "step"], chunk_rows=40, keep_variations=True).toPandas()
    got = got.sort_values(["series_id", "step"]).reset_index(drop=True)
    pdf = pd.DataFrame(rows, columns=["series_id", "step", "enmo", "anglez"]).sort_values(["series_id", "step"])
    whole = lambda values: [None if pd.isna(v) else int(v) for v in values]
    for x in ("enmo", "anglez"):
        apart = []
        for _, g in pdf.groupby("series_id", sort=True):
            v = whole(g[x])
            apart.append([None] + [None if a is None or b is None else abs(b - a) for a, b in zip(v, v[1:])])
        assert whole(got[f"{x}_1v"]) == sum(apart, [])
        for stat, width in (("mean", 12), ("max", 7)):
            if stat == "max":
                want = [m if m is None else 10 * m for v in apart for m in _centred(v, width, "max")]
            else:
                frames = [[y for y in v[max(0, i - width // 2) : i + width // 2] if y is not None] for v in apart for i in range(len(v))]
                want = [10 * sum(f) // len(f) if f else None for f in frames]
            assert whole(got[f"{x}_{stat}"]) == want


def _brute_decode(probs: dict[str, list[tuple[int, float]]], min_steps: int):
    events = []
    for sid, seq in sorted(probs.items()):
        pred = [1 if p > 0.5 else 0 for _, p in seq]
        trans = []
        for i in range(1, len(seq)):
            if pred[i] != pred[i - 1]:
                trans.append((i, "onset" if pred[i] == 1 else "wakeup"))
        for j, (i, kind) in enumerate(trans):
            if kind == "onset" and j + 1 < len(trans):
                k = trans[j + 1][0]
                if seq[k][0] - seq[i][0] >= min_steps:
                    score = float(np.mean([p for _, p in seq[i : k + 1]]))
                    events.append((sid, seq[i][0], "onset", score))
                    events.append((sid, seq[k][0], "wakeup", score))
    return events


def test_decoding_equals_brute_force(spark):
    rng = random.Random(3)
    probs = {}
    rows = []
    for sid, n in (("s1", 400), ("s2", 150), ("s3", 1)):
        seq = []
        state = 0
        for i in range(n):
            if rng.random() < 0.04:
                state = 1 - state
            p = rng.choice([0.0, 0.2, 0.45]) if state == 0 else rng.choice([0.55, 0.8, 1.0])
            seq.append((i * 3, p))
            rows.append((sid, i * 3, i, p, 1 if p > 0.5 else 0))
        probs[sid] = seq
    scored = spark.createDataFrame(rows, "series_id string, step long, pos long, probability double, prediction int")
    frame = dec.rechunk_scores(scored, chunk_rows=37)
    periods = dec.periods(dec.transitions(frame), min_steps=30)
    got = dec.period_events(periods).toPandas()
    want = pd.DataFrame(_brute_decode(probs, 30), columns=["series_id", "step", "event", "score"])
    got = got.sort_values(["series_id", "step"]).reset_index(drop=True)
    assert got["row_id"].tolist() == list(range(len(want)))
    assert got[["series_id", "step", "event"]].values.tolist() == want[["series_id", "step", "event"]].values.tolist()
    assert np.allclose(got["score"], want["score"])


def _brute_ap(dets: list[tuple], truth: list[tuple], tol: int) -> dict[str, float]:
    out = {}
    for kind in ("onset", "wakeup"):
        t_kind = [t for t in truth if t[1] == kind]
        flags = []
        for sid in sorted({d[1] for d in dets} | {t[0] for t in t_kind}):
            ts = sorted(t[2] for t in t_kind if t[0] == sid)
            used = set()
            ds = sorted([d for d in dets if d[1] == sid and d[2] == kind], key=lambda d: (-d[4], d[3], d[0]))
            for d in ds:
                best = None
                for i, s in enumerate(ts):
                    if i in used:
                        continue
                    dist = abs(d[3] - s)
                    if dist < tol and (best is None or dist < best[0]):
                        best = (dist, i)
                if best:
                    used.add(best[1])
                flags.append((d[4], best is not None))
        total = len(t_kind)
        ap, tp, n = 0.0, 0, 0
        for score in sorted({f[0] for f in flags}, reverse=True):
            group = [f for f in flags if f[0] == score]
            new_tp = sum(1 for f in group if f[1])
            tp += new_tp
            n += len(group)
            ap += new_tp * (tp / n)
        out[kind] = ap / total if total else 0.0
    return out


def test_hash_sample_has_exact_size_and_is_repeatable(spark):
    df = spark.range(5000).select(F.lit("x").alias("series_id"), F.col("id").alias("step"))
    a = hash_sample(df, 1234, seed=1)
    b = hash_sample(df.repartition(7), 1234, seed=1)
    assert a.count() == 1234
    assert sorted(r.step for r in a.collect()) == sorted(r.step for r in b.collect())
    assert hash_sample(df, 99999).count() == 5000


def test_bernoulli_and_stride(spark):
    df = spark.range(20000).select(F.lit("x").alias("series_id"), F.col("id").alias("step"))
    n = bernoulli_sample(df, 0.01).count()
    assert 120 < n < 290
    assert stride_global(df, 60).count() == 334


def test_motionless_periods_cross_buckets(spark):
    """Runs that span, touch and end at bucket edges; samples without a signal and missing steps don't end a run."""
    from somnus.operators.audits import motionless_periods

    still = lambda series, a, b, angle: [(series, s, angle, 0) for s in range(a, b)]
    rows = still("a", 0, 35, 5) + still("a", 35, 50, 6) + [("a", 50, 6, 9)] + still("a", 51, 54, 6)
    rows += still("b", 3, 10, 1) + [("b", 10, None, 0), ("b", 11, 1, None)] + still("b", 40, 45, 1)
    rows += still("c", 0, 10, 2) + [("c", 10, 2, 1)] + still("c", 11, 20, 2)
    samples = spark.createDataFrame(rows, "series_id string, step bigint, anglez smallint, enmo int")
    found = {tuple(r) for r in motionless_periods(samples, least=9, bucket_width=10).collect()}
    assert found == {("a", 0, 34, 35, 5), ("a", 35, 49, 15, 6), ("b", 3, 44, 12, 1), ("c", 0, 9, 10, 2), ("c", 11, 19, 9, 2)}


def test_annotations_from_csv_files_of_any_name(spark, tmp_path):
    from somnus.sources.io import read_annotations

    header = "series_id,night,event,step,timestamp\n"
    (tmp_path / "first").write_text(header + 'x,1," Onset",5,2020-01-01T00:00:00-0500\n')
    (tmp_path / "second.txt").write_text(header + '"x ""y"",\nz",2,wakeup,,\n')
    found = {tuple(r) for r in read_annotations(spark, str(tmp_path)).collect()}
    assert found == {("x", 1, " Onset", 5, "2020-01-01T00:00:00-0500"), ('x "y",\nz', 2, "wakeup", None, None)}
