"""Toxicity scores from confirmed toxic texts and unlabelled ones.

The classifier is logistic regression on parts of words, trained with the
non-negative positive-unlabelled risk. Unlabelled texts stand for clean ones,
and the share of toxic texts among them, the class prior, is taken out of their
loss again. Where that estimate of the clean texts' loss falls below zero, the
model overfits and the step goes the other way.

Features are whole words and their first four to six letters, which inflected
and compound forms share. They are chosen by how much more often toxic texts
hold them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.llm.tables import written
from somnus.llm.words import worker_memo

BUCKETS = 1 << 20
#: Training texts: confirmed toxic ones, and unlabelled ones.
TOXIC_ROWS, UNLABELLED_ROWS = 4_000, 12_000
FEATURES = 256

_WORDS = re.compile(r"[^\W\d_]+").findall


class WordFeatures(dict):
    """A worker's memo of each word's hashed features, emptied when large."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 200_000:
            self.clear()
        marked = f"<{word}>"
        parts = {marked, marked[:5], marked[:6], marked[:7]}
        found = self[word] = tuple(zlib.crc32(p.encode()) % BUCKETS for p in parts)
        return found


def features(text: str | None) -> np.ndarray:
    """The distinct features of a whole text."""
    words, memo = set(_WORDS((text or "").lower())), worker_memo(WordFeatures)
    return np.unique(np.fromiter((f for w in words for f in memo[w]), np.int32))


@dataclass(frozen=True)
class ToxicityModel:
    chosen: np.ndarray  # feature buckets, ascending
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        at = self.places(text)
        return float(1 / (1 + np.exp(-(self.weights[at].sum() + self.bias))))

    def places(self, text: str | None) -> np.ndarray:
        found = features(text)
        at = np.searchsorted(self.chosen, found)
        at[at == len(self.chosen)] = 0
        return at[self.chosen[at] == found] if len(self.chosen) else at[:0]


def fit_nnpu(x: np.ndarray, toxic: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 2e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled logistic risk (Adam, whole batches).

    The bias is then set so that the unlabelled texts' mean score is the prior.
    """
    positive, unlabelled = x[toxic], x[~toxic]
    parameters, first, second = np.zeros(x.shape[1] + 1, np.float32), 0.0, 0.0
    parameters[-1] = np.log(prior / (1 - prior))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        w, b = parameters[:-1], parameters[-1]
        on_toxic, on_rest = positive @ w + b, unlabelled @ w + b
        p, u = sigmoid(on_toxic), sigmoid(on_rest)
        clean_risk = np.logaddexp(0, on_rest).mean() - prior * np.logaddexp(0, on_toxic).mean()
        # Slopes of the loss by the margin: p - 1 as a toxic text, p as a clean one.
        on_positive, on_unlabelled = -prior * p / len(p), u / len(u)
        if clean_risk < 0:
            on_positive, on_unlabelled = -on_positive, -on_unlabelled
        else:
            on_positive = on_positive + prior * (p - 1) / len(p)
        slope = np.append(positive.T @ on_positive + unlabelled.T @ on_unlabelled + decay * w, on_positive.sum() + on_unlabelled.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        parameters = (parameters - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    margins, low, high = unlabelled @ parameters[:-1], -30.0, 30.0
    for _ in range(40):
        bias = (low + high) / 2
        low, high = (bias, high) if sigmoid(margins + bias).mean() < prior else (low, bias)
    return parameters[:-1], bias


def train(documents: DataFrame, confirmed: DataFrame, prior: float, key: str = "doc_id", text: str = "text", toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> ToxicityModel:
    """Fit on ``documents``, of which those whose ``key`` is in ``confirmed`` are toxic and a share ``prior`` is.

    About ``toxic_rows`` confirmed texts and ``unlabelled_rows`` of all texts are
    read, drawn by a hash of the key. The latter may be toxic, which the prior
    accounts for. Without any confirmed text, every text scores ``prior``.
    """
    drawn_at = F.pmod(F.xxhash64(key), F.lit(1 << 31)) / (1 << 31)
    some = lambda rows, n: rows.where(drawn_at < n / max(1, rows.count()))
    known = documents.where(F.col(key).isNotNull()).select(key, text)
    toxic = known.join(F.broadcast(some(confirmed.select(key).distinct(), toxic_rows)), key)  # about toxic_rows keys
    mark = lambda rows, is_toxic: rows.select(F.col(text).alias("text"), F.lit(is_toxic).alias("toxic"))
    drawn = written(mark(toxic, True).union(mark(some(known, unlabelled_rows), False)).repartition(16), "toxicity")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for t, is_toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                held[int(is_toxic), features(t.as_py())] += 1
        any_held = np.flatnonzero(held.any(axis=0))
        yield pa.record_batch([pa.array(any_held), pa.array(held[1, any_held]), pa.array(held[0, any_held])], names=["feature", "toxic", "other"])

    sizes = {r["toxic"]: r["count"] for r in drawn.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(True, 0), max(1, sizes.get(False, 0))
    prior = min(max(prior, 1e-3), 0.5)
    if not n_toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    counts = drawn.mapInArrow(count, "feature bigint, toxic bigint, other bigint").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    rate, base = F.col("toxic") / n_toxic, F.col("other") / n_other
    gain = (rate - base) / F.sqrt((rate + base + 1 / n_toxic) / n_toxic)
    best = counts.where(F.col("toxic") >= 2).orderBy(gain.desc(), "feature").limit(FEATURES).select("feature").collect()
    chosen = np.sort(np.array([r[0] for r in best], np.int64))
    blank = ToxicityModel(chosen, np.zeros(len(chosen)), 0.0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [blank.places(t.as_py()) for t in batch.column(0)]
            yield pa.record_batch([pa.array(at, pa.list_(pa.int64())), batch.column(1)], names=["at", "toxic"])

    placed = drawn.mapInArrow(place, "at array<bigint>, toxic boolean").collect()
    x = np.zeros((len(placed), len(chosen)), np.float32)
    for i, row in enumerate(placed):
        x[i, row["at"]] = 1
    return ToxicityModel(chosen, *fit_nnpu(x, np.array([r["toxic"] for r in placed], bool), prior))


def scorer(model: ToxicityModel):
    """A column function: the toxicity score (0 to 1) of each whole text. A null text is an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score
