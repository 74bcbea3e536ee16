"""Removal of repeated passages, against a brute-force search on small made-up texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from somnus.llm import passages, queries


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _kept(texts: dict, window: int) -> dict:
    """The words of each text that no window shared with a smaller id covers."""
    first, out = {}, {}
    for i in sorted(texts):
        words = _words(texts[i])
        gone = set()
        own = [tuple(words[a : a + window]) for a in range(len(words) - window + 1)]
        for a, w in enumerate(own):
            if first.get(w, i) < i:
                gone |= set(range(a, a + window))
        for w in own:
            first.setdefault(w, i)
        out[i] = [w for a, w in enumerate(words) if a not in gone]
    return out


def _texts(size: int, window: int, letters: int, seed: int) -> dict:
    """Random words with passages of other texts copied in, some changed; a few odd texts."""
    draw = np.random.default_rng(seed)
    texts = {}
    for i in range(size):
        words = [f"w{x}" for x in draw.integers(0, letters, int(draw.integers(0, 6 * window)))]
        for _ in range(int(draw.integers(0, 3)) if texts else 0):
            other = _words(texts[int(draw.choice(list(texts)))])
            a, n = int(draw.integers(0, len(other) + 1)), int(draw.integers(window - 2, 3 * window))
            at = int(draw.integers(0, len(words) + 1))
            words[at:at] = other[a : a + n]
        if len(words) > 2 and draw.random() < 0.3:
            words[int(draw.integers(len(words)))] = "changed"
        texts[3 * i] = " ".join(words)
    return texts | {1: None, 4: "", 7: " \n\t", 10: "same " * 400, 13: "\nsame\x0b" * 300, 16: texts[9] + "\x1c\x85 é", 19: texts[9]}


@pytest.mark.parametrize(("window", "letters"), [(50, 10_000), (8, 3), (1, 40)])
def test_repeated_passages_equal_brute_force(spark, window, letters):
    texts = _texts(60, window, letters, window)
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, n_removed string").repartition(5)
    got = passages.drop_repeated(rows, window).collect()
    want = _kept(texts, window)
    assert len(got) == len(texts)
    for r in got:
        assert (r["text"] or "").encode("utf-8").split() == [w.encode() for w in want[r["doc_id"]]], r["doc_id"]
        assert r["n_words"] == len(_words(texts[r["doc_id"]])) and r["n_words"] - r["n_removed"] == len(want[r["doc_id"]])
        assert (r["text"] is None) == (texts[r["doc_id"]] is None)


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text), (5, text), (5, "x " + text), (None, text), (None, text), (8, text + " y")]
    got = passages.drop_repeated(spark.createDataFrame(rows, "doc_id long, text string"), 50).collect()
    assert sorted(((r["doc_id"], r["n_removed"]) for r in got), key=str) == [(5, 0), (5, 0), (5, 0), (8, 60), (None, 0), (None, 0)]
    assert passages.drop_repeated(spark.createDataFrame([], "doc_id long, text string"), 50).count() == 0


def test_query_gives_digests_of_the_words_that_stay(spark, tmp_path):
    texts = _texts(40, 50, 1000, 7)
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    want = _kept(texts, 50)
    got = queries.repeated_passages_dropped(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    for r in got.collect():
        words = want[r["doc_id"]]
        assert r["kept_sha256"] == hashlib.sha256(" ".join(words).encode()).hexdigest()
        assert r["n_removed"] == len(_words(texts[r["doc_id"]])) - len(words)
