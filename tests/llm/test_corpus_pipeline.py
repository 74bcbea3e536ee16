"""Steps of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_near_duplicates_are_dropped_by_row_whatever_the_ids(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (5, text("c")), (5, text("d")), (5, text("e")), (3, text("e")), (None, text("e")), (8, text("f")), (8, text("f"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    kept = [(None, text("a")), (None, text("b")), (5, text("c")), (5, text("d")), (3, text("e")), (8, text("f"))]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(kept, key=str)
