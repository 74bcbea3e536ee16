"""Dropping lines that many documents share, with levelled sorted runs of line hashes.

Documents come in batches, those with the largest ids first. A batch's line
hashes are merged against the runs so far. Those in none are new, and their
largest document in the batch keeps the line for good; of the others only the
number of documents is added. The batch then becomes a run of its own. As soon
as a level holds ``FAN`` runs they are merged into one of the next level, so a
look-up reads few runs however many batches there were. Runs are stored sorted
and in buckets by line hash: to merge them, nothing is shuffled.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from somnus.llm.tables import bucketed, written
from somnus.session import run_folder

FAN = 3
BATCHES = 5
#: Lines of all documents for each bucket of a run.
BUCKET_LINES = 1 << 22
#: The white space that is stripped from a line's ends.
BLANKS = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(BLANKS)), CAPITALS, SMALL)


class LineRuns:
    """All lines so far with their number of ``documents`` and the largest, the ``keeper``, in levels of sorted runs."""

    def __init__(self, buckets: int, job: str = "line-runs"):
        self.buckets, self.job = buckets, job
        self.levels: list[list[DataFrame]] = []

    def _stored(self, lines: DataFrame) -> DataFrame:
        path = run_folder(lines.sparkSession, self.job)
        return bucketed(lines, path, ["line"], self.buckets)

    @staticmethod
    def _merged(a: DataFrame, b: DataFrame) -> DataFrame:
        b = b.select("line", F.col("documents").alias("more"), F.col("keeper").alias("other"))
        total = F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))
        return a.join(b, "line", "full").select("line", total.alias("documents"), F.coalesce("keeper", "other").alias("keeper"))

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def seen(self) -> DataFrame | None:
        return reduce(self._merged, self._runs()) if self.levels else None

    def add(self, batch: DataFrame) -> None:
        """Take in a batch of distinct ``line``, ``document``. All its documents must be smaller than those before."""
        lines = batch.groupBy("line").agg(F.count("*").alias("documents"), F.max("document").alias("keeper")).repartition(self.buckets, "line")
        known = F.lit(False)
        for i, run in enumerate(self._runs()):
            lines = lines.join(run.select("line", F.lit(True).alias(f"in_{i}")), "line", "left")
            known |= F.col(f"in_{i}").isNotNull()
        run = self._stored(lines.select("line", "documents", F.when(~known, F.col("keeper")).alias("keeper")))
        for i in range(len(self.levels) + 1):
            if i == len(self.levels):
                self.levels.append([])
            self.levels[i].append(run)
            if len(self.levels[i]) < FAN:
                break
            run, self.levels[i] = self._stored(reduce(self._merged, self.levels[i])), []


def repeated_lines(documents: DataFrame, min_chars: int, min_documents: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``document`` and ``dropped``: the hashes of the lines that it loses.

    These are the lines of at least ``min_chars`` characters that
    ``min_documents`` documents or more hold, but for those whose largest
    document this is. Lines are compared without white space at the ends and
    without ASCII case. Keys must be numbers. Rows with one key are one document.
    Those with a null key take no part and lose nothing.
    """
    lines = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("document"), F.explode(F.split(text, "\n")).alias("line"))
    keyed = lines.select("document", line_key(F.col("line")).alias("line")).where(F.length("line") >= min_chars)
    held = written(keyed.select("document", F.unhex(F.md5("line")).alias("line")).distinct(), "lines")
    bounds, size = held.agg(F.percentile_approx("document", [i / BATCHES for i in range(1, BATCHES)]), F.count("*")).first()
    runs = LineRuns(max(8, size // BUCKET_LINES))
    for low, high in reversed(list(zip([None, *(bounds or [])], [*(bounds or []), None]))):
        above = F.lit(True) if low is None else F.col("document") > low
        runs.add(held.where(above if high is None else above & (F.col("document") <= high)))
    shared = written(runs.seen().where(F.col("documents") >= min_documents).select("line", "keeper"), "shared-lines")
    lost = held.join(shared, "line").where("document < keeper")
    return lost.groupBy("document").agg(F.collect_list("line").alias("dropped"))


_SMALL_LETTERS = str.maketrans(CAPITALS, SMALL)


@F.arrow_udf(StringType())
def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """The texts without lines whose hash is in ``dropped``; null if no line stays."""

    def kept(text: str, hashes: set[bytes]) -> str | None:
        lines = [x for x in text.split("\n") if hashlib.md5(x.strip(BLANKS).translate(_SMALL_LETTERS).encode()).digest() not in hashes]
        return "\n".join(lines) if lines else None

    return pa.array([kept(t.as_py(), set(d.as_py())) if d.is_valid and t.is_valid else t.as_py() for t, d in zip(texts, dropped)], pa.string())


def drop_repeated_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with ``text`` less its repeated lines, and ``n_lines`` (before), ``n_dropped``.

    One row for each row of ``documents``. A null text counts as one empty line
    and stays null; a text that loses all its lines becomes null. Columns of
    ``documents`` named like the two new ones are replaced.
    """
    lost = repeated_lines(documents, min_chars, min_documents, key, text)
    joined = documents.select(F.struct("*").alias("row")).join(lost, F.col("row")[key] == F.col("document"), "left")
    own = F.col("row")[text]
    edited = joined.select("row", without(own, F.col("dropped")).alias("kept"))
    count = lambda c: F.size(F.split(c, "\n")).cast("long")
    before = F.when(own.isNull(), 1).otherwise(count(own))
    after = F.when(own.isNull(), 1).when(F.col("kept").isNull(), 0).otherwise(count(F.col("kept")))
    columns = [F.col("kept").alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return edited.select(*columns, before.alias("n_lines"), (before - after).alias("n_dropped"))
