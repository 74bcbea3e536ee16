"""From raw documents to packed training sequences.

``STAGES`` names the steps in their order. Each takes the documents that the
step before left, works on all of them, and returns documents with the same
columns; the last returns token pieces. ``run`` writes every step's result to
the cluster's shared folder, so a failure costs the current step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnus.llm import language, line_dedup, packing, queries, simhash, toxicity
from somnus.llm.tables import read, written
from somnus.llm.tokenizers_library import definition

#: A text this far from every language's profile is no text in any of them.
LEAST_LANGUAGE_SCORE = 0.2


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't call toxic."""
    score = toxicity.scorer(queries.toxicity_model(spark, docs, sf_dir))
    return docs.where(score("text") < queries.TOXIC_FROM)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters that resemble one of the corpus's languages."""
    identify = language.identifier(queries.language_profiles(docs))
    return docs.where(identify("text")["score"] >= LEAST_LANGUAGE_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less lines that later documents have as well. A text may end up empty."""
    edited = line_dedup.drop_repeated_lines(docs)
    columns = {"text": F.coalesce("text", F.lit("")), "n_chars": F.length(F.coalesce("text", F.lit("")))}
    return edited.select(*(columns.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in docs.schema))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest id of each group of near duplicates; one without an id only where all lack it.

    Ids may be missing or stand on several texts. So each row gets a key of its
    own, which is written once and stays the same whenever it is read.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    keyed = written(docs.withColumn("row_key", key), "corpus-rows")
    found = simhash.near_duplicates(keyed, queries.SHINGLE, queries.DISTANCE, key="row_key")
    return keyed.join(found.where("row_key = component_id"), "row_key", "left_semi").drop("row_key")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, laid into windows of 4096 tokens."""
    return packing.pack(docs, definition(queries.vocabulary("word_bpe_49k.json")), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
