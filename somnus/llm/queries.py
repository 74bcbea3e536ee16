"""The operators of this package over the tables of a data folder, one function for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnus.llm import (
    byte_bpe,
    divergence,
    exact_search,
    graph_search,
    infill,
    language,
    line_dedup,
    packing,
    passages,
    simhash,
    token_store,
    toxicity,
    url_filter,
)
from somnus.llm.tables import read
from somnus.llm.tokenizers_library import definition
from somnus.session import run_folder

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: From this score on a text counts as toxic.
TOXIC_FROM = 0.3
SHINGLE, DISTANCE = 3, 2


def vocabulary(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """The part of the data that a row's id falls into, to hold rows out of training."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(-1))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a multilingual byte-level vocabulary and decode it: ids and bytes as digests."""
    ranks = byte_bpe.rank_lines(vocabulary("byte_bpe_multi_50k.tiktoken"))
    both = byte_bpe.decode(byte_bpe.encode(read(spark, data_dir, "documents"), ranks), ranks)
    tokens = F.expr("octet_length(ids) div 4")
    return both.select("doc_id", tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay all documents into windows of 4096 tokens; a row for each piece."""
    pieces = packing.pack(read(spark, data_dir, "documents"), definition(vocabulary("word_bpe_49k.json")), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to a bit-packed store in the shared folder and read them back."""
    path = run_folder(spark, "token-store")
    token_store.write(read(spark, data_dir, "documents"), definition(vocabulary("byte_bpe_50k.json")), 50_257, 0, path)
    return token_store.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block or allow every page by host and path rules, followed through redirects and canonical links."""
    pages = read(spark, data_dir, "pages")
    return url_filter.judge(pages, URL_RULES, url_filter.page_links(pages))


def toxicity_model(spark: SparkSession, documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """A model from the documents outside the held-out quarter; labels only confirm toxic ones and give the class prior."""
    labels = read(spark, data_dir, "labels").where(F.col("doc_id").isNotNull() & (fold("doc_id", 4) != 2)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.01
    return toxicity.train(documents.where(fold("doc_id", 4) != 2), labels.where("toxic = 1"), prior)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model from confirmed toxic and unlabelled texts."""
    documents = read(spark, data_dir, "documents")
    score = toxicity.scorer(toxicity_model(spark, documents, data_dir))
    scored = documents.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def language_profiles(documents: DataFrame) -> language.LanguageProfiles:
    return language.learn(documents.where(fold("doc_id", 5) != 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name every document's language by rank-order profiles of four fifths of the documents."""
    documents = read(spark, data_dir, "documents")
    identify = language.identifier(language_profiles(documents))
    found = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def repeated_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that three or more documents share from all but the last of them."""
    edited = line_dedup.drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return edited.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked through differences of at most two bits."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), SHINGLE, DISTANCE)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector, against all vectors."""
    return exact_search.top_products(read(spark, data_dir, "embeddings"), F.col("id") % 20 == 0, k=20, scale=64)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors by cosine of every fiftieth vector, found in graphs over all vectors."""
    return graph_search.nearest(read(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, k=5)


def repeated_passages_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop words in passages of 50 words or more that a document with a smaller id has as well."""
    edited = passages.drop_repeated(read(spark, data_dir, "documents").select("doc_id", "text"), window=50)
    return edited.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange every document to fill in its middle, and restore it: both texts as digests."""
    arranged = infill.fill_in_middle(read(spark, data_dir, "documents"), seed=1)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    back = infill.restored(F.col("output"), F.col("form"))
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(back).alias("restored_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and the words each one overuses."""
    return divergence.audit(read(spark, data_dir, "documents"))
