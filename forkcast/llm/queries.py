"""The corpus jobs over a folder of input tables.

Each takes ``(spark, tables_dir)`` and reads ``documents`` (and ``labels``
where a model learns from them). Vocabulary files are looked up in the
folder that the environment variable TOKENIZER_DIR names."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm import bpe, context_tree, exact_copies, near_copies, packing, personal_data, quality_model, quality_rules, ranked_search, token_counts, token_links, toxicity
from forkcast.sources.tables import read_table

TOKEN_LIMIT = 512
GOOD_FROM = 0.3
TOXIC_FROM = 0.5


def fold(name: str = "doc_id") -> Column:
    """One of five folds of a document, by its id."""
    return F.crc32(F.col(name).cast("string").cast("binary")) % 5


def labels_to_learn(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Labels outside the held-out fold, as booleans."""
    return read_table(spark, tables_dir, "labels").where(fold() != 0).select("doc_id", (F.col(name) == 1).alias("label"))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy component of every document."""
    return near_copies.find_near_copies(read_table(spark, tables_dir, "documents"))


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", bpe.round_trip_digests(F.col("text"), vocabulary("word_bpe_49k.json")).alias("d")).select("doc_id", "d.*")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies.find_copies(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    docs = read_table(spark, tables_dir, "documents")
    tokens = token_counts.count_tokens(F.col("text"), vocabulary("byte_bpe_50k.json"))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the training sequences."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), closing_id=1)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and positions."""
    found = personal_data.find(read_table(spark, tables_dir, "documents"))
    counts = [personal_data.count_of(F.col("seeds"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(personal_data.span_list(F.col("seeds")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("found")).alias("spans"),
    )


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under a model of four folds."""
    scores = context_tree.score(read_table(spark, tables_dir, "documents"), learn=fold() != 1)
    return scores.withColumn("held_out", fold() == 1)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = read_table(spark, tables_dir, "documents")
    quality = quality_model.learn(docs, labels_to_learn(spark, tables_dir, "quality"))
    scored = docs.select("doc_id", (fold() == 0).alias("held_out"), quality("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = read_table(spark, tables_dir, "documents")
    toxic = toxicity.learn(docs, labels_to_learn(spark, tables_dir, "toxic"))
    scored = docs.select("doc_id", (fold() == 0).alias("held_out"), toxic("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals of every document's text and whether the rules keep it."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document."""
    docs = read_table(spark, tables_dir, "documents")
    linked = token_links.link_tokens(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"), digests=True)
    return linked.withColumnRenamed("groups", "groups_sha256")


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search.search(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents"))
