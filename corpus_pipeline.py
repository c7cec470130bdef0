"""Preparing a document corpus for training: from raw documents to packed
sequences.

Each stage works on all documents that the one before it kept, and its
result is written to the shared folder and read again, so a lost executor
costs at most one stage's unfinished tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm import exact_copies, near_copies, packing, personal_data, toxicity
from forkcast.llm.queries import TOXIC_FROM, labels_to_learn, vocabulary
from forkcast.session import run_folder
from forkcast.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    toxic = toxicity.learn(docs, labels_to_learn(spark, tables_dir, "toxic"))
    return docs.where(toxic("text") < TOXIC_FROM)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    masked = personal_data.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all texts' tokens into training sequences."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"), closing_id=1)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_copies", remove_exact_copies),
    ("near_copies", remove_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
