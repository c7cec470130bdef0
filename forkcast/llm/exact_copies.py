"""Exact copies of texts, found with a Bloom filter of repeated hashes.

The first pass marks, for every text's hash, two bits of one word of a bit
table, and keeps the bits that two or more texts have marked. The second
pass tests each text against that filter: a text whose bits were not marked
twice has no copy and passes straight through; only the others are shuffled
and grouped. The filter has a fixed largest size and is broadcast; on a
corpus that fills it, more texts than needed are shuffled and the result
stays the same.

Texts are equal when they are identical after each run of ASCII white space
is replaced by one space; null counts as empty. Of equal texts the row with
the smallest id stays (a null id comes after all others); of rows that
repeat both, one. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.session import run_folder, store

# 64 bits a word; about 100 MB when broadcast.
MAX_FILTER_WORDS = 1 << 21
ROWS_PER_WORD = 4


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with white space runs replaced by one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def filter_word(digest: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(words))


def filter_bits(digest: Column) -> Column:
    """The two bits (0 to 63) of its word that a digest marks."""
    bits = F.shiftrightunsigned(F.xxhash64(digest), 40)
    return F.array(bits.bitwiseAND(F.lit(63)), F.shiftright(bits, 6).bitwiseAND(F.lit(63)))


def repeated_filter(digests: DataFrame, words: int) -> DataFrame:
    """Rows ``word, mask``: the bits that two or more digests have marked."""
    marks = digests.select(filter_word(F.col("digest"), words).alias("word"), F.explode(F.array_distinct(filter_bits(F.col("digest")))).alias("bit"))
    twice = marks.groupBy("word", "bit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return twice.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, cast(bit as int)))").alias("mask"))


def maybe_repeated(rows: DataFrame, marked: DataFrame, words: int) -> DataFrame:
    """Add ``repeated``: false only where no other row has the same ``digest``."""
    bits = filter_bits(F.col("digest"))
    hit = [F.expr("mask").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits[i].cast("int"))) != 0 for i in (0, 1)]
    return (
        rows.withColumn("word", filter_word(F.col("digest"), words))
        .join(F.broadcast(marked), "word", "left")
        .withColumn("repeated", F.coalesce(hit[0] & hit[1], F.lit(False)))
        .drop("word", "mask")
    )


class CopyIndex:
    """The digests of a corpus, stored once, with their Bloom filter."""

    def __init__(self, docs: DataFrame, id_column: str, text_column: str):
        spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "text-digests")
        docs.select(F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("digest")).write.parquet(f"{folder}/digests")
        self.digests = spark.read.parquet(f"{folder}/digests")
        self.words = 1 << 10
        while self.words < min(self.digests.count() / ROWS_PER_WORD, MAX_FILTER_WORDS):
            self.words *= 2
        repeated_filter(self.digests, self.words).write.parquet(f"{folder}/filter")
        self.marked = spark.read.parquet(f"{folder}/filter")

    def test(self, rows: DataFrame) -> DataFrame:
        return maybe_repeated(rows, self.marked, self.words)

    def groups(self) -> DataFrame:
        """``digest, keep_id, group_size`` of all texts that may repeat. Stored,
        so that a join can split the rows of a text with very many copies."""
        groups = self.test(self.digests).where("repeated").groupBy("digest").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        return store(groups, "copy-groups")


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id`` (of the equal text that
    stays), ``group_size``, ``kept`` and ``text_sha256``. Rows that repeat
    an id and a text are all ``kept``; :func:`drop_copies` leaves one."""
    index = CopyIndex(docs, id_column, text_column)
    tested = index.test(index.digests)
    alone = tested.where("not repeated").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    grouped = tested.where("repeated").join(index.groups(), "digest").select("id", "keep_id", "group_size", "digest")
    return alone.unionByName(grouped).select(F.col("id").alias(id_column), "keep_id", "group_size", F.expr("id <=> keep_id").alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without copies, one row for each different text, with
    all their columns. Texts without a copy are not shuffled."""
    index = CopyIndex(docs, id_column, text_column)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("digest"))
    tested = index.test(rows)
    # Joined by id as well: the copies of one text spread over the tasks, and
    # only rows that repeat an id and a text meet again.
    keep = index.groups().select(F.col("digest").alias("keep_digest"), "keep_id")
    stay = tested.where("repeated").join(keep, F.expr("digest = keep_digest and id <=> keep_id")).dropDuplicates(["digest"])
    return tested.where("not repeated").select("row.*").union(stay.select("row.*"))
