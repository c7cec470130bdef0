"""Delivered submission files.

The web form appends submissions to headerless CSV files; each delivery is
one file in a ``batch_id=<n>`` folder. Rating lines carry
``line_no, user_ref, venue_ref, rating, submitted_at`` and search lines
``request_id, user_ref, zipcode, submitted_at``. Every field is read as
text under a declared schema (never inferred, so ``07190`` keeps its zero)
and typed by the checks. Lines end in ``\\r\\r\\n``; line breaks and quotes
inside a quoted field belong to its text. The form's own rating file has three
fields, ``user_ref, venue_ref, rating``, and keeps growing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast import schemas
from forkcast.sources.csv_files import SPACE_OPTIONS

# Submission times are written with their UTC offset, so reading them back
# gives the same instant in any session time zone.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

# How the form ends each line of the file it appends to.
FORM_LINE_END = "\r\r\n"

CSV_OPTIONS = {"header": "false", "encoding": "UTF-8", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _typed_rating_lines(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.trim(F.col("line_no")).try_cast("int").alias("line_no"),
        F.coalesce(F.col("user_ref"), F.lit("")).alias("user_ref"),
        F.coalesce(F.col("venue_ref"), F.lit("")).alias("venue_ref"),
        F.coalesce(F.col("rating"), F.lit("")).alias("rating"),
        F.trim(F.col("submitted_at"), F.lit("\r ")).try_cast("timestamp").alias("submitted_at"),
        F.input_file_name().alias("source_file"),
    )


def _typed_search_lines(df: DataFrame) -> DataFrame:
    return df.select(
        F.trim(F.col("request_id")).try_cast("bigint").alias("request_id"),
        F.coalesce(F.col("user_ref"), F.lit("")).alias("user_ref"),
        F.col("zipcode"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.trim(F.col("submitted_at"), F.lit("\r ")).try_cast("timestamp").alias("submitted_at"),
        F.input_file_name().alias("source_file"),
    )


# How fields are written, so that CSV_OPTIONS read the same text back.
WRITE_OPTIONS = SPACE_OPTIONS | {"escape": '"'}

DELIVERED_LINE = "value string, batch_id bigint"


def _fields(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Delivered lines split into the text fields of ``schema``."""
    in_line = T.StructType([f for f in schema.fields if f.name != "batch_id"])
    fields = F.from_csv("value", ", ".join(f"{f.name} string" for f in in_line), CSV_OPTIONS)
    return lines.select("batch_id", fields.alias("fields")).select("fields.*", "batch_id")


def _lines(reader, folder: str):
    return reader.schema(DELIVERED_LINE).option("lineSep", FORM_LINE_END).option("basePath", folder)


def read_rating_files(spark: SparkSession, folder: str, files: list[str] | None = None) -> DataFrame:
    """Rating lines of every file under ``folder`` (or of ``files`` in it)."""
    return _typed_rating_lines(_fields(_lines(spark.read, folder).text(files or folder), schemas.RATING_FILE))


def read_search_files(spark: SparkSession, folder: str, files: list[str] | None = None) -> DataFrame:
    return _typed_search_lines(_fields(_lines(spark.read, folder).text(files or folder), schemas.SEARCH_FILE))


def read_form_file(spark: SparkSession, path: str) -> DataFrame:
    """The finished lines (``line``) of the form's own rating file, one file
    that the form appends to. A last line whose end is not written yet is left
    out. Fields may hold line breaks of their own."""
    lines = spark.read.option("lineSep", FORM_LINE_END).text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    # Were every line finished, lines and line ends would add up to the file.
    whole = F.sum(F.octet_length("line") + len(FORM_LINE_END)) <= F.max("file_size")
    last = lines.agg(whole.alias("whole"), F.max(F.struct("block", "place")).alias("at")).first()
    if last.whole is False:
        lines = lines.where((F.col("block") != last["at"].block) | (F.col("place") != last["at"].place))
    return lines.select("line")


def form_fields(lines: DataFrame) -> DataFrame:
    """Split lines of the form's file into user_ref, venue_ref and rating."""
    fields = F.from_csv("line", "user_ref string, venue_ref string, rating string", CSV_OPTIONS)
    names = ("user_ref", "venue_ref", "rating")
    return lines.select("line", fields.alias("fields")).select(
        "line", *[F.coalesce(F.col("fields")[name], F.lit("")).alias(name) for name in names]
    )


def stream_rating_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = _lines(spark.readStream, folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _typed_rating_lines(_fields(reader.text(folder), schemas.RATING_FILE))


def stream_search_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = _lines(spark.readStream, folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _typed_search_lines(_fields(reader.text(folder), schemas.SEARCH_FILE))


def rating_line_text(lines: DataFrame) -> DataFrame:
    """Format rating rows as delivered CSV text (quoted where needed), one
    ``value`` per line, with the ``batch_id`` kept for the folder layout."""
    fields = F.struct(
        F.col("line_no").cast("string").alias("line_no"),
        "user_ref",
        "venue_ref",
        "rating",
        F.date_format("submitted_at", TIME_FORMAT).alias("submitted_at"),
    )
    return lines.select("batch_id", "line_no", F.to_csv(fields, WRITE_OPTIONS).alias("value"))


def search_line_text(searches: DataFrame) -> DataFrame:
    fields = F.struct(
        F.col("request_id").cast("string").alias("request_id"),
        "user_ref",
        "zipcode",
        F.date_format("submitted_at", TIME_FORMAT).alias("submitted_at"),
    )
    return searches.select("batch_id", "request_id", F.to_csv(fields, WRITE_OPTIONS).alias("value"))


def deliver(lines: DataFrame, folder: str, order) -> None:
    """Append delivery files under ``folder``: one file per ``batch_id``
    (in ``batch_id=<n>/``), lines in ``order``. ``lines`` holds
    ``batch_id``, the ordering columns and the formatted ``value``. This is
    the submission form's sink: new batches become new files, so file
    streams pick them up and nothing already delivered is rewritten."""
    (
        lines.repartition("batch_id")
        .sortWithinPartitions("batch_id", *order)
        .select("batch_id", "value")
        .write.mode("append")
        .partitionBy("batch_id")
        .option("lineSep", FORM_LINE_END)
        .text(folder)
    )


def deliver_ratings(ratings: DataFrame, folder: str) -> None:
    """Deliver rating submissions (batch_id, line_no, user_ref, venue_ref,
    rating, submitted_at) as per-batch files; a line delivered twice is
    written twice."""
    deliver(rating_line_text(ratings), folder, ["line_no"])


def deliver_searches(searches: DataFrame, folder: str) -> None:
    """Deliver search submissions (request_id, user_ref, zipcode, batch_id,
    submitted_at) as per-batch files."""
    deliver(search_line_text(searches), folder, ["request_id"])
