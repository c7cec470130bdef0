"""Checkpointed streaming ingest of delivered submission files.

New files in a delivery folder are read as a file stream. Re-delivered
lines are removed by Spark's streaming de-duplication on the line key
(its state lives in the checkpoint, so a restart neither loses nor repeats
lines), lines are checked, and the result is appended to a Parquet file
sink partitioned by ``status`` (``valid`` = ratings / requests table,
``rejected`` = quarantine). The file sink commits each micro-batch once, so
readers of the output folder never see a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forkcast.operators import submissions as subs
from forkcast.sources import submission_files, submission_tables
from forkcast.streaming.options import state_partitions


def _start(
    df: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool, name: str, partitions: int | None
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("status")
        .outputMode("append")
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_partitions(df.sparkSession, partitions):
        return writer.start(table_dir)


def checked_rating_stream(spark: SparkSession, files_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Checked rating lines of a delivery folder, as a de-duplicated stream."""
    lines = submission_files.stream_rating_files(spark, files_dir, max_files_per_trigger)
    distinct = lines.dropDuplicates(list(subs.LINE_KEY))
    return subs.check_rating_lines(distinct, dedupe=False, keep_raw=True)


def start_rating_ingest(
    spark: SparkSession,
    files_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint_dir``) the rating ingest stream."""
    checked = submission_tables.with_status(checked_rating_stream(spark, files_dir, max_files_per_trigger))
    return _start(checked, table_dir, checkpoint_dir, available_now, "rating_ingest", partitions)


def checked_search_stream(spark: SparkSession, files_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Search requests of a delivery folder, de-duplicated by request_id,
    with validity status and typed fields."""
    lines = submission_files.stream_search_files(spark, files_dir, max_files_per_trigger)
    distinct = lines.dropDuplicates(["request_id"])
    valid = subs.search_is_valid(require_zip=True)
    return distinct.select(
        "request_id",
        F.when(valid, subs.parse_ref(F.col("user_ref"))).alias("user"),
        F.when(valid, subs.trim_spaces(F.col("zipcode"))).alias("zipcode"),
        "submitted_at",
        "user_ref",
        F.col("zipcode").alias("zipcode_text"),
        "batch_id",
        subs.search_reason().alias("reason"),
        F.when(valid, submission_tables.VALID).otherwise(submission_tables.REJECTED).alias("status"),
    )


def start_search_ingest(
    spark: SparkSession,
    files_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start (or resume) the search ingest stream."""
    searches = checked_search_stream(spark, files_dir, max_files_per_trigger)
    return _start(searches, table_dir, checkpoint_dir, available_now, "search_ingest", partitions)


def read_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    return (
        spark.read.parquet(table_dir)
        .where(F.col("status") == submission_tables.VALID)
        .select("request_id", "user", "zipcode", "submitted_at")
    )
