"""Streaming aggregates of submitted ratings.

* Daily counts: lines, valid lines and rejected lines per UTC day of
  submission, over de-duplicated lines. Late lines count in their own day
  and nothing is dropped: the aggregate state is one row per day, and each
  micro-batch writes the complete table into its own ``epoch`` partition
  (the newest epoch is the current state).
* Hourly venue ratings: per venue and event-time hour, the count and mean
  of valid ratings, with a lateness bound (watermark). A window is emitted
  once the watermark passes its end; lines later than the bound are left
  out, which is the meaning of the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forkcast.operators import submissions as subs
from forkcast.sources import submission_files
from forkcast.streaming.ingest import checked_rating_stream
from forkcast.streaming.options import state_partitions

DEFAULT_LATENESS = "1 day"
DEFAULT_WINDOW = "1 hour"


def start_daily_counts(
    spark: SparkSession,
    files_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    counts = subs.daily_counts(checked_rating_stream(spark, files_dir))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id).cast("bigint")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("epoch").parquet(out_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions(spark, partitions):
        return writer.start()


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest published state of the daily counts."""
    published = spark.read.parquet(out_dir)
    newest = published.agg(F.max("epoch")).scalar()
    return published.where(F.col("epoch") == newest).drop("epoch")


def hourly_venue_ratings(lines: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Windowed per-venue counts and means of valid checked rating lines (a
    watermarked stream, or a table)."""
    valid = lines.where(F.col("reason").isNull())
    return valid.groupBy(F.window("submitted_at", window).alias("w"), "item").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "item",
        "n_ratings",
        "mean_rating",
    )


def start_hourly_venue_ratings(
    spark: SparkSession,
    files_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    lines = watermarked_rating_stream(spark, files_dir, lateness)
    windows = hourly_venue_ratings(lines)
    writer = (
        windows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions(spark, partitions):
        return writer.start(out_dir)


def watermarked_rating_stream(spark: SparkSession, files_dir: str, lateness: str) -> DataFrame:
    """Checked rating lines de-duplicated within the lateness bound (the
    key includes the event time, so de-duplication state expires with the
    watermark)."""
    lines = submission_files.stream_rating_files(spark, files_dir).withWatermark("submitted_at", lateness)
    distinct = lines.dropDuplicates([*subs.LINE_KEY, "submitted_at"])
    return subs.check_rating_lines(distinct, dedupe=False)
