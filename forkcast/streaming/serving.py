"""Stream-served answers to arriving searches.

Zip lists: each new request is joined with the top-rated lists of every
postal code, computed once from the static curated table and written to the
shared folder before the stream starts (so micro-batches read a small
table, not the review history). A stream-static inner join needs no state
besides the request de-duplication.

Personal lists: each micro-batch scores its distinct users against the
static venue factors (the blocked exact top-n) and writes the answers into
its own ``epoch`` partition with dynamic overwrite, so a micro-batch that is
replayed after a failure replaces its earlier output instead of adding to
it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forkcast.operators import factors, rankings
from forkcast.operators import submissions as subs
from forkcast.session import store
from forkcast.sources import model_store, submission_files
from forkcast.streaming.options import state_partitions


def _valid_requests(spark: SparkSession, files_dir: str, require_zip: bool) -> DataFrame:
    lines = submission_files.stream_search_files(spark, files_dir).dropDuplicates(["request_id"])
    return lines.where(subs.search_is_valid(require_zip)).select(
        "request_id",
        subs.parse_ref(F.col("user_ref")).alias("user"),
        subs.trim_spaces(F.col("zipcode")).alias("zipcode"),
    )


def write_zip_lists(master: DataFrame, restaurants: DataFrame, path: str) -> None:
    """Precompute every postal code's top-ten list with business ids."""
    lists = rankings.top_rated(master.where(F.col("postal_code").isNotNull()), ("postal_code",))
    detailed = rankings.with_details(lists, restaurants, ("business_id",))
    detailed.write.mode("overwrite").parquet(path)


def start_zip_list_answers(
    spark: SparkSession,
    files_dir: str,
    lists_path: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """Answer each arriving valid search with its zip's top-rated list."""
    lists = spark.read.parquet(lists_path).withColumnRenamed("postal_code", "zipcode")
    requests = _valid_requests(spark, files_dir, require_zip=True)
    answers = requests.join(lists, "zipcode", "inner").select(
        "request_id", "rank", "restaurant_id_hash", "avg_rating", "business_id"
    )
    writer = answers.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_partitions(spark, partitions):
        return writer.start(out_dir)


def start_personal_answers(
    spark: SparkSession,
    files_dir: str,
    model_path: str,
    restaurants: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    n: int = rankings.LIST_LENGTH,
    partitions: int | None = None,
) -> StreamingQuery:
    """Answer each arriving search with its user's personal top-n list."""
    model = model_store.load(spark, model_path)
    # Static sides are prepared once, not per micro-batch.
    venues = factors.venue_blocks(factors.unique_factors(model.venues)).stored()
    rest = store(restaurants.select(F.col("restaurant_id_hash").alias("item"), "business_id"), "restaurants")
    requests = _valid_requests(spark, files_dir, require_zip=False)

    def answer(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            users = factors.with_vectors(batch, model.users, "user")
            top = factors.top_n_by_score(users, venues, n)
            rows = batch.select("request_id", "user").join(top, "user").join(rest, "item")
            rows.select(
                "request_id",
                "rank",
                F.col("item").alias("restaurant_id_hash"),
                "business_id",
                F.col("score").alias("rating"),
                F.lit(epoch_id).cast("bigint").alias("epoch"),
            ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(out_dir)
        finally:
            batch.unpersist()

    writer = requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_partitions(spark, partitions):
        return writer.start()


def read_personal_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).drop("epoch")
