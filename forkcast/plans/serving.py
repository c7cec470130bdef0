"""Answering searches from stored tables.

:func:`store_reviews` writes the curated reviews and restaurants once;
:func:`answer_searches` then answers any number of search logs from these
tables and a saved rating model, and never needs the raw tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast import schemas
from forkcast.operators import rankings as rk
from forkcast.operators import submissions as subs
from forkcast.plans import lists, model
from forkcast.plans.inputs import curated
from forkcast.session import run_folder, store
from forkcast.sources import model_store
from forkcast.sources.tables import read_table

ANSWER_COLUMNS = ("list", "rank", "entry", "score")


def store_reviews(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the tables that serving reads: ``restaurants`` and ``master``."""
    tables = curated(spark, tables_dir)
    tables.restaurants.write.parquet(f"{out_dir}/restaurants")
    tables.master.write.parquet(f"{out_dir}/master")


def zip_code_lists(master: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Three lists for every postal code: its ``top_rated`` restaurants, its
    ``cuisines`` by mean stars, and the ``best_cuisine``'s top restaurants
    anywhere. Columns: zipcode, list, rank, entry, score.

    All three follow from one pass over the reviews, which leaves a sum and a
    count for each restaurant and postal code."""
    totals = master.groupBy("postal_code", "cuisines", "restaurant_id_hash", "review_count").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count("review_stars").alias("n_stars"), F.sum("review_stars").alias("stars")
    )
    totals = store(totals, "restaurant-totals")
    mean = F.try_divide(F.sum("stars"), F.sum("n_stars")).alias("avg_rating")
    popular = totals.where(F.col("review_count") >= rk.POPULAR_MIN_REVIEWS)

    def best(rows: DataFrame, key: str) -> DataFrame:
        means = rows.groupBy(key, "restaurant_id_hash").agg(mean).where("avg_rating is not null")
        return rk.with_details(rk.rank_top(means, [key], rk.top_order(), rk.LIST_LENGTH), restaurants, ("business_id",))

    by_cuisine = totals.where("postal_code is not null").groupBy("postal_code", F.col("cuisines").alias("cuisine")).agg(mean)
    by_cuisine = store(by_cuisine.where("avg_rating is not null"), "cuisine-means")
    n_cuisines = by_cuisine.select("cuisine").distinct().count()  # every cuisine is listed
    cuisines = rk.rank_top(by_cuisine, ["postal_code"], [F.desc("avg_rating"), F.asc("cuisine")], n_cuisines)
    chosen = rk.best_cuisine(by_cuisine, ["postal_code"]).select("postal_code", F.col("cuisine").alias("cuisines"))
    found = {
        "top_rated": best(popular.where("postal_code is not null"), "postal_code").withColumnRenamed("business_id", "entry"),
        "best_cuisine": chosen.join(best(popular, "cuisines"), "cuisines").withColumnRenamed("business_id", "entry"),
        "cuisines": cuisines.withColumnRenamed("cuisine", "entry"),
    }
    columns = [F.col("postal_code").alias("zipcode"), F.col("rank").cast("int").alias("rank"), "entry", F.col("avg_rating").alias("score")]
    return reduce(DataFrame.union, [rows.select(F.lit(name).alias("list"), *columns) for name, rows in found.items()])


def answer_searches(search_log: DataFrame, tables_path: str, model_path: str) -> DataFrame:
    """Up to four lists for every search request: those of its postal code
    (see :func:`zip_code_lists`) and its user's ``recommended`` restaurants.

    ``tables_path`` holds what :func:`store_reviews` wrote, ``model_path`` a
    saved model. Lists are made once per postal code and user and stored, so
    that the join can split the requests of a busy one over tasks."""
    spark = search_log.sparkSession
    restaurants = spark.read.schema(schemas.RESTAURANT).parquet(f"{tables_path}/restaurants")
    master = spark.read.schema(schemas.MASTER).parquet(f"{tables_path}/master")
    of_zips = store(zip_code_lists(master, restaurants), "zip-lists")
    asked = subs.valid_searches(search_log).select("request_id", "zipcode")
    personal = model.serve_searches(search_log, restaurants, model_path)
    personal = personal.select("request_id", F.lit("recommended").alias("list"), "rank", F.col("business_id").alias("entry"), F.col("rating").alias("score"))
    return personal.unionByName(asked.join(of_zips, "zipcode").select("request_id", *ANSWER_COLUMNS))


def serve_search_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Store the curated tables, then answer every search of the log from them
    and from the model saved at ``model_path`` (or else the delivered factor
    tables, saved first)."""
    out_dir = out_dir or run_folder(spark, "serving")
    store_reviews(spark, tables_dir, out_dir)
    if model_path is None:
        model_path = f"{out_dir}/model"
        model_store.from_tables(spark, tables_dir).save(model_path)
    return answer_searches(read_table(spark, tables_dir, "search_log"), out_dir, model_path)


# Result SQL (DuckDB dialect): what serve_search_lists returns, stated over the input tables.
SERVE_SEARCH_LISTS_SQL = f"""
WITH {lists.sql_text.VALID_SEARCHES_CTE}
SELECT request_id, 'recommended' AS list, rank, business_id AS entry, rating AS score FROM ({model.RECOMMEND_PER_SEARCH_SQL})
UNION ALL SELECT request_id, 'top_rated', rank, business_id, avg_rating FROM ({lists.TOP_RATED_PER_SEARCH_SQL})
UNION ALL SELECT request_id, 'best_cuisine', rank, business_id, avg_rating FROM ({lists.BEST_CUISINE_LISTS_PER_SEARCH_SQL})
UNION ALL
SELECT s.request_id, 'cuisines',
       CAST(row_number() OVER (PARTITION BY s.request_id ORDER BY c.avg_rating DESC, c.cuisine) AS INTEGER), c.cuisine, c.avg_rating
FROM valid_searches s JOIN ({lists.CUISINE_RATINGS_ALL_ZIPS_SQL}) c ON c.postal_code = s.zipcode WHERE c.avg_rating IS NOT NULL
"""
