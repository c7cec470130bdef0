"""How lists and models do in real use: what users rate after a search, and
what retraining gains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import rankings as rk
from forkcast.operators import retraining
from forkcast.operators import submissions as subs
from forkcast.operators.as_of import with_latest
from forkcast.plans import lists, model
from forkcast.plans.inputs import curated
from forkcast.plans.submissions import checked_lines
from forkcast.session import store
from forkcast.sources.tables import read_table

TEST_YEARS = (2018, 2019, 2020)


def ratings_after_search(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every valid submitted rating with its user's last search before it, and
    the ranks at which that search's two lists showed the rated restaurant."""
    tables = curated(spark, tables_dir)
    lines = checked_lines(spark, tables_dir).where("reason is null").drop("reason")
    searches = subs.valid_searches(read_table(spark, tables_dir, "search_log"), require_zip=False)
    matched = store(with_latest(lines, searches.select("user", "submitted_at", "request_id", "zipcode"), "user", "submitted_at"), "ratings-after-search")
    # Lists are the same for all searches of a user or postal code.
    personal = model.top_restaurants(spark, tables_dir, matched.where("latest is not null").select("user"), model_path)
    of_zips = rk.top_rated(tables.master.where("postal_code <> ''"), ("postal_code",))
    of_zips = of_zips.select(F.col("postal_code").alias("zipcode"), F.col("restaurant_id_hash").alias("item"), F.col("rank").alias("top_rated_rank"))
    waited = F.unix_micros("submitted_at") - F.unix_micros("latest.submitted_at")
    rows = matched.select(
        "batch_id", "line_no", "rating", "user", "item", "latest.request_id", "latest.zipcode", F.floor(waited / 1_000_000).alias("wait_seconds")
    )
    rows = rows.join(store(personal.withColumnRenamed("rank", "recommended_rank"), "user-lists"), ["user", "item"], "left")
    rows = rows.join(store(of_zips, "zip-lists"), ["zipcode", "item"], "left")
    recommended = F.when(F.col("request_id").isNotNull(), F.col("recommended_rank")).alias("recommended_rank")
    return rows.select("batch_id", "line_no", "rating", "request_id", "wait_seconds", recommended, "top_rated_rank")


def dated_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All training ratings with the year they were given in, as text."""
    dates = read_table(spark, tables_dir, "reviews").select("review_id", F.substring("date", 1, 4).alias("year")).distinct()
    stars = curated(spark, tables_dir).master.where("review_stars is not null").join(dates, "review_id")
    reviews = stars.select(
        F.col("user_id_hash").alias("user"), F.col("restaurant_id_hash").alias("item"), F.col("review_stars").cast("double").alias("rating"), "year"
    )
    year = F.date_format(subs.utc_day(F.col("submitted_at")), "yyyy").alias("year")
    return reviews.union(checked_lines(spark, tables_dir).where("reason is null").select("user", "item", "rating", year))


def retraining_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the error of the rating model if it had last been trained
    before 2018, and if it were trained anew each year."""
    return retraining.yearly_gain(store(dated_ratings(spark, tables_dir), "dated-ratings"), TEST_YEARS)


# Result SQL (DuckDB dialect): what ratings_after_search returns, stated over the input tables.
RATINGS_AFTER_SEARCH_SQL = f"""
WITH asked AS (
  SELECT DISTINCT request_id, CAST(trim(user_ref, ' ') AS BIGINT)::INTEGER AS "user", submitted_at
  FROM search_log
  WHERE regexp_full_match(trim(user_ref, ' '), '-?[0-9]+')
    AND TRY_CAST(trim(user_ref, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
),
lines AS (
  SELECT DISTINCT batch_id, line_no, CAST(trim(user_ref, ' ') AS BIGINT)::INTEGER AS "user",
         CAST(trim(venue_ref, ' ') AS BIGINT)::INTEGER AS item, CAST(trim(rating, ' ') AS DOUBLE) AS rating, submitted_at
  FROM rating_log
  WHERE regexp_full_match(trim(user_ref, ' '), '-?[0-9]+')
    AND TRY_CAST(trim(user_ref, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
    AND regexp_full_match(trim(venue_ref, ' '), '-?[0-9]+')
    AND TRY_CAST(trim(venue_ref, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
    AND regexp_full_match(trim(rating, ' '), '[+-]?[0-9]+(\\.[0-9]+)?') AND isfinite(TRY_CAST(trim(rating, ' ') AS DOUBLE))
),
matched AS (
  SELECT l.*, a.request_id, a.submitted_at AS searched_at
  FROM lines l LEFT JOIN asked a ON a."user" = l."user" AND a.submitted_at <= l.submitted_at
  QUALIFY row_number() OVER (PARTITION BY l.batch_id, l.line_no ORDER BY a.submitted_at DESC NULLS LAST, a.request_id DESC) = 1
),
personal AS (SELECT DISTINCT request_id, restaurant_id_hash AS item, rank FROM ({model.RECOMMEND_PER_SEARCH_SQL})),
of_zips AS (SELECT DISTINCT request_id, restaurant_id_hash AS item, rank FROM ({lists.TOP_RATED_PER_SEARCH_SQL}))
SELECT m.batch_id, m.line_no, m.rating, m.request_id,
       CAST(floor((epoch_us(m.submitted_at) - epoch_us(m.searched_at)) / 1000000) AS BIGINT) AS wait_seconds,
       p.rank AS recommended_rank, z.rank AS top_rated_rank
FROM matched m LEFT JOIN personal p USING (request_id, item) LEFT JOIN of_zips z USING (request_id, item)
"""
