"""Restaurant and cuisine lists: per postal code, for all postal codes at
once, and for whole tables of search requests.

Each function takes ``(spark, tables_dir, ...)`` and returns a DataFrame
plan. Single-zip functions take the postal code as text; the default is
the busiest Las Vegas postal code of the review data. They curate the raw
reviews, or read ``reviews_path`` where a curated table is stored by postal
code (:func:`forkcast.plans.storage.write_by_zip`): then only that code's
files are opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import curation, friends, keywords, nearest
from forkcast.operators import rankings as rk
from forkcast.operators import submissions as subs
from forkcast.operators.sizing import broadcast_if_small
from forkcast.plans import sql_text
from forkcast.plans.inputs import curated
from forkcast.plans.storage import read_by_zip
from forkcast.session import store
from forkcast.sources.tables import read_table

DEFAULT_ZIP = "89158"


def _in_zip(zip_code: str):
    return F.col("postal_code") == F.lit(zip_code)


def _reviews_in_zip(spark: SparkSession, tables_dir: str, zip_code: str, reviews_path: str | None) -> DataFrame:
    if reviews_path:
        return read_by_zip(spark, reviews_path, zip_code)
    return curated(spark, tables_dir, _in_zip(zip_code)).master


def top_rated_in_zip(
    spark: SparkSession, tables_dir: str, zip_code: str = DEFAULT_ZIP, reviews_path: str | None = None
) -> DataFrame:
    """Ten best-reviewed popular restaurants in one postal code."""
    where = _in_zip(zip_code) & (F.col("review_count") >= rk.POPULAR_MIN_REVIEWS)
    c = curated(spark, tables_dir, where)
    master = read_by_zip(spark, reviews_path, zip_code) if reviews_path else c.master
    return rk.top_rated_in_zip(master, c.restaurants, zip_code)


def cuisine_ratings_in_zip(
    spark: SparkSession, tables_dir: str, zip_code: str = DEFAULT_ZIP, reviews_path: str | None = None
) -> DataFrame:
    """Mean review stars per cuisine in one postal code."""
    return rk.cuisine_ratings_in_zip(_reviews_in_zip(spark, tables_dir, zip_code, reviews_path), zip_code)


def best_cuisine_in_zip(
    spark: SparkSession, tables_dir: str, zip_code: str = DEFAULT_ZIP, reviews_path: str | None = None
) -> DataFrame:
    """The cuisine with the highest mean review stars in one postal code."""
    return rk.best_cuisine_in_zip(_reviews_in_zip(spark, tables_dir, zip_code, reviews_path), zip_code)


def best_cuisine_top_restaurants(
    spark: SparkSession, tables_dir: str, zip_code: str = DEFAULT_ZIP, reviews_path: str | None = None
) -> DataFrame:
    """Ten best popular restaurants anywhere of a zip's best cuisine.

    The cuisine is chosen from the zip's reviews only; the list then reads
    the reviews of that cuisine's popular restaurants (the chosen label
    filters the restaurants before the review join)."""
    c = curated(spark, tables_dir)
    chosen = rk.best_cuisine_in_zip(_reviews_in_zip(spark, tables_dir, zip_code, reviews_path), zip_code).select("cuisine")
    master = read_by_zip(spark, reviews_path) if reviews_path else c.master
    ranked = rk.top_rated_of_cuisines(master, chosen)
    return rk.with_details(ranked, c.restaurants).select("rank", "restaurant_id_hash", "avg_rating", *rk.DETAIL_COLUMNS)


def restaurant_avg_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean review stars and review count per restaurant key."""
    return rk.restaurant_avg_stars(curated(spark, tables_dir).master)


def top_rated_all_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten lists of every postal code in one pass."""
    m = curated(spark, tables_dir).master.where(F.col("postal_code").isNotNull())
    return rk.top_rated(m, ("postal_code",))


def cuisine_ratings_all_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean review stars per cuisine for every postal code."""
    m = curated(spark, tables_dir).master.where(F.col("postal_code").isNotNull())
    return rk.cuisine_ratings(m, ("postal_code",))


def best_cuisine_per_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-rated cuisine of every postal code."""
    return rk.best_cuisine(cuisine_ratings_all_zips(spark, tables_dir), ("postal_code",))


def first_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest valid search: the one request the original serving run answers."""
    first = subs.first_search(read_table(spark, tables_dir, "search_log"))
    return first.select("request_id", "user", "zipcode")


def _searched_zip_lists(searches: DataFrame, lists: DataFrame, zip_col: str = "postal_code") -> DataFrame:
    """Attach per-zip lists to every request of that zip.

    The lists hold at most ten rows per postal code. They are stored first:
    adaptive execution then broadcasts them while their measured size allows,
    and beyond that can split the requests of a hot postal code over tasks.
    """
    return searches.join(store(lists.withColumnRenamed(zip_col, "zipcode"), "zip-lists"), "zipcode", "inner")


def top_rated_per_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zip top-ten lists for every valid search request at once."""
    c = curated(spark, tables_dir)
    searches = subs.valid_searches(read_table(spark, tables_dir, "search_log")).select("request_id", "zipcode")
    lists = rk.top_rated(c.master.where(F.col("postal_code").isNotNull()), ("postal_code",))
    detailed = rk.with_details(lists, c.restaurants, ("business_id",))
    return _searched_zip_lists(searches, detailed).select(
        "request_id", "rank", "restaurant_id_hash", "avg_rating", "business_id"
    )


def best_cuisine_lists_per_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid search: its zip's best cuisine and that cuisine's top
    ten popular restaurants anywhere."""
    c = curated(spark, tables_dir)
    searches = subs.valid_searches(read_table(spark, tables_dir, "search_log")).select("request_id", "zipcode")
    m = c.master.where(F.col("postal_code").isNotNull())
    best = rk.best_cuisine(rk.cuisine_ratings(m, ("postal_code",)), ("postal_code",)).select("postal_code", "cuisine")
    lists = rk.top_rated_of_cuisines(c.master, best, ("postal_code",))
    detailed = rk.with_details(lists, c.restaurants, ("business_id",))
    return _searched_zip_lists(searches, detailed).select(
        "request_id", "cuisine", "rank", "restaurant_id_hash", "avg_rating", "business_id"
    )


def approx_distinct_by_cuisine(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reviewers and restaurants per cuisine (HyperLogLog++
    sketches merge map-side, so the cost stays one pass at any scale)."""
    m = curated(spark, tables_dir).master
    return m.groupBy(F.col("cuisines").alias("cuisine")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.approx_count_distinct("business_id", rsd).alias("approx_restaurants"),
    )


def restaurant_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that most set each restaurant's reviews apart.

    Texts are cut to their distinct words in the scan and shuffled once, by
    review: that both removes copies and meets the curated reviews."""
    c = curated(spark, tables_dir)
    kept = c.master.select("review_id", F.col("business_id"))
    texts = read_table(spark, tables_dir, "reviews").where(F.col("text").isNotNull())
    texts = texts.join(broadcast_if_small(c.restaurants.select("business_id")), "business_id", "left_semi")
    texts = texts.select("review_id", keywords.distinct_words(F.col("text")).alias("words")).dropDuplicates(["review_id"])
    found = keywords.group_keywords(kept.join(texts, "review_id"), "business_id", rk.LIST_LENGTH)
    return found.withColumnRenamed("n_texts", "n_reviews")


def friend_favourites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reviewer, the ten restaurants new to them that most of their
    friends like."""
    reviewers = read_table(spark, tables_dir, "reviewers")
    reviewed = curation.clean_reviews(read_table(spark, tables_dir, "reviews"))
    found = friends.favourites(reviewers, curated(spark, tables_dir).master, reviewed, rk.LIST_LENGTH)
    return found.select("user_id", F.col("rank").cast("int").alias("rank"), "business_id", "n_friends", "avg_rating")


def fill_short_zip_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest popular restaurants from elsewhere, for searches whose
    postal code has fewer than ten of its own.

    Ranks go on where the code's own list ends. Distances are measured from the
    mean position of the code's restaurants; a code without any gets no rows."""
    c = curated(spark, tables_dir)
    searches = subs.valid_searches(read_table(spark, tables_dir, "search_log")).select("request_id", "zipcode")
    own = rk.top_rated(c.master.where("postal_code is not null"), ("postal_code",)).groupBy("postal_code").agg(F.max("rank").alias("listed"))
    located = c.restaurants.where(nearest.has_place())
    centres = located.groupBy("postal_code").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    centres = centres.join(own, "postal_code", "left").withColumnRenamed("postal_code", "centre").fillna(0, ["listed"])
    centres = centres.join(searches.select(F.col("zipcode").alias("centre")).distinct(), "centre", "left_semi")
    centres = store(centres.withColumn("wanted", rk.LIST_LENGTH - F.col("listed")), "zip-centres")
    popular = located.where(F.col("review_count") >= rk.POPULAR_MIN_REVIEWS)
    places = popular.select(F.col("business_id").alias("place"), F.col("postal_code").alias("home"), "latitude", "longitude")
    near = nearest.nearest_places(centres, places).join(centres.select("centre", "listed"), "centre")
    rows = near.select("centre", (F.col("listed") + F.col("rank")).cast("int").alias("rank"), F.col("place").alias("business_id"), "distance_m")
    return _searched_zip_lists(searches, rows, "centre").select("request_id", "rank", "business_id", "distance_m")


# Result SQL (DuckDB dialect): each query's result stated over the input tables, run by the tests.
_ZIP = DEFAULT_ZIP

_POPULAR_MEANS = """
  SELECT {keys} restaurant_id_hash, avg(review_stars) AS avg_rating
  FROM master WHERE review_count >= 10 {where}
  GROUP BY ALL HAVING avg(review_stars) IS NOT NULL
"""

TOP_RATED_IN_ZIP_SQL = f"""
WITH {sql_text.CURATED_CTES},
means AS ({_POPULAR_MEANS.format(keys='', where=f"AND postal_code = '{_ZIP}'")}),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, restaurant_id_hash) AS INTEGER) AS rank,
         restaurant_id_hash, avg_rating FROM means
  QUALIFY rank <= 10
)
SELECT k.rank, k.restaurant_id_hash, k.avg_rating, r.business_id, r.restaurant_name, r.address, r.latitude,
       r.longitude, r.postal_code, r.review_count, r.restaurant_rating, r.cuisines
FROM ranked k JOIN restaurants r ON k.restaurant_id_hash = r.restaurant_id_hash
"""

CUISINE_RATINGS_IN_ZIP_SQL = f"""
WITH {sql_text.CURATED_CTES}
SELECT cuisines AS cuisine, avg(review_stars) AS avg_rating
FROM master WHERE postal_code = '{_ZIP}' GROUP BY cuisines HAVING avg(review_stars) IS NOT NULL
"""

BEST_CUISINE_IN_ZIP_SQL = f"""
WITH {sql_text.CURATED_CTES}
SELECT cuisines AS cuisine, avg(review_stars) AS avg_rating
FROM master WHERE postal_code = '{_ZIP}' GROUP BY cuisines HAVING avg(review_stars) IS NOT NULL
ORDER BY avg_rating DESC, cuisine LIMIT 1
"""

BEST_CUISINE_TOP_RESTAURANTS_SQL = f"""
WITH {sql_text.CURATED_CTES},
best AS (
  SELECT cuisines AS cuisine FROM master WHERE postal_code = '{_ZIP}' GROUP BY cuisines
  HAVING avg(review_stars) IS NOT NULL ORDER BY avg(review_stars) DESC, cuisines LIMIT 1
),
means AS ({_POPULAR_MEANS.format(keys='', where="AND cuisines IN (SELECT cuisine FROM best)")}),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, restaurant_id_hash) AS INTEGER) AS rank,
         restaurant_id_hash, avg_rating FROM means
  QUALIFY rank <= 10
)
SELECT k.rank, k.restaurant_id_hash, k.avg_rating, r.business_id, r.restaurant_name, r.address, r.latitude,
       r.longitude, r.postal_code, r.review_count, r.restaurant_rating, r.cuisines
FROM ranked k JOIN restaurants r ON k.restaurant_id_hash = r.restaurant_id_hash
"""

RESTAURANT_AVG_STARS_SQL = f"""
WITH {sql_text.CURATED_CTES}
SELECT restaurant_id_hash, count(*) AS n_reviews, avg(review_stars) AS avg_rating
FROM master GROUP BY restaurant_id_hash
"""

TOP_RATED_ALL_ZIPS_SQL = f"""
WITH {sql_text.CURATED_CTES},
means AS ({_POPULAR_MEANS.format(keys='postal_code,', where="AND postal_code IS NOT NULL")})
SELECT postal_code,
       CAST(row_number() OVER (PARTITION BY postal_code ORDER BY avg_rating DESC, restaurant_id_hash) AS INTEGER)
         AS rank,
       restaurant_id_hash, avg_rating
FROM means QUALIFY rank <= 10
"""

CUISINE_RATINGS_ALL_ZIPS_SQL = f"""
WITH {sql_text.CURATED_CTES}
SELECT postal_code, cuisines AS cuisine, count(*) AS n_reviews, avg(review_stars) AS avg_rating
FROM master WHERE postal_code IS NOT NULL GROUP BY postal_code, cuisines
"""

BEST_CUISINE_PER_ZIP_SQL = f"""
WITH {sql_text.CURATED_CTES},
rated AS (
  SELECT postal_code, cuisines AS cuisine, avg(review_stars) AS avg_rating
  FROM master WHERE postal_code IS NOT NULL GROUP BY postal_code, cuisines
  HAVING avg(review_stars) IS NOT NULL
)
SELECT postal_code, cuisine, avg_rating FROM rated
QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY avg_rating DESC, cuisine) = 1
"""

FIRST_SEARCH_SQL = f"""
WITH {sql_text.VALID_SEARCHES_CTE}
SELECT request_id, "user", zipcode FROM valid_searches ORDER BY request_id LIMIT 1
"""

TOP_RATED_PER_SEARCH_SQL = f"""
WITH {sql_text.CURATED_CTES}, {sql_text.VALID_SEARCHES_CTE},
means AS ({_POPULAR_MEANS.format(keys='postal_code,', where="AND postal_code IS NOT NULL")}),
lists AS (
  SELECT postal_code,
         CAST(row_number() OVER (PARTITION BY postal_code ORDER BY avg_rating DESC, restaurant_id_hash)
           AS INTEGER) AS rank,
         restaurant_id_hash, avg_rating
  FROM means QUALIFY rank <= 10
)
SELECT s.request_id, l.rank, l.restaurant_id_hash, l.avg_rating, r.business_id
FROM valid_searches s
JOIN lists l ON l.postal_code = s.zipcode
JOIN restaurants r ON r.restaurant_id_hash = l.restaurant_id_hash
"""

BEST_CUISINE_LISTS_PER_SEARCH_SQL = f"""
WITH {sql_text.CURATED_CTES}, {sql_text.VALID_SEARCHES_CTE},
rated AS (
  SELECT postal_code, cuisines AS cuisine, avg(review_stars) AS avg_rating
  FROM master WHERE postal_code IS NOT NULL GROUP BY postal_code, cuisines
  HAVING avg(review_stars) IS NOT NULL
),
best AS (
  SELECT postal_code, cuisine FROM rated
  QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY avg_rating DESC, cuisine) = 1
),
means AS ({_POPULAR_MEANS.format(keys='cuisines,', where="")}),
lists AS (
  SELECT cuisines AS cuisine,
         CAST(row_number() OVER (PARTITION BY cuisines ORDER BY avg_rating DESC, restaurant_id_hash)
           AS INTEGER) AS rank,
         restaurant_id_hash, avg_rating
  FROM means QUALIFY rank <= 10
)
SELECT s.request_id, b.cuisine, l.rank, l.restaurant_id_hash, l.avg_rating, r.business_id
FROM valid_searches s
JOIN best b ON b.postal_code = s.zipcode
JOIN lists l ON l.cuisine = b.cuisine
JOIN restaurants r ON r.restaurant_id_hash = l.restaurant_id_hash
"""

RESTAURANT_KEYWORDS_SQL = f"""
WITH {sql_text.CURATED_CTES},
texts AS (
  SELECT DISTINCT m.business_id, m.review_id, r.text FROM master m JOIN reviews r USING (review_id) WHERE r.text IS NOT NULL
),
words AS (
  SELECT DISTINCT business_id, review_id, lower(unnest(regexp_extract_all(text, '\\p{{L}}{{3,}}'))) AS word FROM texts
),
spread AS (SELECT word, count(*) AS d FROM words GROUP BY word),
counts AS (SELECT business_id, word, count(*) AS n_reviews FROM words GROUP BY ALL)
SELECT business_id,
       CAST(row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, n_reviews, score
FROM (SELECT *, round(n_reviews * ln((SELECT count(*) FROM texts)::DOUBLE / d), 6) AS score FROM counts JOIN spread USING (word))
QUALIFY rank <= 10
"""

FRIEND_FAVOURITES_SQL = f"""
WITH {sql_text.CURATED_CTES},
pairs AS (
  SELECT DISTINCT user_id, trim(unnest(string_split(friends, ',')), ' ') AS friend FROM reviewers
),
liked AS (SELECT user_id AS friend, business_id FROM master GROUP BY ALL HAVING avg(review_stars) >= 4),
means AS (SELECT business_id, avg(review_stars) AS avg_rating FROM master GROUP BY business_id),
counts AS (
  SELECT p.user_id, l.business_id, count(*) AS n_friends
  FROM pairs p JOIN liked l USING (friend) WHERE friend NOT IN ('', 'None') AND friend <> p.user_id GROUP BY ALL
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_friends DESC, avg_rating DESC, business_id) AS INTEGER) AS rank,
       business_id, n_friends, avg_rating
FROM (SELECT * FROM counts ANTI JOIN clean_reviews USING (user_id, business_id)) JOIN means USING (business_id)
QUALIFY rank <= 10
"""

FILL_SHORT_ZIP_LISTS_SQL = f"""
WITH {sql_text.CURATED_CTES}, {sql_text.VALID_SEARCHES_CTE},
own AS (SELECT postal_code, max(rank) AS k FROM ({TOP_RATED_ALL_ZIPS_SQL}) GROUP BY postal_code),
located AS (SELECT * FROM restaurants WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
centres AS (
  SELECT postal_code, coalesce(any_value(k), 0) AS k, radians(avg(latitude)) AS lat, radians(avg(longitude)) AS lon
  FROM located LEFT JOIN own USING (postal_code) WHERE postal_code IN (SELECT zipcode FROM valid_searches) GROUP BY postal_code
),
away AS (
  SELECT c.postal_code, c.k, p.business_id,
         CAST(round(2 * 6378137 * asin(sqrt(pow(sin((radians(latitude) - lat) / 2), 2)
           + cos(lat) * cos(radians(latitude)) * pow(sin((radians(longitude) - lon) / 2), 2)))) AS BIGINT) AS distance_m
  FROM centres c JOIN located p ON p.postal_code IS DISTINCT FROM c.postal_code AND p.review_count >= 10
),
filled AS (
  SELECT *, CAST(k + row_number() OVER (PARTITION BY postal_code ORDER BY distance_m, business_id) AS INTEGER) AS rank
  FROM away QUALIFY rank <= 10
)
SELECT s.request_id, f.rank, f.business_id, f.distance_m FROM valid_searches s JOIN filled f ON f.postal_code = s.zipcode
"""
