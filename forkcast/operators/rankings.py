"""Restaurant and cuisine rankings over the review master table.

Rankings aggregate first (partial aggregation before the shuffle, so a hot
restaurant or postal code costs one row per map task) and attach restaurant
details only after the top-n cut. Per-key lists use a ranking window whose
top-n filter Spark turns into a partial group limit before the shuffle.
Ties are broken by key ascending and every list carries its ``rank``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.operators.sizing import broadcast_if_small

LIST_LENGTH = 10
POPULAR_MIN_REVIEWS = 10

DETAIL_COLUMNS = (
    "business_id",
    "restaurant_name",
    "address",
    "latitude",
    "longitude",
    "postal_code",
    "review_count",
    "restaurant_rating",
    "cuisines",
)


def restaurant_avg_stars(master: DataFrame) -> DataFrame:
    """Per restaurant key: number of master rows and mean of non-null stars."""
    return master.groupBy("restaurant_id_hash").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("review_stars").alias("avg_rating"),
    )


def _popular_means(master: DataFrame, keys, min_reviews: int) -> DataFrame:
    return (
        master.where(F.col("review_count") >= min_reviews)
        .groupBy(*keys, "restaurant_id_hash")
        .agg(F.avg("review_stars").alias("avg_rating"))
        .where(F.col("avg_rating").isNotNull())
    )


def rank_top(df: DataFrame, keys, order, n: int) -> DataFrame:
    """Keep the first ``n`` rows per key in ``order`` and number them ``rank``.

    With no key the cut is a global top-n (partial top-n per task, then one
    small merge); with keys it is a ranking window with a top-n filter.
    """
    keys = list(keys)
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    top = df.orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one partition is free.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_order():
    """Best mean first; ties by restaurant key ascending."""
    return (F.desc("avg_rating"), F.asc("restaurant_id_hash"))


def top_rated(
    master: DataFrame, keys=(), n: int = LIST_LENGTH, min_reviews: int = POPULAR_MIN_REVIEWS
) -> DataFrame:
    """Top ``n`` restaurant keys by mean review stars per ``keys`` group,
    among restaurants whose profile counts at least ``min_reviews`` reviews.
    Columns: *keys, rank, restaurant_id_hash, avg_rating."""
    ranked = rank_top(_popular_means(master, keys, min_reviews), keys, top_order(), n)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "restaurant_id_hash", "avg_rating")


def with_details(ranked: DataFrame, restaurants: DataFrame, columns=DETAIL_COLUMNS) -> DataFrame:
    """Attach restaurant details after the cut; restaurants sharing a key each
    get a row. The ranked side is at most n rows per list."""
    details = restaurants.select("restaurant_id_hash", *columns)
    return ranked.join(broadcast_if_small(details), "restaurant_id_hash", "inner")


def top_rated_in_zip(
    master: DataFrame,
    restaurants: DataFrame,
    zip_code: str,
    n: int = LIST_LENGTH,
    min_reviews: int = POPULAR_MIN_REVIEWS,
) -> DataFrame:
    """Top ``n`` popular restaurants of one postal code (exact text match)."""
    ranked = top_rated(master.where(F.col("postal_code") == F.lit(zip_code)), (), n, min_reviews)
    return with_details(ranked, restaurants).select(
        "rank", "restaurant_id_hash", "avg_rating", *DETAIL_COLUMNS
    )


def cuisine_ratings(master: DataFrame, keys=()) -> DataFrame:
    """Mean review stars per cuisine label (and ``keys``), every review
    weighted equally. Columns: *keys, cuisine, n_reviews, avg_rating."""
    return master.groupBy(*keys, F.col("cuisines").alias("cuisine")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("review_stars").alias("avg_rating"),
    )


def cuisine_ratings_in_zip(master: DataFrame, zip_code: str) -> DataFrame:
    rated = cuisine_ratings(master.where(F.col("postal_code") == F.lit(zip_code)))
    return rated.where(F.col("avg_rating").isNotNull()).select("cuisine", "avg_rating")


def best_cuisine(cuisine_rows: DataFrame, keys=()) -> DataFrame:
    """Per ``keys`` group, the cuisine with the highest non-null avg_rating;
    ties go to the smallest cuisine. An aggregate (min of a struct), so it
    combines map-side."""
    best = (
        cuisine_rows.where(F.col("avg_rating").isNotNull())
        .groupBy(*keys)
        .agg(F.min(F.struct((-F.col("avg_rating")).alias("neg"), F.col("cuisine").alias("cuisine"))).alias("b"))
        .where(F.col("b").isNotNull())
    )
    return best.select(*keys, F.col("b.cuisine").alias("cuisine"), (-F.col("b.neg")).alias("avg_rating"))


def best_cuisine_in_zip(master: DataFrame, zip_code: str) -> DataFrame:
    return best_cuisine(cuisine_ratings_in_zip(master, zip_code))


def top_rated_of_cuisines(
    master: DataFrame,
    chosen: DataFrame,
    keys=(),
    n: int = LIST_LENGTH,
    min_reviews: int = POPULAR_MIN_REVIEWS,
) -> DataFrame:
    """Top ``n`` popular restaurants, anywhere, of each chosen cuisine.

    ``chosen`` has one row per ``keys`` group with a ``cuisine`` column; the
    lists are computed once per distinct cuisine and then attached to every
    group that chose it. Columns: *keys, cuisine, rank, restaurant_id_hash,
    avg_rating.
    """
    # Cuisine labels come from a fixed rule list, so the distinct chosen
    # labels are a handful of rows: safe to broadcast as the semi-join filter.
    cuisines = chosen.select(F.col("cuisine").alias("cuisines")).distinct()
    in_cuisine = master.join(F.broadcast(cuisines), "cuisines", "left_semi").withColumnRenamed("cuisines", "cuisine")
    lists = top_rated(in_cuisine, ("cuisine",), n, min_reviews)
    return chosen.select(*keys, "cuisine").join(lists, "cuisine", "inner")


def best_cuisine_top_restaurants(
    master: DataFrame,
    restaurants: DataFrame,
    zip_code: str,
    n: int = LIST_LENGTH,
    min_reviews: int = POPULAR_MIN_REVIEWS,
) -> DataFrame:
    """Top ``n`` popular restaurants anywhere of the zip's best cuisine."""
    chosen = best_cuisine_in_zip(master, zip_code).select("cuisine")
    ranked = top_rated_of_cuisines(master, chosen, (), n, min_reviews)
    return with_details(ranked, restaurants).select(
        "rank", "restaurant_id_hash", "avg_rating", *DETAIL_COLUMNS
    )
