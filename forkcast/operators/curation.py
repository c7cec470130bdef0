"""Curation: raw reviewer, venue and review tables to curated tables.

``review_master`` is the central table: one row per review of a Las Vegas
restaurant by an active reviewer, carrying the reviewer's and restaurant's
details and both integer keys. Keys are hashed on the dimension side (once
per reviewer or venue), never per review.

Plan shape of ``review_master`` at scale: the restaurant dimension is
broadcast when its size is checked small and cuts reviews to restaurant
reviews before any shuffle; copies are removed by a map-side-combined
distinct over the four rating fields (evenly spread, whatever the skew of
venues or reviewers); the reviewer join is then a sort-merge join whose
hot partitions adaptive execution splits, or a broadcast when reviewers
are few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions import cuisine_label, is_food_venue, is_vegas_city, replace_commas, string_hash32
from forkcast.operators.sizing import broadcast_if_small
from forkcast.schemas import COMPLIMENT_COUNTERS

ACTIVE_MIN_REVIEWS = 4

MASTER_COLUMNS = (
    "user_id",
    "user_id_hash",
    "business_id",
    "restaurant_id_hash",
    "review_id",
    "review_stars",
    "longitude",
    "latitude",
    "postal_code",
    "review_count",
    "restaurant_rating",
    "cuisines",
    "user_name",
    "restaurant_name",
    "address",
)

RESTAURANT_COLUMNS = (
    "business_id",
    "restaurant_name",
    "address",
    "latitude",
    "longitude",
    "postal_code",
    "review_count",
    "restaurant_rating",
    "cuisines",
    "restaurant_id_hash",
)


def active_reviewer_filter(min_reviews: int = ACTIVE_MIN_REVIEWS) -> Column:
    """Reviewers whose profile counts more than ``min_reviews`` reviews."""
    return F.col("review_count") > min_reviews


def active_reviewers(reviewers: DataFrame, min_reviews: int = ACTIVE_MIN_REVIEWS) -> DataFrame:
    """One row per active reviewer: user_id, comma-free user_name, user_id_hash."""
    # Rows of a user are copies, so a plain distinct (hash aggregate,
    # combined map-side) keeps one.
    users = reviewers.where(active_reviewer_filter(min_reviews)).select("user_id", "name").distinct()
    return users.select(
        "user_id",
        replace_commas(F.col("name")).alias("user_name"),
        string_hash32(F.col("user_id")).alias("user_id_hash"),
    )


def review_key_filter() -> Column:
    return F.col("user_id").isNotNull() & F.col("business_id").isNotNull()


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id with both keys present, reduced to rating fields."""
    return (
        reviews.where(review_key_filter())
        .select("review_id", "user_id", "business_id", F.col("stars").alias("review_stars"))
        .distinct()
    )


def restaurant_filter() -> Column:
    return F.col("business_id").isNotNull() & is_food_venue(F.col("categories")) & is_vegas_city(F.col("city"))


def restaurants(venues: DataFrame) -> DataFrame:
    """Las Vegas food and drink venues with cuisine label and integer key."""
    return venues.where(restaurant_filter()).select(
        "business_id",
        replace_commas(F.col("name")).alias("restaurant_name"),
        replace_commas(F.col("address")).alias("address"),
        "latitude",
        "longitude",
        "postal_code",
        "review_count",
        F.col("stars").alias("restaurant_rating"),
        cuisine_label(F.col("categories")).alias("cuisines"),
        string_hash32(F.col("business_id")).alias("restaurant_id_hash"),
    )


def join_master(reviews: DataFrame, restaurants_df: DataFrame, users: DataFrame) -> DataFrame:
    """Join raw reviews with curated restaurants and active reviewers.

    Reviews are first cut to restaurant reviews with a semi-join against the
    broadcast restaurant keys and reduced to their four rating fields;
    copies of a review (same review_id, same row) are then removed with a
    plain distinct, which combines map-side and spreads evenly over all four
    fields, so no hot venue or reviewer concentrates the shuffle. Reviewer
    and restaurant details are joined after that, one row per review.
    """
    revs = reviews.where(review_key_filter()).select(
        "review_id", "user_id", "business_id", F.col("stars").cast("float").alias("review_stars")
    )
    rest = broadcast_if_small(restaurants_df)
    in_scope = revs.join(rest.select("business_id"), "business_id", "left_semi").distinct()
    joined = in_scope.join(users, "user_id", "inner").join(rest, "business_id", "inner")
    return joined.select(*MASTER_COLUMNS)


def review_master(reviews: DataFrame, venues: DataFrame, reviewers: DataFrame) -> DataFrame:
    """One row per review of a restaurant by an active reviewer (15 columns)."""
    return join_master(reviews, restaurants(venues), active_reviewers(reviewers))


def _two_stage_counts(df: DataFrame, source: str, keep: Column) -> DataFrame:
    counts = df.agg(F.count(F.lit(1)).alias("raw"), F.count_if(F.coalesce(keep, F.lit(False))).alias("kept"))
    return counts.select(
        F.lit(source).alias("source"),
        F.expr("stack(2, 'raw', raw, 'kept', kept) AS (stage, n)"),
    )


def curation_audit(reviewers: DataFrame, reviews: DataFrame, venues: DataFrame) -> DataFrame:
    """Row counts of each raw table before and after its curation filter:
    one scan per table, rows as delivered (copies counted each time)."""
    parts = [
        _two_stage_counts(reviewers, "reviewers", active_reviewer_filter()),
        _two_stage_counts(reviews, "reviews", review_key_filter()),
        _two_stage_counts(venues, "venues", restaurant_filter()),
    ]
    return reduce(DataFrame.unionByName, parts)


def key_collisions(ids: DataFrame, kind: str) -> DataFrame:
    """Pairs of distinct ids (column ``id``) with equal 32-bit key.

    Only keys that actually collide are self-joined, so the pair step sees a
    handful of rows however large the id table is.
    """
    keyed = ids.where(F.col("id").isNotNull()).distinct().withColumn("id_hash", string_hash32(F.col("id")))
    colliding = keyed.groupBy("id_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("id_hash")
    members = keyed.join(colliding, "id_hash", "left_semi")
    a = members.select("id_hash", F.col("id").alias("id_a"))
    b = members.select("id_hash", F.col("id").alias("id_b"))
    pairs = a.join(b, "id_hash").where(F.col("id_a") < F.col("id_b"))
    return pairs.select(F.lit(kind).alias("kind"), "id_hash", "id_a", "id_b")


def key_hash_collisions(reviewers: DataFrame, venues: DataFrame) -> DataFrame:
    users = active_reviewers(reviewers).select(F.col("user_id").alias("id"))
    rests = restaurants(venues).select(F.col("business_id").alias("id"))
    return key_collisions(users, "user").unionByName(key_collisions(rests, "restaurant"))


def review_votes(reviews: DataFrame) -> DataFrame:
    """Votes per review: useful + funny + cool (null if any is null)."""
    return (
        reviews.select("review_id", "useful", "funny", "cool")
        .distinct()
        .select("review_id", (F.col("useful") + F.col("funny") + F.col("cool")).cast("bigint").alias("votes"))
    )


def reviewer_engagement(reviewers: DataFrame) -> DataFrame:
    """Per reviewer: votes received and the sum of the eleven compliment counters."""
    compliments = reduce(lambda a, b: a + b, [F.col(c) for c in COMPLIMENT_COUNTERS])
    return (
        reviewers.select("user_id", "useful", "funny", "cool", *COMPLIMENT_COUNTERS)
        .distinct()
        .select(
            "user_id",
            (F.col("useful") + F.col("funny") + F.col("cool")).cast("bigint").alias("votes"),
            compliments.cast("bigint").alias("compliments"),
        )
    )


def review_numeric_ids(reviews: DataFrame) -> DataFrame:
    """A unique non-negative 64-bit number per review_id (layout dependent).

    The number encodes the partition index and the row's position in it, so
    ids stay unique even when a lost partition is recomputed with its rows
    in another order."""
    return (
        reviews.select("review_id")
        .distinct()
        .withColumn("num_id", F.monotonically_increasing_id())
    )
