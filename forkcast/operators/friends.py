"""What reviewers' friends like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators.rankings import rank_top
from forkcast.session import store

LIKED_MIN_STARS = 4


def friendships(reviewers: DataFrame) -> DataFrame:
    """``user_id, friend``, once each, from the profiles' lists of friends.
    Friendship is as listed: it need not be mutual."""
    entries = F.array_distinct(F.transform(F.split("friends", ","), lambda entry: F.trim(entry)))
    pairs = reviewers.select("user_id", "friends").distinct().select("user_id", F.explode(entries).alias("friend"))
    return pairs.where(~F.col("friend").isin("", "None") & (F.col("friend") != F.col("user_id")))


def liked_restaurants(master: DataFrame) -> DataFrame:
    """``friend, business_id, avg_rating``: the restaurants to which a reviewer
    gives at least four stars on average, with everybody's mean stars."""
    pairs = master.groupBy("user_id", "business_id").agg(F.sum("review_stars").alias("stars"), F.count("review_stars").alias("n"))
    pairs = store(pairs.where("n > 0"), "reviewer-stars")
    means = pairs.groupBy("business_id").agg((F.sum("stars") / F.sum("n")).alias("avg_rating"))
    liked = pairs.where(F.col("stars") / F.col("n") >= LIKED_MIN_STARS).select(F.col("user_id").alias("friend"), "business_id")
    # Read from storage, so that the join can split a busy restaurant.
    return liked.join(store(means, "restaurant-means"), "business_id")


def favourites(reviewers: DataFrame, master: DataFrame, reviewed: DataFrame, n: int) -> DataFrame:
    """Per reviewer the ``n`` restaurants that most of their friends like,
    without those in ``reviewed`` (``user_id, business_id``)."""
    liked = store(liked_restaurants(master), "liked")
    counts = friendships(reviewers).join(liked, "friend").groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n_friends"), F.max("avg_rating").alias("avg_rating")
    )
    new = counts.join(reviewed.select("user_id", "business_id"), ["user_id", "business_id"], "left_anti")
    return rank_top(new, ["user_id"], [F.desc("n_friends"), F.desc("avg_rating"), F.asc("business_id")], n)
