"""Do recommendation lists hold what their users turn out to like?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators import training
from forkcast.operators.factors import LEFT_OUT, top_n_by_score
from forkcast.session import store

LIKED_FROM = 4


def liked_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct held-out ``user, item`` pairs rated well, both of whose ids
    also occur in ``train``."""
    liked = test.where(F.col("rating") >= LIKED_FROM).select("user", "item").distinct()
    liked = liked.join(train.select("user").distinct(), "user", "left_semi")
    return liked.join(train.select("item").distinct(), "item", "left_semi").select("user", "item")


def with_rated(users: DataFrame, train: DataFrame) -> DataFrame:
    """``users`` (id, ...) with the venues that each has rated in ``train``, to
    be left out of the lists: at most one id per venue, whatever the number of
    ratings."""
    rated = train.select(F.col("user").alias("id"), "item").distinct().groupBy("id").agg(F.collect_list("item").alias(LEFT_OUT))
    return users.join(rated, "id")


def list_rates(lists: DataFrame, liked: DataFrame, name: str) -> DataFrame:
    """One row: the share of users whose list holds a liked item, and the mean
    share of their liked items that it holds."""
    listed = liked.join(lists.select("user", "item", F.lit(1).alias("listed")), ["user", "item"], "left")
    per_user = listed.groupBy("user").agg(F.count("listed").alias("held"), F.count(F.lit(1)).alias("liked"))
    return per_user.agg(
        F.avg((F.col("held") > 0).cast("double")).alias(f"{name}_hit_rate"),
        F.avg(F.col("held") / F.col("liked")).alias(f"{name}_recall"),
    )


def hit_rates(train: DataFrame, test: DataFrame, n: int = 10, **fit_args) -> DataFrame:
    """Rates of two kinds of list for every user with a liked pair, in one row:
    the ``n`` venues that a model fitted on ``train`` predicts the highest
    ratings for, and the ``n`` most rated ones. Both pass over the venues that
    the user rated in ``train``."""
    liked = store(liked_pairs(train, test), "liked-pairs")
    users = store(with_rated(liked.select(F.col("user").alias("id")).distinct(), train), "judged-users")
    if train.isEmpty():
        chosen = popular = liked.select("user", "item").limit(0)
    else:
        of_users, of_venues = training.model_factors(training.fit(train, **fit_args))
        chosen = top_n_by_score(users.join(of_users, "id"), of_venues, n, rank=fit_args.get("rank", training.RANK))
        # A list by count is a list by score, with the count as only feature.
        counts = train.groupBy(F.col("item").alias("id")).agg(F.array(F.count(F.lit(1)).cast("double")).alias("features"))
        popular = top_n_by_score(users.withColumn("features", F.array(F.lit(1.0))), counts, n, rank=1)
    totals = liked.agg(F.countDistinct("user").alias("n_users"), F.count(F.lit(1)).alias("n_liked"))
    return totals.crossJoin(list_rates(chosen, liked, "model")).crossJoin(list_rates(popular, liked, "popular"))  # rows of totals
