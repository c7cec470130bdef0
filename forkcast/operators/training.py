"""Collaborative filtering with Spark ML's alternating least squares.

Explicit ratings, no bias terms, regularisation scaled by each user's and
item's rating count (Spark's ALS objective). The seed and block counts are
fixed so a rerun on the same ratings gives the same factors.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators.factors import ratings_per_pair, squared_error_totals
from forkcast.session import store

RANK = 10
ITERATIONS = 10
REGULARISATION = 0.01
SEED = 20190501

# The fitted factors depend on the number of blocks, so it is a setting of the
# model, not of the session or the data. Raise it for larger clusters.
BLOCKS = 10


SUMMARY_SCHEMA = (
    "n_ratings bigint, n_users bigint, n_items bigint, rank int, mse double, mse_pair_joined double"
)


def fit(
    ratings: DataFrame,
    rank: int = RANK,
    iterations: int = ITERATIONS,
    regularisation: float = REGULARISATION,
    seed: int = SEED,
    blocks: int = BLOCKS,
) -> ALSModel:
    """Fit ALS on ``(user int, item int, rating double)`` rows (repeats kept).

    ``blocks`` sets the user and item block counts (the parallelism of each
    half-iteration). ALS checkpoints its factor lineage every few
    iterations to the session's checkpoint folder, so a lost executor does
    not replay the whole fit.
    """
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=regularisation,
        implicitPrefs=False,
        nonnegative=False,
        seed=seed,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        coldStartStrategy="drop",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=5,
    )
    return als.fit(ratings)


def model_factors(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    """The fitted factors as ``(id int, features array<float>)`` tables."""
    return model.userFactors.select("id", "features"), model.itemFactors.select("id", "features")


def train_and_evaluate(ratings: DataFrame, **fit_args) -> tuple[ALSModel, DataFrame]:
    """Fit on all rows and report training error.

    Returns the model and a one-row summary: n_ratings, n_users, n_items,
    rank, mse (one term per rating) and mse_pair_joined (each rating of a
    pair seen k times weighed k times). Ratings are persisted across the fit
    and the evaluation, which read them several times.
    """
    rows = ratings.select("user", "item", F.col("rating").cast("double").alias("rating"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit(rows, **fit_args)
        scored = model.transform(ratings_per_pair(rows))
        errors = squared_error_totals(scored.withColumn("prediction", F.col("prediction").cast("double"))).first()
        counts = rows.agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.countDistinct("user").alias("n_users"),
            F.countDistinct("item").alias("n_items"),
        ).first()
    finally:
        rows.unpersist()
    # Both aggregates are single rows of metrics; the summary is built from them.
    summary = ratings.sparkSession.createDataFrame(
        [(counts.n_ratings, counts.n_users, counts.n_items, model.rank, errors.mse, errors.mse_pair_joined)],
        SUMMARY_SCHEMA,
    )
    return model, summary


def recommend_for_users(model: ALSModel, users: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` items per user of ``users`` (column ``user``) from a fitted
    model, as ``(user, rank, item, score)``. Users unknown to the model get
    no rows; requests for the same user share one list."""
    distinct = users.select("user").distinct()
    recs = model.recommendForUserSubset(distinct, n)
    exploded = recs.select("user", F.posexplode("recommendations").alias("pos", "rec"))
    return exploded.select(
        "user",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.item").alias("item"),
        F.col("rec.rating").cast("double").alias("score"),
    )


HOLDOUT_SCHEMA = "n_train bigint, n_test bigint, n_scored bigint, rmse double, mae double, baseline_rmse double"


def holdout_split(ratings: DataFrame, test_share: float = 0.2, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Split rating rows by a hash of the whole row: reproducible whatever
    the partitioning, and identical rows always fall on the same side."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in ratings.columns]), F.lit(10_000))
    is_test = bucket < int(round(test_share * 10_000))
    return ratings.where(~is_test), ratings.where(is_test)


def stored_split(ratings: DataFrame, test_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """:func:`holdout_split` with both sides stored, for jobs that fit and
    score several times."""
    train, test = holdout_split(ratings, test_share)
    return store(train, "training-side"), store(test, "held-out-side")


class Result(NamedTuple):
    """A setting's error on held-out ratings; no error if none could be scored."""

    rank: int
    regularisation: float
    n_scored: int
    rmse: float | None


RANKS = (5, 10, 20)
REGULARISATIONS = (0.01, 0.1)


def compare_settings(train: DataFrame, test: DataFrame, ranks=RANKS, regularisations=REGULARISATIONS) -> list[Result]:
    """Fit every setting on ``train`` and measure its error on ``test``."""
    results = []
    for rank, regularisation in itertools.product(ranks, regularisations):
        n_scored, rmse = 0, None
        if not train.isEmpty():
            scored = fit(train, rank=rank, regularisation=regularisation).transform(test)
            error = F.col("rating") - F.col("prediction").cast("double")
            n_scored, rmse = scored.agg(F.count(F.lit(1)), F.sqrt(F.avg(error * error))).first()
        results.append(Result(rank, regularisation, n_scored, rmse))
    return results


def best_setting(results: list[Result]) -> Result:
    """The smallest error; ties go to the smaller rank, then to the stronger
    regularisation. Without any held-out error the usual setting is kept."""
    measured = [result for result in results if result.rmse is not None]
    if not measured:
        return next(result for result in results if (result.rank, result.regularisation) == (RANK, REGULARISATION))
    return min(measured, key=lambda result: (result.rmse, result.rank, -result.regularisation))


def holdout_error(ratings: DataFrame, test_share: float = 0.2, **fit_args) -> DataFrame:
    """Fit on a hash-chosen share of the ratings and score the rest.

    One row: training and test sizes, test rows the model could score (both
    ids seen in training), RMSE and MAE of those predictions, and the RMSE
    of always predicting the training mean, for scale.
    """
    train, test = holdout_split(ratings, test_share)
    train = train.select("user", "item", F.col("rating").cast("double").alias("rating")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        model = fit(train, **fit_args)
        stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean")).first()
        scored = model.transform(test.select("user", "item", F.col("rating").cast("double").alias("rating")))
        err = F.col("rating") - F.col("prediction").cast("double")
        errors = scored.agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.avg(F.abs(err)).alias("mae"),
        ).first()
        base = test.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(stats.mean), 2))).alias("baseline_rmse"),
        ).first()
    finally:
        train.unpersist()
    return ratings.sparkSession.createDataFrame(
        [(stats.n, base.n_test, errors.n_scored, errors.rmse, errors.mae, base.baseline_rmse)], HOLDOUT_SCHEMA
    )
