"""Vectors for users that a saved model doesn't know, from their ratings.

With the venues' vectors fixed, a user's best vector is a least-squares
solution of its own: the same equations that each half-step of the model's
training solves. Spark sums every user's equations (combined before the
shuffle, so a user with very many ratings is no hot spot) and tasks solve
them in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators.factors import MODEL_RANK
from forkcast.operators.training import REGULARISATION


def fitted_users(ratings: DataFrame, venues: DataFrame, rank: int = MODEL_RANK, regularisation: float = REGULARISATION) -> DataFrame:
    """``(id, features array<double>)`` of every user of ``ratings`` (user,
    item, rating) with a rating of a known venue.

    The features x minimise ``sum((rating - x*y)^2) + regularisation * n *
    |x|^2`` over the user's n ratings of venues with features y. Ratings
    repeated count each time; nulls and unknown venues don't count."""
    vectors = venues.select(F.col("id").alias("item"), "features")
    rated = ratings.where(F.col("rating").isNotNull()).join(vectors, "item")
    y = [F.col("features")[i].cast("double") for i in range(rank)]
    products = list(combinations_with_replacement(range(rank), 2))
    sums = rated.groupBy("user").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(y[i] * y[j]) for i, j in products]).alias("products"),
        F.array(*[F.sum(F.col("rating") * y[i]) for i in range(rank)]).alias("weighted"),
    )
    rows, columns = np.array(products).T

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            user, n, of_pairs, weighted = batch.columns
            size = len(batch)
            left = np.zeros((size, rank, rank))
            left[:, rows, columns] = left[:, columns, rows] = of_pairs.flatten().to_numpy().reshape(size, -1)
            left[:, range(rank), range(rank)] += regularisation * n.to_numpy()[:, None]
            right = weighted.flatten().to_numpy().reshape(size, rank, 1)
            found = pa.array(np.linalg.solve(left, right).ravel())
            offsets = pa.array(np.arange(0, size * rank + 1, rank), pa.int32())
            yield pa.RecordBatch.from_arrays([user, pa.ListArray.from_arrays(offsets, found)], ["id", "features"])

    return sums.mapInArrow(solve, "id int, features array<double>")
