"""Venues that a factor model finds alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators.factors import LEFT_OUT, MODEL_RANK, top_n_by_score


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``(id, features array<double>)`` scaled to length 1; vectors of zeros
    have no direction and are left out."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    scaled = vectors.withColumn("length", length).where("length > 0")
    return scaled.select("id", F.transform("features", lambda x: x.cast("double") / F.col("length")).alias("features"))


def most_similar(vectors: DataFrame, n: int, rank: int = MODEL_RANK, **blocks) -> DataFrame:
    """For every id its ``n`` nearest others by cosine (rounded to 6
    decimals), ties by id: ``id, rank, similar, similarity``.

    Exact: ids are scored in blocks against all others (see
    :func:`forkcast.operators.factors.top_n_by_score`), each leaving out
    itself before the cut, so any number of equal vectors is no problem."""
    units = unit_vectors(vectors)
    nearest = top_n_by_score(units.withColumn(LEFT_OUT, F.array("id")), units, n, rank=rank, **blocks)
    return nearest.select(F.col("user").alias("id"), "rank", F.col("item").alias("similar"), F.col("score").alias("similarity"))
