"""What retraining the rating model gains over keeping an old one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.operators import training

GAIN_SCHEMA = (
    "year int, n_ratings bigint, n_old bigint, n_fresh bigint, old_rmse double, fresh_rmse double, mean_rmse double"
)


def _fitted(ratings: DataFrame, **fit_args) -> ALSModel | None:
    return None if ratings.isEmpty() else training.fit(ratings, **fit_args)


def _with_prediction(rows: DataFrame, model: ALSModel | None, name: str) -> DataFrame:
    """Add the model's prediction, null where it does not know the user or item."""
    if model is None:
        return rows.withColumn(name, F.lit(None).cast("double"))
    scored = model.setColdStartStrategy("nan").setPredictionCol("prediction").transform(rows)
    return scored.withColumn(name, F.nanvl(F.col("prediction").cast("double"), F.lit(None).cast("double"))).drop("prediction")


def yearly_gain(ratings: DataFrame, years: Sequence[int], **fit_args) -> DataFrame:
    """One row per test year: the errors of a model trained on everything
    before the first year, of one trained on everything before that year, and of
    the old mean rating, over the ratings that the old model can predict.

    ``ratings`` has ``user, item, rating, year`` (year as text) and is read
    several times: pass a stored table."""
    known = ratings.where(F.col("year") < str(years[0]))
    old = _fitted(known, **fit_args)
    old_mean = known.agg(F.avg("rating")).first()[0]

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg(F.when(F.col("old").isNotNull(), F.pow(F.col("rating") - prediction, 2))))

    rows = []
    for year in years:
        fresh = old if year == years[0] else _fitted(ratings.where(F.col("year") < str(year)), **fit_args)
        scored = _with_prediction(_with_prediction(ratings.where(F.col("year") == str(year)), old, "old"), fresh, "fresh")
        totals = scored.agg(
            F.count(F.lit(1)), F.count("old"), F.count("fresh"), rmse(F.col("old")), rmse(F.col("fresh")), rmse(F.lit(old_mean).cast("double"))
        ).first()
        rows.append((year, *totals))
    return ratings.sparkSession.createDataFrame(rows, GAIN_SCHEMA)
