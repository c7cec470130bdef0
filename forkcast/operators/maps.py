"""Map report data from recommendation rows.

A recommendation row carries a restaurant's key, predicted rating and
details. The map shows one point per (latitude, longitude, rating), sized by
the number of rows on it, optionally limited to a fixed viewport and to one
city, with the rating placed on a 0-to-1 colour scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions import web_mercator_x, web_mercator_y
from forkcast.operators.sizing import broadcast_if_small

# The report's fixed Las Vegas viewport, in degrees (bounds included).
VIEWPORT = {"lon_min": -115.523, "lon_max": -114.932, "lat_min": 35.970, "lat_max": 36.297}

POINT_KEYS = ("latitude", "longitude", "rating")


def attribute(col: str) -> Column:
    """A group's value of a text column when all its non-null values agree,
    '*' when they differ, null when all are null."""
    lo, hi = F.min(col), F.max(col)
    return F.when(lo.isNull(), F.lit(None).cast("string")).when(lo == hi, lo).otherwise(F.lit("*"))


def map_points(recs: DataFrame) -> DataFrame:
    """One point per (latitude, longitude, rating), nulls grouping together."""
    return recs.groupBy(*POINT_KEYS).agg(
        F.count(F.lit(1)).alias("n_records"),
        attribute("restaurant_name").alias("restaurant_name"),
        attribute("cuisines").alias("cuisines"),
    )


def in_viewport(points: DataFrame, box: dict = VIEWPORT) -> DataFrame:
    """Points inside the viewport, with their web-map x and y."""
    inside = F.col("longitude").between(box["lon_min"], box["lon_max"]) & F.col("latitude").between(
        box["lat_min"], box["lat_max"]
    )
    return points.where(inside).withColumn("x", web_mercator_x(F.col("longitude"))).withColumn(
        "y", web_mercator_y(F.col("latitude"))
    )


def with_color_scale(points: DataFrame) -> DataFrame:
    """Add rating_scaled = (rating - lo) / (hi - lo) over all points' non-null
    ratings; null when the rating is null or every rating is the same.

    The bounds are one scalar subquery each (a single global aggregate), so
    no point rows move to compute them.
    """
    lo = points.select(F.min("rating")).scalar()
    hi = points.select(F.max("rating")).scalar()
    span = hi - lo
    scaled = F.when(span > 0, (F.col("rating") - lo) / span)
    return points.withColumn("rating_scaled", scaled)


def report_measures(recs: DataFrame) -> DataFrame:
    """The report tool's default measures per cuisine: mean coordinates,
    sums of the numeric columns, count of names and of rows."""
    return recs.groupBy("cuisines").agg(
        F.avg("latitude").alias("avg_latitude"),
        F.avg("longitude").alias("avg_longitude"),
        F.sum("review_count").cast("bigint").alias("sum_review_count"),
        F.sum("restaurant_rating").alias("sum_restaurant_rating"),
        F.sum("rating").alias("sum_rating"),
        F.count("restaurant_name").alias("n_names"),
        F.count(F.lit(1)).alias("n_records"),
    )


def in_city(recs: DataFrame, places: DataFrame, city: str) -> DataFrame:
    """Rows whose postal code is listed for ``city`` (exact match) in the
    postal-code lookup. A semi-join: rows are never multiplied. The lookup is
    a fixed, small table and is broadcast after its size check."""
    codes = places.where(F.col("city") == F.lit(city)).select("postal_code").distinct()
    return recs.join(broadcast_if_small(codes), "postal_code", "left_semi")
