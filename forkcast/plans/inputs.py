"""Shared inputs of the jobs: raw tables and the curated tables derived from
them, read from a folder of Parquet input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from forkcast.operators import curation
from forkcast.sources.tables import read_table


@dataclass
class Curated:
    """Curated tables computed from the raw inputs (lazily, as plans)."""

    restaurants: DataFrame
    users: DataFrame
    master: DataFrame


def curated(spark: SparkSession, tables_dir: str, restaurant_where: Column | None = None) -> Curated:
    """Curated tables; ``restaurant_where`` limits the master table to the
    reviews of matching restaurants before any shuffle (a postal-code query
    then shuffles only that code's reviews). ``restaurants`` stays whole, as
    details are looked up by key across all restaurants."""
    venues = read_table(spark, tables_dir, "venues")
    reviewers = read_table(spark, tables_dir, "reviewers")
    reviews = read_table(spark, tables_dir, "reviews")
    rest = curation.restaurants(venues)
    users = curation.active_reviewers(reviewers)
    in_master = rest if restaurant_where is None else rest.where(restaurant_where)
    return Curated(rest, users, curation.join_master(reviews, in_master, users))


def master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir).master
