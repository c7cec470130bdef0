"""Curation queries over a folder of Parquet input tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.operators import curation as ops
from forkcast.plans import sql_text
from forkcast.plans.inputs import curated
from forkcast.sources.tables import read_table


def active_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers with more than four reviews, comma-free names, integer keys."""
    return ops.active_reviewers(read_table(spark, tables_dir, "reviewers"))


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with both keys present, reduced to the rating fields."""
    return ops.clean_reviews(read_table(spark, tables_dir, "reviews"))


def restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Las Vegas food and drink venues with cuisine label and integer key."""
    return ops.restaurants(read_table(spark, tables_dir, "venues"))


def review_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per review of a restaurant by an active reviewer."""
    return curated(spark, tables_dir).master


def curation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of each raw table before and after curation filters."""
    return ops.curation_audit(
        read_table(spark, tables_dir, "reviewers"),
        read_table(spark, tables_dir, "reviews"),
        read_table(spark, tables_dir, "venues"),
    )


def key_hash_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active reviewer or restaurant ids sharing an integer key."""
    return ops.key_hash_collisions(read_table(spark, tables_dir, "reviewers"), read_table(spark, tables_dir, "venues"))


def review_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total votes (useful + funny + cool) per review."""
    return ops.review_votes(read_table(spark, tables_dir, "reviews"))


def reviewer_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and compliments per reviewer."""
    return ops.reviewer_engagement(read_table(spark, tables_dir, "reviewers"))


def review_numeric_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A unique non-negative 64-bit number per review."""
    return ops.review_numeric_ids(read_table(spark, tables_dir, "reviews"))


# Result SQL (DuckDB dialect): each query's result stated over the input tables, run by the tests.
ACTIVE_REVIEWERS_SQL = f"WITH {sql_text.ACTIVE_USERS_CTE} SELECT user_id, user_name, user_id_hash FROM active_users"

CLEAN_REVIEWS_SQL = """
SELECT DISTINCT review_id, user_id, business_id, stars AS review_stars
FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
"""

RESTAURANTS_SQL = f"WITH {sql_text.RESTAURANTS_CTE} SELECT * FROM restaurants"

REVIEW_MASTER_SQL = f"WITH {sql_text.CURATED_CTES} SELECT * FROM master"

CURATION_AUDIT_SQL = f"""
SELECT 'reviewers' AS source, 'raw' AS stage, count(*) AS n FROM reviewers
UNION ALL SELECT 'reviewers', 'kept', count(*) FILTER (WHERE review_count > 4) FROM reviewers
UNION ALL SELECT 'reviews', 'raw', count(*) FROM reviews
UNION ALL SELECT 'reviews', 'kept', count(*) FILTER (WHERE user_id IS NOT NULL AND business_id IS NOT NULL) FROM reviews
UNION ALL SELECT 'venues', 'raw', count(*) FROM venues
UNION ALL SELECT 'venues', 'kept', count(*) FILTER (
  WHERE business_id IS NOT NULL AND {sql_text.food_venue()} AND contains(lower(city), 'vegas')) FROM venues
"""

KEY_HASH_COLLISIONS_SQL = f"""
WITH {sql_text.ACTIVE_USERS_CTE}, {sql_text.RESTAURANTS_CTE},
ids AS (
  SELECT DISTINCT 'user' AS kind, user_id AS id, user_id_hash AS id_hash FROM active_users
  UNION ALL
  SELECT DISTINCT 'restaurant', business_id, restaurant_id_hash FROM restaurants
)
SELECT a.kind, a.id_hash, a.id AS id_a, b.id AS id_b
FROM ids a JOIN ids b ON a.kind = b.kind AND a.id_hash = b.id_hash AND a.id < b.id
"""

REVIEW_VOTES_SQL = """
SELECT DISTINCT review_id, CAST(useful + funny + cool AS BIGINT) AS votes FROM reviews
"""

REVIEWER_ENGAGEMENT_SQL = """
SELECT DISTINCT user_id, CAST(useful + funny + cool AS BIGINT) AS votes,
  CAST(compliment_hot + compliment_more + compliment_profile + compliment_cute + compliment_list
     + compliment_note + compliment_plain + compliment_cool + compliment_funny + compliment_writer
     + compliment_photos AS BIGINT) AS compliments
FROM reviewers
"""
