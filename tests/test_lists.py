"""Rankings: result SQL at sf0.01 and hand-made edge rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forkcast.operators import curation, rankings
from forkcast.operators.factors import squared_error_summary
from forkcast.plans import lists as jobs
from forkcast.plans import storage
from forkcast.plans.inputs import curated
from tests.conftest import assert_same_rows, rows_of_spark
from tests.test_curation import _edge_tables

CASES = [
    ("top_rated_in_zip", jobs.top_rated_in_zip, jobs.TOP_RATED_IN_ZIP_SQL),
    ("cuisine_ratings_in_zip", jobs.cuisine_ratings_in_zip, jobs.CUISINE_RATINGS_IN_ZIP_SQL),
    ("best_cuisine_in_zip", jobs.best_cuisine_in_zip, jobs.BEST_CUISINE_IN_ZIP_SQL),
    ("best_cuisine_top_restaurants", jobs.best_cuisine_top_restaurants, jobs.BEST_CUISINE_TOP_RESTAURANTS_SQL),
    ("restaurant_avg_stars", jobs.restaurant_avg_stars, jobs.RESTAURANT_AVG_STARS_SQL),
    ("top_rated_all_zips", jobs.top_rated_all_zips, jobs.TOP_RATED_ALL_ZIPS_SQL),
    ("cuisine_ratings_all_zips", jobs.cuisine_ratings_all_zips, jobs.CUISINE_RATINGS_ALL_ZIPS_SQL),
    ("best_cuisine_per_zip", jobs.best_cuisine_per_zip, jobs.BEST_CUISINE_PER_ZIP_SQL),
    ("first_search", jobs.first_search, jobs.FIRST_SEARCH_SQL),
    ("top_rated_per_search", jobs.top_rated_per_search, jobs.TOP_RATED_PER_SEARCH_SQL),
    ("best_cuisine_lists_per_search", jobs.best_cuisine_lists_per_search, jobs.BEST_CUISINE_LISTS_PER_SEARCH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, tables_dir, duck, name, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


@pytest.fixture(scope="module")
def edge(spark):
    users, venues, reviews = _edge_tables(spark)
    rest = curation.restaurants(venues)
    master = curation.join_master(reviews, rest, curation.active_reviewers(users))
    return master, rest


def test_edge_top_rated(edge):
    master, rest = edge
    rows = rankings.top_rated_in_zip(master, rest, "89109").collect()
    # b1 (key 3087) and b3 (key 3089) tie at 3.0; b2 misses the popularity floor.
    assert [(r.rank, r.business_id, r.avg_rating) for r in rows] == [(1, "b1", 3.0), (2, "b3", 3.0)]


def test_edge_cuisines(edge):
    master, rest = edge
    got = {r.cuisine: r.avg_rating for r in rankings.cuisine_ratings_in_zip(master, "89109").collect()}
    assert got == {"Japanese": 5.0, "American": 3.0, "Italian": 3.0}
    best = rankings.best_cuisine_in_zip(master, "89109").collect()
    assert [(b.cuisine, b.avg_rating) for b in best] == [("Japanese", 5.0)]
    # Only the list applies the floor, so the best cuisine's list is empty.
    assert rankings.best_cuisine_top_restaurants(master, rest, "89109").count() == 0
    assert rankings.best_cuisine_in_zip(master, "00000").count() == 0


def test_edge_pair_joined_error(spark, edge):
    master, _ = edge
    rows = master.select(
        F.col("user_id_hash").alias("user"),
        F.col("restaurant_id_hash").alias("item"),
        F.col("review_stars").cast("double").alias("rating"),
    )
    preds = rows.select("user", "item").distinct().withColumn("prediction", F.lit(3.0))
    got = squared_error_summary(rows, preds).first()
    assert got.n == 6
    assert got.mse == pytest.approx(13 / 6)
    assert got.mse_pair_joined == pytest.approx(21 / 8)


def test_list_does_not_depend_on_partitioning(spark, tables_dir):
    a = jobs.top_rated_all_zips(spark, tables_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.top_rated_all_zips(spark, tables_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_approx_distinct_within_bound(spark, tables_dir):
    approx = jobs.approx_distinct_by_cuisine(spark, tables_dir)
    exact = curated(spark, tables_dir).master.groupBy(F.col("cuisines").alias("cuisine")).agg(
        F.count("*").alias("n"), F.countDistinct("user_id").alias("users"), F.countDistinct("business_id").alias("rests")
    )
    rows = approx.join(exact, "cuisine").collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert r.n_reviews == r.n
        for est, true in ((r.approx_users, r.users), (r.approx_restaurants, r.rests)):
            allowed = 1 if true < 20 else 0.05 * true
            assert abs(est - true) <= allowed, r


def test_lists_from_stored_reviews(spark, tables_dir, tmp_path):
    storage.write_by_zip(curated(spark, tables_dir).master, f"{tmp_path}/reviews")
    for job in (jobs.top_rated_in_zip, jobs.cuisine_ratings_in_zip, jobs.best_cuisine_top_restaurants):
        stored = job(spark, tables_dir, reviews_path=f"{tmp_path}/reviews")
        assert rows_of_spark(stored) == rows_of_spark(job(spark, tables_dir))
