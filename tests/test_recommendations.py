"""Similar venues, new raters, hit rates, model settings and serving from
stored tables, against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkcast.operators import hit_rates, keywords, neighbours, new_raters, training
from forkcast.plans import lists, model, serving
from forkcast.sources import model_store
from tests.conftest import assert_same_rows

FACTORS = "id int, features array<float>"


def test_similar_venues_equal_brute_force(spark):
    draw = random.Random(2)
    vectors = {i * 3 - 40: [float(draw.randint(-1, 1)) for _ in range(3)] for i in range(60)}
    vectors |= {500 + i: [0.5, 0.5, 0.5] for i in range(15)}  # more equal ones than a list holds
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items() if any(v)}
    want = set()
    for a, x in units.items():
        best = sorted((-round(float(x @ y), 6), b) for b, y in units.items() if b != a)[:10]
        want |= {(a, rank, b, -score + 0.0) for rank, (score, b) in enumerate(best, 1)}
    for size in (8, 1000):
        found = neighbours.most_similar(spark.createDataFrame(list(vectors.items()), FACTORS), 10, rank=3, block_size=size)
        assert {(r.id, r.rank, r.similar, r.similarity + 0.0) for r in found.collect()} == want


def test_similar_venues_of_few(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [0.0, 0.0])], FACTORS)
    assert sorted(tuple(r) for r in neighbours.most_similar(few, 10, rank=2).collect()) == [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]
    assert neighbours.most_similar(few.limit(0), 10, rank=2).count() == 0


def test_new_raters_solve_least_squares(spark):
    draw = random.Random(4)
    venues = {i: [draw.uniform(-1, 1) for _ in range(4)] for i in range(30)}
    ratings = [(draw.randint(1, 6), draw.randint(0, 35), float(draw.randint(1, 5))) for _ in range(200)]
    ratings += [ratings[0], ratings[0], (7, 99, 5.0), (8, 1, None), (9, 2, 4.0)]
    vectors = spark.createDataFrame(list(venues.items()), FACTORS)
    exact = {r.id: np.array(r.features, float) for r in vectors.collect()}  # as single precision stores them
    found = []
    for rows in (ratings, ratings[::-1]):
        table = spark.createDataFrame(rows, "user int, item int, rating double")
        found.append({r.id: r.features for r in new_raters.fitted_users(table, vectors, rank=4).collect()})
    assert set(found[0]) == {1, 2, 3, 4, 5, 6, 9}
    for user, features in found[0].items():
        known = [(r, exact[i]) for u, i, r in ratings if u == user and i in exact]
        # regularisation as rows of their own
        left = np.vstack([*[y for _, y in known], np.eye(4) * np.sqrt(0.01 * len(known))])
        right = np.array([*[r for r, _ in known], 0, 0, 0, 0])
        assert features == pytest.approx(np.linalg.lstsq(left, right)[0].tolist(), abs=1e-9)
        assert features == pytest.approx(found[1][user], abs=1e-12)


def test_new_raters_are_missing_from_the_model(spark, tables_dir):
    rows = model.recommend_new_raters(spark, tables_dir)
    known = spark.read.parquet(f"{tables_dir}/user_factors.parquet").select(F.col("id").alias("user"))
    submitted = model.training_ratings(spark, tables_dir).where("origin = 'submission'").select("user")
    assert rows.count() > 0
    assert rows.join(known, "user").count() == 0 and rows.join(submitted, "user", "left_anti").count() == 0


def test_lists_leave_out_rated_venues(spark):
    """A user who has rated nearly everything still gets a full list."""
    train = [(1, i, 5.0) for i in range(40)] + [(2, i, 3.0) for i in range(30, 60)] + [(3, 59, 1.0), (3, 59, 1.0), (3, 1, 2.0)]
    test = [(1, 59, 4.0), (1, 50, 4.5), (1, 49, 2.0), (1, 99, 5.0), (2, 1, 5.0), (2, 1, 4.0), (4, 1, 5.0), (3, 30, 3.9)]
    schema = "user int, item int, rating double"
    train_rows, test_rows = spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)
    assert {tuple(r) for r in hit_rates.liked_pairs(train_rows, test_rows).collect()} == {(1, 59), (1, 50), (2, 1)}
    row = hit_rates.hit_rates(train_rows, test_rows, rank=3, iterations=3)
    result = row.first()
    # Most rated but for their own: user 1 gets 59 and 40 to 48, user 2 gets 1, 0 and 2 to 9.
    assert (result.n_users, result.n_liked, result.popular_hit_rate, result.popular_recall) == (2, 3, 1.0, 0.75)
    assert 0 <= result.model_recall <= result.model_hit_rate <= 1
    nothing = hit_rates.hit_rates(train_rows, test_rows.limit(0), rank=3, iterations=1).first()
    assert tuple(nothing) == (0, 0, None, None, None, None)


def test_chosen_setting():
    result = training.Result
    results = [result(5, 0.01, 9, 1.5), result(10, 0.01, 9, 1.2), result(10, 0.1, 9, 1.2), result(20, 0.1, 9, 1.2)]
    assert training.best_setting(results) == results[2]
    assert training.best_setting([r._replace(rmse=None, n_scored=0) for r in results]).rank == 10


def test_tuned_model_is_saved(spark, tables_dir, tmp_path):
    rows = model.tune_rating_model(spark, tables_dir, str(tmp_path)).collect()
    chosen = [r for r in rows if r.chosen]
    assert len(rows) == 6 and len(chosen) == 1 and len({r.n_scored for r in rows}) == 1
    assert chosen[0].rmse == min(r.rmse for r in rows)
    saved = model_store.load(spark, f"{tmp_path}/factors")
    assert {r.n for r in saved.users.select(F.size("features").alias("n")).distinct().collect()} == {chosen[0].rank}
    assert saved.users.count() == model.training_ratings(spark, tables_dir).select("user").distinct().count()


def test_keywords(spark):
    texts = ["Thé soup, THÉ soup!", "the soup", "noodle_bar 2go ab", "the noodle", "", "the"]
    rows = spark.createDataFrame([("a", texts[0]), ("a", texts[1]), ("b", texts[2]), ("b", texts[3]), ("c", texts[4]), ("b", texts[5])], "place string, text string")
    found = keywords.group_keywords(rows.withColumn("words", keywords.distinct_words(F.col("text"))), "place", 2)
    ln = lambda x: round(float(np.log(x)), 6)
    want = {("a", 1, "soup", 2, round(2 * float(np.log(3)), 6)), ("a", 2, "thé", 1, ln(6)), ("b", 1, "noodle", 2, round(2 * float(np.log(3)), 6)), ("b", 2, "bar", 1, ln(6))}
    assert {tuple(r) for r in found.collect()} == want


def test_keywords_match_result_sql(spark, tables_dir, duck):
    assert_same_rows(lists.restaurant_keywords(spark, tables_dir), duck, lists.RESTAURANT_KEYWORDS_SQL)


def test_searches_are_answered_without_raw_tables(spark, tables_dir, duck, tmp_path):
    serving.store_reviews(spark, tables_dir, f"{tmp_path}/store")
    model_store.from_tables(spark, tables_dir).save(f"{tmp_path}/model")
    searches = spark.read.parquet(f"{tables_dir}/search_log.parquet")
    answers = serving.answer_searches(searches, f"{tmp_path}/store", f"{tmp_path}/model")
    assert_same_rows(answers, duck, serving.SERVE_SEARCH_LISTS_SQL)
    read = {path.split(":")[-1] for path in answers.inputFiles()}
    assert not any(name in path for path in read for name in ("/reviews.parquet", "/venues.parquet", "/reviewers.parquet"))


def test_serving_a_trained_model_again(spark, tables_dir, tmp_path):
    first = model.serve_trained_model(spark, tables_dir, str(tmp_path))
    searches, restaurants = (spark.read.parquet(f"{tables_dir}/search_log.parquet"), lists.curated(spark, tables_dir).restaurants)
    again = model.serve_searches(searches, restaurants, f"{tmp_path}/factors")
    assert sorted(first.collect()) == sorted(again.collect())
    ratings = model.training_ratings(spark, tables_dir)
    assert first.join(ratings, "user", "left_anti").count() == 0 < first.count()
