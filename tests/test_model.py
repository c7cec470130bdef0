"""Factor scoring, exact blocked top-n, and ALS training invariants."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forkcast.operators import factors, training
from forkcast.plans import model as jobs
from forkcast.plans.submissions import submission_key_check
from forkcast.sources import model_store
from tests.conftest import assert_same_rows

CASES = [
    ("factor_scores", jobs.factor_scores, jobs.FACTOR_SCORES_SQL),
    ("factor_mse", jobs.factor_mse, jobs.FACTOR_MSE_SQL),
    ("factor_top_n", jobs.factor_top_n, jobs.FACTOR_TOP_N_SQL),
    ("recommend_per_search", jobs.recommend_per_search, jobs.RECOMMEND_PER_SEARCH_SQL),
    ("recommend_in_search_zip", jobs.recommend_in_search_zip, jobs.RECOMMEND_IN_SEARCH_ZIP_SQL),
    ("recommend_all_reviewers", jobs.recommend_all_reviewers, jobs.RECOMMEND_ALL_REVIEWERS_SQL),
    ("recommend_first_search", jobs.recommend_first_search, jobs.RECOMMEND_FIRST_SEARCH_SQL),
    ("model_save_load", jobs.model_save_load, jobs.MODEL_SAVE_LOAD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, tables_dir, duck, name, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


def _vectors(spark, n, seed, rank=4, coarse=False):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # Coarse values make many exact score ties.
        vec = [float(rng.randint(-2, 2)) if coarse else rng.uniform(-1, 1) for _ in range(rank)]
        rows.append((i * 7 - 50, vec))
    return spark.createDataFrame(rows, "id int, features array<float>")


def _brute_force(users, venues, n, rank):
    u = {r.id: np.array(r.features, dtype=np.float64) for r in users.collect()}
    v = {r.id: np.array(r.features, dtype=np.float64) for r in venues.collect()}
    out = set()
    for uid, uvec in u.items():
        scored = []
        for vid, vvec in v.items():
            s = 0.0
            for k in range(rank):
                s += uvec[k] * vvec[k]
            scored.append((-round(s, 6), vid))
        for rank_no, (neg, vid) in enumerate(sorted(scored)[:n], start=1):
            out.add((uid, rank_no, vid, round(-neg, 6)))
    return out


@pytest.mark.parametrize("coarse", [False, True])
def test_blocked_top_n_equals_brute_force(spark, coarse):
    users = _vectors(spark, 37, 1, coarse=coarse)
    venues = _vectors(spark, 53, 2, coarse=coarse)
    # A block size far below the table sizes forces many blocks per side.
    got = factors.top_n_by_score(users, venues, 5, rank=4, block_size=8)
    rows = {(r.user, r.rank, r.item, round(r.score, 6)) for r in got.collect()}
    assert rows == _brute_force(users, venues, 5, 4)


def test_keyed_top_n_with_labels(spark):
    users = _vectors(spark, 12, 3).withColumn("zone", F.col("id") % 2)
    venues = (
        _vectors(spark, 20, 4)
        .withColumn("zone", F.col("id") % 2)
        .withColumn("label", F.concat(F.lit("v"), F.col("id").cast("string")))
    )
    got = factors.top_n_by_score(users, venues, 3, keys=("zone",), rank=4, block_size=4).collect()
    for zone in (0, 1):
        zu = users.where(F.col("zone") == zone).drop("zone")
        zv = venues.where(F.col("zone") == zone).drop("zone", "label")
        want = _brute_force(zu, zv, 3, 4)
        have = {(r.user, r.rank, r.item, round(r.score, 6)) for r in got if r.zone == zone}
        assert have == want
    assert all(r.label == f"v{r.item}" for r in got)


def test_scores_agree_between_paths(spark):
    users = _vectors(spark, 9, 5)
    venues = _vectors(spark, 11, 6)
    top = factors.top_n_by_score(users, venues, 11, rank=4)
    pairs = top.select("user", "item")
    for rank in (4, None):
        scored = factors.score_pairs(pairs, users, venues, rank=rank)
        joined = top.join(scored, ["user", "item"])
        assert joined.count() == 9 * 11
        assert joined.where(F.col("prediction").isNull() | (F.col("score") != F.col("prediction"))).count() == 0


@pytest.fixture(scope="module")
def trained(spark, tables_dir):
    ratings = jobs.training_ratings(spark, tables_dir)
    model, summary = training.train_and_evaluate(ratings, iterations=5)
    return ratings, model, summary.first()


def test_als_invariants(spark, trained):
    ratings, model, summary = trained
    users, venues = training.model_factors(model)
    assert summary.rank == 10
    assert summary.n_ratings == ratings.count()
    assert users.count() == summary.n_users == ratings.select("user").distinct().count()
    assert venues.count() == summary.n_items == ratings.select("item").distinct().count()
    assert users.where(F.size("features") != 10).count() == 0
    variance = ratings.agg(F.var_pop("rating")).first()[0]
    assert summary.mse < variance
    assert summary.mse_pair_joined >= 0


def test_als_recommendations_are_dot_products(spark, trained):
    ratings, model, _ = trained
    some_users = ratings.select("user").distinct().limit(5)
    recs = training.recommend_for_users(model, some_users, 10)
    users, venues = training.model_factors(model)
    check = recs.join(users.withColumnRenamed("id", "user"), "user").join(
        venues.select(F.col("id").alias("item"), F.col("features").alias("vf")), "item"
    )
    check = check.withColumn("dot", factors.dot(F.col("features"), F.col("vf")))
    assert check.where(F.abs(F.col("dot") - F.col("score")) > 1e-3).count() == 0
    w = Window.partitionBy("user").orderBy("rank")
    rising = recs.withColumn("prev", F.lag("score").over(w)).where(F.col("score") > F.col("prev") + 1e-6)
    assert rising.count() == 0


def test_holdout_split_is_stable_and_disjoint(spark, tables_dir):
    ratings = jobs.training_ratings(spark, tables_dir)
    train, test = training.holdout_split(ratings)
    assert train.count() + test.count() == ratings.count()
    assert train.intersect(test).count() == 0
    again, _ = training.holdout_split(ratings.repartition(3))
    assert again.exceptAll(train).count() == 0


def test_holdout_error(spark, tables_dir):
    row = jobs.als_holdout_error(spark, tables_dir).first()
    assert row.n_train > row.n_test > 0
    assert 0 < row.n_scored <= row.n_test
    assert row.rmse > 0 and row.mae > 0 and row.baseline_rmse > 0


def test_top_n_without_broadcast(spark):
    users, venues = _vectors(spark, 30, 7, coarse=True), _vectors(spark, 40, 8, coarse=True)
    got = factors.top_n_by_score(users, venues, 6, rank=4, block_size=8, max_broadcast_venues=0)
    assert {(r.user, r.rank, r.item, round(r.score, 6)) for r in got.collect()} == _brute_force(users, venues, 6, 4)


def test_one_frame_per_user_block(spark):
    users, venues = _vectors(spark, 40, 9), _vectors(spark, 64, 10)
    blocks = factors.venue_blocks(venues, block_size=8).stored()
    got = factors.top_n_by_score(users, blocks, 5, rank=4, block_size=8)
    assert {(r.user, r.rank, r.item, round(r.score, 6)) for r in got.collect()} == _brute_force(users, venues, 5, 4)


@pytest.mark.parametrize("coarse", [False, True])
def test_further_venues_are_scored_only_if_they_may_rank(monkeypatch, coarse):
    rng = np.random.default_rng(11)
    vectors = rng.integers(-2, 3, (2300, 10)).astype(float) if coarse else rng.normal(0.5, 0.3, (2300, 10))
    users, venues, ids = vectors[:300], vectors[300:], rng.permutation(2000)
    users[7] = 0.0
    left_out = [rng.choice(ids, 20) for _ in users]
    first, further = (ids[:1000], None, venues[:1000]), (ids[1000:], None, venues[1000:])
    best = factors._best_of_block(users, *first, 10, left_out)
    want = best.merge(factors._best_of_block(users, *further, 10, left_out), 10)
    scored, pair_scores = [], factors._pair_scores
    monkeypatch.setattr(factors, "_pair_scores", lambda u, v: scored.append(len(u)) or pair_scores(u, v))
    got = factors._improve(best, users, *further, left_out)
    assert (got.items == want.items).all() and (got.scores == want.scores).all()
    assert 0 < sum(scored) < 0.05 * len(users) * 1000


@pytest.fixture
def splitting_joins(spark):
    """No broadcasts, and partitions count as skewed at test size."""
    conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100b",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.01",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100b",
    }
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("job", [jobs.factor_scores, submission_key_check, jobs.recommend_per_search])
def test_hot_keys_are_split(spark, tables_dir, splitting_joins, job):
    result = job(spark, tables_dir)
    result.collect()
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def test_serving_a_saved_model(spark, tables_dir, tmp_path):
    venues = _vectors(spark, 20, 11, rank=10)
    users = jobs.factor_top_n(spark, tables_dir).select(F.col("user").alias("id")).distinct()
    vector = F.array(*[F.lit(float(i)) for i in range(10)]).cast("array<float>")
    model_store.FactorModel(users.withColumn("features", vector), venues).save(f"{tmp_path}/model")
    got = jobs.factor_top_n(spark, tables_dir, f"{tmp_path}/model")
    assert got.select("user").distinct().count() == users.count()
    assert {r.item for r in got.select("item").distinct().collect()} <= {r.id for r in venues.collect()}
