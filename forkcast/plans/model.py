"""Model jobs: training, evaluation and serving of the rating model.

Serving reads a saved factor model: the one in the folder ``model_path``
(as ``train_and_evaluate_model`` saves under ``factors``), or else the
``user_factors`` / ``venue_factors`` input tables. Ids occurring more than once
in a factor table are ignored. Scores are dot products in double, rounded to
6 decimals; lists are ranked by score descending, then venue id ascending.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast import schemas
from forkcast.operators import curation, factors, hit_rates, neighbours, new_raters, training
from forkcast.operators import submissions as subs
from forkcast.operators.rankings import LIST_LENGTH
from forkcast.operators.sizing import broadcast_if_small
from forkcast.plans import sql_text
from forkcast.plans.submissions import training_ratings
from forkcast.session import run_folder, store
from forkcast.sources import csv_files, model_store
from forkcast.sources.tables import read_table


def _serving_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> model_store.FactorModel:
    return model_store.load(spark, model_path) if model_path else model_store.from_tables(spark, tables_dir)


def _restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.restaurants(read_table(spark, tables_dir, "venues"))


def factor_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted rating of every distinct (user, item) pair of the training
    ratings whose ids both have factors."""
    model = _serving_model(spark, tables_dir, model_path).prepared()
    pairs = training_ratings(spark, tables_dir).select("user", "item").distinct()
    return factors.score_pairs(pairs, model.users, model.venues)


def factor_mse(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Training error of the saved model: per rating, and pair-join weighted."""
    model = _serving_model(spark, tables_dir, model_path).prepared()
    pairs = factors.ratings_per_pair(training_ratings(spark, tables_dir))
    return factors.squared_error_totals(factors.score_pairs(pairs, model.users, model.venues))


def _top_n_for(users: DataFrame, model: model_store.FactorModel, n: int = LIST_LENGTH) -> DataFrame:
    """Top ``n`` venues of the model for the distinct users of ``users.user``
    (ids repeated in a factor table are ignored on both sides)."""
    user_vectors = factors.with_vectors(users, model.users, "user")
    return factors.top_n_by_score(user_vectors, factors.unique_factors(model.venues), n)


def factor_top_n(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Ten best-scoring venues of the model for every valid searching user."""
    searches = subs.valid_searches(read_table(spark, tables_dir, "search_log"), require_zip=False)
    return _top_n_for(searches, _serving_model(spark, tables_dir, model_path))


def _with_restaurants(top: DataFrame, restaurants: DataFrame, columns) -> DataFrame:
    """Attach restaurants to ranked venue ids after the cut (a shared key
    gives a row per restaurant; non-restaurant venues drop out)."""
    rest = restaurants.select(F.col("restaurant_id_hash").alias("item"), *columns)
    return top.join(broadcast_if_small(rest), "item", "inner")


def top_restaurants(spark: SparkSession, tables_dir: str, users: DataFrame, model_path: str | None = None) -> DataFrame:
    """``user, item, rank``: the restaurants among the ten best-scoring venues of
    every user of ``users.user`` that the model knows."""
    keys = _restaurants(spark, tables_dir).select(F.col("restaurant_id_hash").alias("item"))
    return _top_n_for(users, _serving_model(spark, tables_dir, model_path)).join(broadcast_if_small(keys), "item", "left_semi").select("user", "item", "rank")


def recommend_per_search(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Personal recommendations for every valid search request in one pass.

    Lists are computed and stored once per distinct user, then attached to
    each of the user's requests (the zip code is ignored, as in the serving
    job)."""
    searches = subs.valid_searches(read_table(spark, tables_dir, "search_log"), require_zip=False)
    top = _top_n_for(searches, _serving_model(spark, tables_dir, model_path))
    detailed = _with_restaurants(top, _restaurants(spark, tables_dir), ("business_id", "restaurant_name", "postal_code", "cuisines"))
    lists = searches.select("request_id", "user").join(store(detailed, "user-lists"), "user", "inner")
    return lists.select(
        "request_id",
        "rank",
        F.col("item").alias("restaurant_id_hash"),
        "business_id",
        F.col("score").alias("rating"),
        "restaurant_name",
        "postal_code",
        "cuisines",
    )


RECOMMENDATION_COLUMNS = tuple(f.name for f in schemas.RECOMMENDATION.fields)


def recommendation_rows(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every valid request's recommendation rows with the 11 export columns."""
    searches = subs.valid_searches(read_table(spark, tables_dir, "search_log"), require_zip=False)
    top = _top_n_for(searches, _serving_model(spark, tables_dir, model_path))
    detail_cols = [c for c in RECOMMENDATION_COLUMNS if c not in ("restaurant_id_hash", "rating")]
    detailed = _with_restaurants(top, _restaurants(spark, tables_dir), detail_cols)
    lists = searches.select("request_id", "user").join(store(detailed, "user-lists"), "user", "inner")
    return lists.select(
        F.col("item").alias("restaurant_id_hash"), F.col("score").alias("rating"), *detail_cols
    )


def recommend_first_search(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """The serving job: answer the oldest search with ten venues of the saved
    model, written as one CSV file with a header. Returns the written rows."""
    out_dir = out_dir or run_folder(spark, "first-search")
    first = subs.first_search(read_table(spark, tables_dir, "search_log"), require_zip=False)
    top = _top_n_for(first, _serving_model(spark, tables_dir, model_path))
    detail_cols = [c for c in RECOMMENDATION_COLUMNS if c not in ("restaurant_id_hash", "rating")]
    rows = _with_restaurants(top, _restaurants(spark, tables_dir), detail_cols).select(
        F.col("item").alias("restaurant_id_hash"), F.col("score").alias("rating"), *detail_cols
    )
    csv_files.write_csv(rows, f"{out_dir}/recommendations", single_file=True)
    return csv_files.read_csv(spark, f"{out_dir}/recommendations", schemas.RECOMMENDATION)


def recommend_in_search_zip(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """For each valid search, the ten restaurants of its zip code that the
    model scores highest for its user.

    Candidates are restaurants of the searched zip only, so the work is per
    distinct (user, zip) pair times the zip's restaurants; lists are then
    attached to every request of that pair.
    """
    model = _serving_model(spark, tables_dir, model_path)
    searches = subs.valid_searches(read_table(spark, tables_dir, "search_log"))
    asks = searches.select(F.col("user").alias("id"), "zipcode").distinct()
    users = asks.join(factors.with_vectors(asks, model.users, "id"), "id", "inner")
    rest = _restaurants(spark, tables_dir).select(
        F.col("restaurant_id_hash").alias("id"), F.col("postal_code").alias("zipcode"), F.col("business_id").alias("label")
    )
    venues = rest.join(factors.with_vectors(rest, model.venues, "id"), "id", "inner")
    ranked = factors.top_n_by_score(users, venues, LIST_LENGTH, keys=("zipcode",))
    lists = searches.select("request_id", "user", "zipcode").join(
        store(ranked, "zip-lists"), ["user", "zipcode"], "inner"
    )
    return lists.select(
        "request_id",
        "rank",
        F.col("item").alias("restaurant_id_hash"),
        F.col("label").alias("business_id"),
        "score",
    )


def recommend_all_reviewers(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Ten model venues for every active reviewer the model knows, kept if
    they are restaurants."""
    model = _serving_model(spark, tables_dir, model_path)
    users = curation.active_reviewers(read_table(spark, tables_dir, "reviewers")).select(
        F.col("user_id_hash").alias("user")
    )
    top = _top_n_for(users, model)
    detailed = _with_restaurants(top, _restaurants(spark, tables_dir), ("business_id",))
    return detailed.select("user", "rank", F.col("item").alias("restaurant_id_hash"), "business_id", "score")


def train_and_evaluate_model(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, blocks: int = training.BLOCKS
) -> DataFrame:
    """The training job: fit ALS on all training ratings, report training
    error and save the model (Spark ML format and factor tables). ``blocks`` is
    the number of tasks that share a half-iteration."""
    out_dir = out_dir or run_folder(spark, "model")
    model, summary = training.train_and_evaluate(training_ratings(spark, tables_dir), blocks=blocks)
    _save_model(model, out_dir, blocks)
    return summary


def _save_model(model: ALSModel, out_dir: str, blocks: int = training.BLOCKS) -> None:
    """Save the model with its rank and block count, which a later training
    needs to arrive at the same factors."""
    model.write().save(f"{out_dir}/als")
    model_store.FactorModel(*training.model_factors(model)).save(f"{out_dir}/factors")
    settings = model.userFactors.sparkSession.createDataFrame([(model.rank, blocks)], "rank int, blocks int")
    settings.write.parquet(f"{out_dir}/settings")


def als_holdout_error(
    spark: SparkSession, tables_dir: str, test_share: float = 0.2, blocks: int = training.BLOCKS
) -> DataFrame:
    """Held-out accuracy of the rating model: fit on 80% of the training
    ratings (chosen by row hash) and report RMSE/MAE on the other 20%."""
    return training.holdout_error(training_ratings(spark, tables_dir), test_share, blocks=blocks)


def als_recommendations(spark: SparkSession, tables_dir: str, blocks: int = training.BLOCKS) -> DataFrame:
    """Top ten venues per valid searching user from a freshly trained model."""
    ratings = training_ratings(spark, tables_dir)
    model = training.fit(ratings, blocks=blocks)
    searches = subs.valid_searches(read_table(spark, tables_dir, "search_log"), require_zip=False)
    return training.recommend_for_users(model, searches.select("user"), LIST_LENGTH)


def model_save_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the delivered model's factor tables and load them back."""
    out_dir = out_dir or run_folder(spark, "model-copy")
    model_store.from_tables(spark, tables_dir).unambiguous().save(out_dir)
    loaded = model_store.load(spark, out_dir)
    return loaded.users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        loaded.venues.select(F.lit("venue").alias("side"), "id", "features")
    )


def serve_trained_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retrain on all ratings, save the model, and recommend restaurants to
    every searching user. Serving gets only the saved model's path, the
    searches and the restaurants, so it can be run again without training."""
    out_dir = out_dir or run_folder(spark, "retrained")
    train_and_evaluate_model(spark, tables_dir, out_dir)
    searches = read_table(spark, tables_dir, "search_log")
    return serve_searches(searches, _restaurants(spark, tables_dir), f"{out_dir}/factors")


def serve_searches(search_log: DataFrame, restaurants: DataFrame, model_path: str) -> DataFrame:
    """Recommendations of the model saved at ``model_path`` for every valid
    request, one list per user."""
    searches = subs.valid_searches(search_log, require_zip=False)
    top = _top_n_for(searches, model_store.load(search_log.sparkSession, model_path))
    detailed = store(_with_restaurants(top, restaurants, ("business_id", "restaurant_name")), "user-lists")
    return searches.select("request_id", "user").join(detailed, "user").select(
        "request_id", "user", "rank", F.col("item").alias("restaurant_id_hash"), "business_id", "restaurant_name", F.col("score").alias("rating")
    )


def similar_restaurants(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """For every restaurant key, the ten others that the model finds most
    alike, by the cosine of their features."""
    rest = _restaurants(spark, tables_dir)
    vectors = factors.with_vectors(rest, _serving_model(spark, tables_dir, model_path).venues, "restaurant_id_hash")
    return neighbours.most_similar(vectors, LIST_LENGTH).select(
        F.col("id").alias("restaurant_id_hash"), "rank", F.col("similar").alias("similar_id_hash"), "similarity"
    )


def recommend_new_raters(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Ten venues for every user who submitted ratings but is missing from the
    saved model, kept if they are restaurants. The users' features are fitted
    to all their ratings; the model itself stays as it is."""
    model = _serving_model(spark, tables_dir, model_path)
    ratings = store(training_ratings(spark, tables_dir).select("user", "item", "rating", "origin"), "ratings")
    known = model.users.select(F.col("id").alias("user"))
    new = ratings.where(F.col("origin") == "submission").select("user").distinct().join(known, "user", "left_anti")
    # Read from storage, so that joins can split a hot user or venue.
    venues = store(factors.unique_factors(model.venues), "venue-factors")
    users = new_raters.fitted_users(ratings.join(store(new, "new-raters"), "user", "left_semi"), venues)
    top = factors.top_n_by_score(users, venues, LIST_LENGTH)
    detailed = _with_restaurants(top, _restaurants(spark, tables_dir), ("business_id",))
    return detailed.select("user", "rank", F.col("item").alias("restaurant_id_hash"), "business_id", "score")


def recommendation_hit_rate(spark: SparkSession, tables_dir: str, test_share: float = 0.2) -> DataFrame:
    """How often ten recommendations hold a venue that the user turned out to
    like, beside the same for the ten most-rated venues."""
    train, test = training.stored_split(training_ratings(spark, tables_dir), test_share)
    return hit_rates.hit_rates(train, test)


def tune_rating_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None, test_share: float = 0.2) -> DataFrame:
    """Fit the model with several ranks and regularisations on one split, and
    train the setting with the smallest held-out error on all ratings. Saves
    that model as ``train_and_evaluate_model`` does; returns a row per setting."""
    out_dir = out_dir or run_folder(spark, "tuned-model")
    ratings = store(training_ratings(spark, tables_dir), "ratings")
    results = training.compare_settings(*training.stored_split(ratings, test_share))
    best = training.best_setting(results)
    _save_model(training.fit(ratings, rank=best.rank, regularisation=best.regularisation), out_dir)
    rows = [(*result, result == best) for result in results]
    return spark.createDataFrame(rows, "rank int, regularisation double, n_scored bigint, rmse double, chosen boolean")


# Result SQL (DuckDB dialect): each query's result stated over the input tables, run by the tests.
_FACTOR_CTES = """
uf AS (SELECT id, any_value(features) AS features FROM user_factors GROUP BY id HAVING count(*) = 1),
vf AS (SELECT id, any_value(features) AS features FROM venue_factors GROUP BY id HAVING count(*) = 1)"""

# Dot product in double, summed in index order, rounded to 6 decimals.
_SCORE = (
    "round(list_reduce(list_prepend(0::DOUBLE, list_transform(range(1, len({a}) + 1), "
    "lambda i: {a}[i]::DOUBLE * {b}[i]::DOUBLE)), lambda x, y: x + y), 6)"
)

_VALID_USERS_CTE = """
valid_users AS (
  SELECT DISTINCT request_id, CAST(trim(user_ref, ' ') AS BIGINT)::INTEGER AS "user"
  FROM search_log
  WHERE regexp_full_match(trim(user_ref, ' '), '-?[0-9]+')
    AND TRY_CAST(trim(user_ref, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
)"""

FACTOR_TOP_N_SQL = f"""
WITH {_FACTOR_CTES}, {_VALID_USERS_CTE},
scored AS (
  SELECT u.id AS "user", v.id AS item, {_SCORE.format(a='u.features', b='v.features')} AS score
  FROM (SELECT DISTINCT "user" FROM valid_users) s JOIN uf u ON u.id = s."user" CROSS JOIN vf v
)
SELECT "user", CAST(row_number() OVER (PARTITION BY "user" ORDER BY score DESC, item) AS INTEGER) AS rank,
       item, score
FROM scored QUALIFY rank <= 10
"""

RECOMMEND_PER_SEARCH_SQL = f"""
WITH {sql_text.RESTAURANTS_CTE}, {_FACTOR_CTES}, {_VALID_USERS_CTE},
scored AS (
  SELECT u.id AS "user", v.id AS item, {_SCORE.format(a='u.features', b='v.features')} AS score
  FROM (SELECT DISTINCT "user" FROM valid_users) s JOIN uf u ON u.id = s."user" CROSS JOIN vf v
),
top AS (
  SELECT "user", CAST(row_number() OVER (PARTITION BY "user" ORDER BY score DESC, item) AS INTEGER) AS rank,
         item, score
  FROM scored QUALIFY rank <= 10
)
SELECT s.request_id, t.rank, t.item AS restaurant_id_hash, r.business_id, t.score AS rating,
       r.restaurant_name, r.postal_code, r.cuisines
FROM valid_users s JOIN top t ON t."user" = s."user"
JOIN restaurants r ON r.restaurant_id_hash = t.item
"""

RECOMMEND_IN_SEARCH_ZIP_SQL = f"""
WITH {sql_text.RESTAURANTS_CTE}, {_FACTOR_CTES}, {sql_text.VALID_SEARCHES_CTE},
scored AS (
  SELECT s.request_id, r.restaurant_id_hash, r.business_id,
         {_SCORE.format(a='u.features', b='v.features')} AS score
  FROM valid_searches s JOIN uf u ON u.id = s."user"
  JOIN restaurants r ON r.postal_code = s.zipcode
  JOIN vf v ON v.id = r.restaurant_id_hash
)
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, restaurant_id_hash, business_id)
         AS INTEGER) AS rank,
       restaurant_id_hash, business_id, score
FROM scored QUALIFY rank <= 10
"""

RECOMMEND_ALL_REVIEWERS_SQL = f"""
WITH {sql_text.ACTIVE_USERS_CTE}, {sql_text.RESTAURANTS_CTE}, {_FACTOR_CTES},
scored AS (
  SELECT u.id AS "user", v.id AS item, {_SCORE.format(a='u.features', b='v.features')} AS score
  FROM (SELECT DISTINCT user_id_hash FROM active_users) a JOIN uf u ON u.id = a.user_id_hash CROSS JOIN vf v
),
top AS (
  SELECT "user", CAST(row_number() OVER (PARTITION BY "user" ORDER BY score DESC, item) AS INTEGER) AS rank,
         item, score
  FROM scored QUALIFY rank <= 10
)
SELECT t."user", t.rank, t.item AS restaurant_id_hash, r.business_id, t.score
FROM top t JOIN restaurants r ON r.restaurant_id_hash = t.item
"""

MODEL_SAVE_LOAD_SQL = f"""
WITH {_FACTOR_CTES}
SELECT 'user' AS side, id, features FROM uf UNION ALL SELECT 'venue', id, features FROM vf
"""

STREAM_RECOMMEND_SEARCHES_SQL = f"""
WITH {sql_text.RESTAURANTS_CTE}, {_FACTOR_CTES}, {_VALID_USERS_CTE},
scored AS (
  SELECT u.id AS "user", v.id AS item, {_SCORE.format(a='u.features', b='v.features')} AS score
  FROM (SELECT DISTINCT "user" FROM valid_users) s JOIN uf u ON u.id = s."user" CROSS JOIN vf v
),
top AS (
  SELECT "user", CAST(row_number() OVER (PARTITION BY "user" ORDER BY score DESC, item) AS INTEGER) AS rank,
         item, score
  FROM scored QUALIFY rank <= 10
)
SELECT s.request_id, t.rank, t.item AS restaurant_id_hash, r.business_id, t.score AS rating
FROM valid_users s JOIN top t ON t."user" = s."user"
JOIN restaurants r ON r.restaurant_id_hash = t.item
"""

_TRAINING_CTE = f"""{sql_text.CURATED_CTES},
lines AS (SELECT DISTINCT batch_id, line_no, user_ref, venue_ref, rating FROM rating_log),
parsed AS (
  SELECT
    CASE WHEN regexp_full_match(trim(user_ref, ' '), '-?[0-9]+')
          AND TRY_CAST(trim(user_ref, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN TRY_CAST(trim(user_ref, ' ') AS HUGEINT) END AS u,
    CASE WHEN regexp_full_match(trim(venue_ref, ' '), '-?[0-9]+')
          AND TRY_CAST(trim(venue_ref, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN TRY_CAST(trim(venue_ref, ' ') AS HUGEINT) END AS v,
    CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
          AND isfinite(TRY_CAST(trim(rating, ' ') AS DOUBLE))
         THEN TRY_CAST(trim(rating, ' ') AS DOUBLE) END AS r
  FROM lines
),
training AS (
  SELECT user_id_hash AS "user", restaurant_id_hash AS item, CAST(review_stars AS DOUBLE) AS rating
  FROM master WHERE review_stars IS NOT NULL
  UNION ALL
  SELECT u::INTEGER, v::INTEGER, r FROM parsed WHERE u IS NOT NULL AND v IS NOT NULL AND r IS NOT NULL
)"""

FACTOR_SCORES_SQL = f"""
WITH {_TRAINING_CTE}, {_FACTOR_CTES}
SELECT p."user", p.item, {_SCORE.format(a='u.features', b='v.features')} AS prediction
FROM (SELECT DISTINCT "user", item FROM training) p
JOIN uf u ON u.id = p."user" JOIN vf v ON v.id = p.item
"""

FACTOR_MSE_SQL = f"""
WITH {_TRAINING_CTE}, {_FACTOR_CTES},
scored AS (
  SELECT t."user", t.item, t.rating - {_SCORE.format(a='u.features', b='v.features')} AS err
  FROM training t JOIN uf u ON u.id = t."user" JOIN vf v ON v.id = t.item
),
counted AS (SELECT err, count(*) OVER (PARTITION BY "user", item) AS k FROM scored)
SELECT count(*) AS n, avg(err * err) AS mse, sum(k * err * err) / nullif(sum(k), 0) AS mse_pair_joined
FROM counted
"""

RECOMMEND_FIRST_SEARCH_SQL = f"""
WITH {sql_text.RESTAURANTS_CTE}, {_FACTOR_CTES}, {_VALID_USERS_CTE},
first AS (SELECT "user" FROM valid_users ORDER BY request_id LIMIT 1),
scored AS (
  SELECT v.id AS item, {_SCORE.format(a='u.features', b='v.features')} AS score
  FROM first s JOIN uf u ON u.id = s."user" CROSS JOIN vf v
),
top AS (SELECT item, score FROM scored ORDER BY score DESC, item LIMIT 10)
SELECT t.item AS restaurant_id_hash, t.score AS rating, r.business_id, r.restaurant_name, r.address, r.latitude,
       r.longitude, r.postal_code, r.review_count, r.restaurant_rating, r.cuisines
FROM top t JOIN restaurants r ON r.restaurant_id_hash = t.item
"""
