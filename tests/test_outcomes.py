"""Friends' favourites, nearest places, ratings after searches and the gain of
retraining, against brute force on small made-up rows and result SQL."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from forkcast.operators import friends, nearest, retraining
from forkcast.operators.as_of import with_latest
from forkcast.plans import lists, model, outcomes
from forkcast.session import store
from tests.conftest import assert_same_rows, data_dir

CASES = [
    ("friend_favourites", lists.friend_favourites, lists.FRIEND_FAVOURITES_SQL),
    ("fill_short_zip_lists", lists.fill_short_zip_lists, lists.FILL_SHORT_ZIP_LISTS_SQL),
    ("ratings_after_search", outcomes.ratings_after_search, outcomes.RATINGS_AFTER_SEARCH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, tables_dir, duck, name, job, sql):
    found = store(job(spark, tables_dir), "result")
    assert found.count() > 0
    assert_same_rows(found, duck, sql)


def test_friends_favourites(spark):
    reviewers = spark.createDataFrame(
        [("ann", "bob, cat,bob ,, None,ann"), ("ann", "bob, cat,bob ,, None,ann"), ("bob", "None"), ("cat", "ann, nobody"), ("dan", None)],
        "user_id string, friends string",
    )
    assert {tuple(r) for r in friends.friendships(reviewers).collect()} == {("ann", "bob"), ("ann", "cat"), ("cat", "ann"), ("cat", "nobody")}
    stars = [("bob", "x", 5.0), ("bob", "x", 3.0), ("cat", "x", 4.0), ("bob", "y", 5.0), ("cat", "z", 5.0), ("bob", "w", 3.9), ("cat", "v", None), ("ann", "u", 4.0), ("bob", "u", 4.0)]
    master = spark.createDataFrame(stars, "user_id string, business_id string, review_stars float")
    found = friends.favourites(reviewers, master, master, 2).select("user_id", "rank", "business_id", "n_friends", "avg_rating")
    assert sorted(map(tuple, found.collect())) == [("ann", 1, "x", 2, 4.0), ("ann", 2, "y", 1, 5.0), ("cat", 1, "u", 1, 4.0)]


def test_nearest_places_equal_brute_force(spark):
    draw = random.Random(3)
    spots = [(36 + draw.gauss(0, 0.05), -115 + draw.gauss(0, 0.05)) for _ in range(150)]
    spots += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(40)]
    spots += [(36.01, -115.02)] * 12 + [(90.0, 5.0), (-90.0, -180.0), (0.0, 180.0), (0.0, -179.999)]
    places = [(f"p{i:03}", draw.choice(["a", "b", None]), lat, lon) for i, (lat, lon) in enumerate(spots)]
    centres = [("a", 36.0, -115.0, 10), ("b", 36.2, -115.3, 3), ("pole", 89.99, -170.0, 4), ("line", 0.0, -180.0, 2), ("far", -40.0, 100.0, 10), ("none", 36.0, -115.0, 0)]

    def metres(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        half = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
        return round(2 * 6378137 * math.asin(math.sqrt(min(half, 1))))

    want = set()
    for centre, lat, lon, wanted in centres:
        near = sorted((metres(lat, lon, y, x), place) for place, home, y, x in places if home != centre)[:wanted]
        want |= {(centre, rank, place, distance) for rank, (distance, place) in enumerate(near, 1)}
    table = spark.createDataFrame(places, "place string, home string, latitude double, longitude double")
    points = spark.createDataFrame(centres, "centre string, latitude double, longitude double, wanted int")
    assert {tuple(r) for r in nearest.nearest_places(points, table).collect()} == want
    # fewer places than wanted, none, and no centre
    assert nearest.nearest_places(points.where("centre = 'far'"), table.limit(4)).count() == 4
    assert nearest.nearest_places(points, table.limit(0)).count() == 0
    assert nearest.nearest_places(points.limit(0), table).count() == 0


def test_latest_row_before_each_event(spark):
    draw = random.Random(5)
    start = datetime.datetime(2020, 1, 1)
    moment = lambda: start + datetime.timedelta(minutes=draw.randrange(0, 60 * 24, 10))
    past = [(draw.randint(1, 4), moment(), n) for n in range(80)] + [(1, None, 999)]
    events = [(draw.randint(1, 5), moment(), f"e{n}") for n in range(200)] + [(1, None, "undated"), (None, start, "nobody")]
    found = with_latest(
        spark.createDataFrame(events, "who int, at timestamp, event_id string"), spark.createDataFrame(past, "who int, at timestamp, n int"), "who", "at"
    )
    got = {r.event_id: r.latest and r.latest.n for r in found.collect()}
    want = {}
    for who, at, event in events:
        before = [(t, n) for w, t, n in past if w == who and t and at and t <= at]
        want[event] = max(before)[1] if before else None
    assert got == want


def test_gain_of_retraining(spark):
    draw = random.Random(6)
    old = [(u, i, float(draw.randint(1, 5)), "2016") for u in range(12) for i in range(8)]
    new = [(u, i, 3.0, "2018") for u in range(10, 16) for i in range(8)]
    test = [(1, 1, 4.0, "2019"), (14, 2, 5.0, "2019"), (99, 2, 5.0, "2019"), (1, 1, 4.0, "2019")]
    ratings = spark.createDataFrame(old + new + test, "user int, item int, rating double, year string")
    rows = {r.year: r for r in retraining.yearly_gain(ratings, (2018, 2019, 2020), rank=3, iterations=3).collect()}
    assert [(r.n_ratings, r.n_old, r.n_fresh) for _, r in sorted(rows.items())] == [(48, 16, 16), (4, 2, 3), (0, 0, 0)]
    mean = sum(r[2] for r in old) / len(old)
    assert rows[2018].old_rmse == rows[2018].fresh_rmse and rows[2018].mean_rmse == pytest.approx(abs(3 - mean))
    assert rows[2019].mean_rmse == pytest.approx(abs(4 - mean)) and rows[2019].fresh_rmse is not None
    assert rows[2020].old_rmse is None and rows[2020].fresh_rmse is None and rows[2020].mean_rmse is None
    untrained = retraining.yearly_gain(ratings, (2010, 2016)).collect()
    assert [(r.n_ratings, r.n_old, r.n_fresh, r.mean_rmse) for r in untrained] == [(0, 0, 0, None), (96, 0, 0, None)]


def test_dated_ratings_are_all_training_ratings(spark, tables_dir):
    columns = ("user", "item", "rating")
    dated = store(outcomes.dated_ratings(spark, tables_dir), "dated")
    assert dated.where("year is null or length(year) <> 4").count() == 0
    every = model.training_ratings(spark, tables_dir)
    assert dated.select(*columns).exceptAll(every.select(*columns)).count() == 0 and dated.count() == every.count()


def test_block_count_is_saved(spark, tmp_path):
    model.train_and_evaluate_model(spark, data_dir("sf0.001"), str(tmp_path), blocks=3)
    assert tuple(spark.read.parquet(f"{tmp_path}/settings").first()) == (10, 3)
