"""Curation queries against their result SQL, plus hand-made edge rows."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forkcast.functions import string_hash32
from forkcast.operators import curation
from forkcast.plans import curation as jobs
from tests.conftest import assert_same_rows

CASES = [
    ("active_reviewers", jobs.active_reviewers, jobs.ACTIVE_REVIEWERS_SQL),
    ("clean_reviews", jobs.clean_reviews, jobs.CLEAN_REVIEWS_SQL),
    ("restaurants", jobs.restaurants, jobs.RESTAURANTS_SQL),
    ("review_master", jobs.review_master, jobs.REVIEW_MASTER_SQL),
    ("curation_audit", jobs.curation_audit, jobs.CURATION_AUDIT_SQL),
    ("key_hash_collisions", jobs.key_hash_collisions, jobs.KEY_HASH_COLLISIONS_SQL),
    ("review_votes", jobs.review_votes, jobs.REVIEW_VOTES_SQL),
    ("reviewer_engagement", jobs.reviewer_engagement, jobs.REVIEWER_ENGAGEMENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, tables_dir, duck, name, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


def test_hash_vectors(spark):
    vectors = [
        ("", 0),
        ("Aa", 2112),
        ("BB", 2112),
        ("polygenelubricants", -2147483648),
        ("abcdefghijklmnopqrstuv", -960812693),
        ("café", 3045921),
        ("a\U0001F600", 1866116),
        (None, None),
    ]
    # Known hash values of the JVM's String.hashCode for these inputs.
    df = spark.createDataFrame(vectors, "s string, want int")
    got = df.select(string_hash32(F.col("s")).alias("h"), "want").collect()
    assert [r.h for r in got] == [r.want for r in got]


def test_review_numeric_ids_unique(spark, tables_dir):
    df = jobs.review_numeric_ids(spark, tables_dir)
    stats = df.agg(
        F.count("*").alias("n"),
        F.countDistinct("review_id").alias("ids"),
        F.countDistinct("num_id").alias("nums"),
        F.min("num_id").alias("lo"),
    ).first()
    assert stats.n == stats.ids == stats.nums
    assert stats.lo >= 0


def _edge_tables(spark):
    # Small made-up rows covering thresholds, rule priority, nulls and a hash collision.
    users = spark.createDataFrame(
        [("u1", "Ann, B", 5), ("u2", "Cy", 4), ("Aa", "Di", 9), ("BB", None, 9), ("u1", "Ann, B", 5)],
        "user_id string, name string, review_count bigint",
    )
    venues = spark.createDataFrame(
        [
            ("b1", "One, Two", "1 Main, Unit 2", "Las Vegas", "Pizza, Italian, Restaurants", "89109", 10, 4.0),
            ("b2", "Two", "", "NORTH LAS VEGAS", "Sushi Bars", "89109", 9, 3.0),
            ("b3", "Three", "3 Elm", "Las Vegas", "Latin American, Food", "89109", 50, 2.0),
            ("b4", "Four", None, "Las Vegas", "Seafood", "", 20, 1.0),
            ("b5", "Five", "5 Elm", "Las Vegas", "Food, Event Planning", "89109", 30, 1.0),
            ("b6", "Six", "6 Elm", "Phoenix", "Thai, Restaurants", "85001", 30, 1.0),
            ("b7", "Seven", "7 Elm", "Las Vegas", None, "89109", 30, 1.0),
            ("b8", "Eight", "8 Elm", "Las Vegas", "Barbers", "89109", 30, 1.0),
            (None, "Nine", "9 Elm", "Las Vegas", "Restaurants", "89109", 30, 1.0),
        ],
        "business_id string, name string, address string, city string, categories string, "
        "postal_code string, review_count bigint, stars double",
    ).withColumn("latitude", F.lit(36.1)).withColumn("longitude", F.lit(-115.1))
    reviews = spark.createDataFrame(
        [
            ("r1", "u1", "b1", 5.0),
            ("r2", "u1", "b1", 1.0),
            ("r3", "Aa", "b1", 3.0),
            ("r4", "u2", "b1", 5.0),
            ("r5", "u1", "b2", 5.0),
            ("r6", "BB", "b3", 3.0),
            ("r7", "Aa", "b4", 2.0),
            ("r8", "u1", "b6", 4.0),
            ("r9", None, "b1", 4.0),
            ("r10", "u1", None, 4.0),
            ("r1", "u1", "b1", 5.0),
        ],
        "review_id string, user_id string, business_id string, stars double",
    )
    return users, venues, reviews


def test_edge_rows(spark):
    users, venues, reviews = _edge_tables(spark)
    rest = {r.business_id: r for r in curation.restaurants(venues).collect()}
    assert set(rest) == {"b1", "b2", "b3", "b4"}
    assert rest["b1"].cuisines == "Italian" and rest["b1"].address == "1 Main; Unit 2"
    assert rest["b2"].cuisines == "Japanese"
    assert rest["b3"].cuisines == "American"
    assert rest["b4"].cuisines == "Others" and rest["b4"].address is None
    active = {r.user_id: r for r in curation.active_reviewers(users).collect()}
    assert set(active) == {"u1", "Aa", "BB"}
    assert active["u1"].user_name == "Ann; B" and active["BB"].user_name is None
    assert active["Aa"].user_id_hash == active["BB"].user_id_hash == 2112
    master = curation.review_master(reviews, venues, users)
    assert sorted(r.review_id for r in master.collect()) == ["r1", "r2", "r3", "r5", "r6", "r7"]
    pairs = curation.key_collisions(users.select(F.col("user_id").alias("id")), "user").collect()
    assert [(p.id_a, p.id_b, p.id_hash) for p in pairs] == [("Aa", "BB", 2112)]


def _utf16_hash(text: str) -> int:
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) % (1 << 32)
    return h - (1 << 32) if h >= (1 << 31) else h


def test_hash_matches_utf16_definition_on_random_text(spark):
    seen = []

    @settings(max_examples=200, database=None, deadline=None)
    @given(st.text(max_size=40))
    def collect(text):
        seen.append(text)

    collect()
    df = spark.createDataFrame([(t,) for t in seen], "s string")
    got = [r.h for r in df.select(string_hash32(F.col("s")).alias("h")).collect()]
    assert got == [_utf16_hash(t) for t in seen]
