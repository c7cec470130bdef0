"""Submission parsing and checks."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from forkcast.functions import parse_rating, parse_ref
from forkcast.operators import submissions as subs
from forkcast.plans import submissions as jobs
from tests.conftest import assert_same_rows

CASES = [
    ("training_ratings", jobs.training_ratings, jobs.TRAINING_RATINGS_SQL),
    ("submission_rejects_by_reason", jobs.submission_rejects_by_reason, jobs.SUBMISSION_REJECTS_BY_REASON_SQL),
    ("daily_submission_counts", jobs.daily_submission_counts, jobs.DAILY_SUBMISSION_COUNTS_SQL),
    ("late_submission_report", jobs.late_submission_report, jobs.LATE_SUBMISSION_REPORT_SQL),
    ("submission_key_check", jobs.submission_key_check, jobs.SUBMISSION_KEY_CHECK_SQL),
    ("reviewer_rating_profile", jobs.reviewer_rating_profile, jobs.REVIEWER_RATING_PROFILE_SQL),
    ("validate_rating_submissions", jobs.validate_rating_submissions, jobs.VALIDATE_RATING_SUBMISSIONS_SQL),
    ("search_rejects_by_reason", jobs.search_rejects_by_reason, jobs.SEARCH_REJECTS_BY_REASON_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, tables_dir, duck, name, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


# Made-up form inputs covering the parsing rules.
REFS = [
    ("123", 123),
    ("  -45 ", -45),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("2147483648", None),
    ("0000000000000000000000012", 12),
    ("+5", None),
    ("1e9", None),
    ("", None),
    ("-", None),
    ("１２", None),
    ("\t7", None),
    ("12 34", None),
]

RATINGS = [
    ("4", 4.0),
    (" 4", 4.0),
    ("4.5", 4.5),
    ("-1", -1.0),
    ("+3", 3.0),
    ("0", 0.0),
    ("10", 10.0),
    ("2,5", None),
    ("five", None),
    ("NaN", None),
    ("Infinity", None),
    ("4.", None),
    (".5", None),
    ("1e2", None),
    ("9" * 400, None),
]


def test_parse_ref(spark):
    df = spark.createDataFrame([(t,) for t, _ in REFS], "t string")
    got = [r.v for r in df.select(parse_ref(F.col("t")).alias("v")).collect()]
    assert got == [v for _, v in REFS]


def test_parse_rating(spark):
    df = spark.createDataFrame([(t,) for t, _ in RATINGS], "t string")
    got = [r.v for r in df.select(parse_rating(F.col("t")).alias("v")).collect()]
    assert got == [v for _, v in RATINGS]


def test_first_failing_check_and_repeats(spark):
    ts = datetime.datetime(2020, 1, 1, 12, 0, 0)
    # Made-up submission lines: a repeat, and one failing check of each kind.
    lines = spark.createDataFrame(
        [
            (1, 1, "10", "20", "4", ts),
            (1, 1, "10", "20", "4", ts),
            (1, 2, "x", "y", "z", ts),
            (1, 3, "10", "y", "z", ts),
            (1, 4, "10", "20", "z", ts),
        ],
        "batch_id bigint, line_no int, user_ref string, venue_ref string, rating string, submitted_at timestamp",
    )
    got = {(r.line_no, r.reason, r.user) for r in subs.check_rating_lines(lines).collect()}
    assert got == {(1, None, 10), (2, "bad_user", None), (3, "bad_venue", None), (4, "bad_rating", None)}


def test_late_lines(spark):
    def t(day):
        return datetime.datetime(2020, 1, day)

    # Made-up lines: batch 2 and 3 each hold a line dated before batch 1's.
    lines = spark.createDataFrame(
        [(1, 1, t(5)), (2, 1, t(3)), (2, 2, t(6)), (3, 1, t(4)), (3, 1, t(4))],
        "batch_id bigint, line_no int, submitted_at timestamp",
    )
    got = {r.batch_id: (r.n_lines, r.n_late, r.max_lateness_seconds) for r in subs.late_lines_per_batch(lines).collect()}
    assert got == {1: (1, 0, 0), 2: (2, 1, 2 * 86400), 3: (1, 1, 2 * 86400)}
