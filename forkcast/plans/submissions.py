"""Submission checks and the training-ratings table.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame plan,
except where noted that a job writes tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import curation
from forkcast.operators import submissions as subs
from forkcast.plans import sql_text
from forkcast.plans.inputs import curated
from forkcast.session import run_folder, store
from forkcast.sources import submission_tables
from forkcast.sources.tables import read_table


CHECKED_COLUMNS = ("batch_id", "line_no", "user", "item", "rating", "submitted_at", "reason")


def checked_lines(spark: SparkSession, tables_dir: str, keep_raw: bool = False) -> DataFrame:
    return subs.check_rating_lines(read_table(spark, tables_dir, "rating_log"), keep_raw=keep_raw)


def validate_rating_submissions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every delivered rating line; write valid lines to the ratings
    table and rejected ones, with their reason, to the quarantine table
    (one write, partitioned by status). Returns all checked lines."""
    out_dir = out_dir or run_folder(spark, "rating-lines")
    submission_tables.write_checked_lines(checked_lines(spark, tables_dir, keep_raw=True), out_dir)
    return submission_tables.read_checked_lines(spark, out_dir).select(*CHECKED_COLUMNS)


def training_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated review stars plus valid submitted ratings, duplicates kept."""
    return subs.training_ratings(curated(spark, tables_dir).master, checked_lines(spark, tables_dir))


def submission_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rating lines per delivery batch and reason."""
    return subs.rejects_by_reason(checked_lines(spark, tables_dir))


def daily_submission_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of submission: lines, valid lines and rejected lines."""
    return subs.daily_counts(checked_lines(spark, tables_dir))


def late_submission_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery batch: lines arriving after later-dated lines were shown."""
    return subs.late_lines_per_batch(read_table(spark, tables_dir, "rating_log"))


def submission_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid submitted ratings, flagged by whether their user and venue keys
    name a curated reviewer and restaurant (hash equality)."""
    venues = read_table(spark, tables_dir, "venues")
    reviewers = read_table(spark, tables_dir, "reviewers")
    valid = subs.valid_ratings(checked_lines(spark, tables_dir))
    user_keys = curation.active_reviewers(reviewers).select(F.col("user_id_hash").alias("user")).distinct()
    item_keys = curation.restaurants(venues).select(F.col("restaurant_id_hash").alias("item")).distinct()
    # Stored keys let a join split the lines of a hot user or venue over tasks.
    flagged = valid.join(store(user_keys, "user-keys").withColumn("user_known", F.lit(True)), "user", "left").join(
        store(item_keys, "venue-keys").withColumn("item_known", F.lit(True)), "item", "left"
    )
    return flagged.select(
        "batch_id",
        "line_no",
        "user",
        "item",
        F.coalesce("user_known", F.lit(False)).alias("user_known"),
        F.coalesce("item_known", F.lit(False)).alias("item_known"),
    )


def search_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search requests set aside per delivery batch and reason (bad_user,
    empty_zip), for monitoring the search form."""
    return subs.search_rejects_by_reason(read_table(spark, tables_dir, "search_log"))


def reviewer_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user key of the training ratings: review rows, submitted rows and
    the mean rating over both."""
    return (
        training_ratings(spark, tables_dir)
        .groupBy("user")
        .agg(
            F.count_if(F.col("origin") == "review").alias("n_reviews"),
            F.count_if(F.col("origin") == "submission").alias("n_submissions"),
            F.avg("rating").alias("mean_rating"),
        )
    )


# Result SQL (DuckDB dialect): each query's result stated over the input tables, run by the tests.
_LINES_CTE = r"""
lines AS (
  SELECT DISTINCT batch_id, line_no, user_ref, venue_ref, rating, submitted_at FROM rating_log
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(user_ref, ' '), '-?[0-9]+')
          AND TRY_CAST(trim(user_ref, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN TRY_CAST(trim(user_ref, ' ') AS HUGEINT) END AS u,
    CASE WHEN regexp_full_match(trim(venue_ref, ' '), '-?[0-9]+')
          AND TRY_CAST(trim(venue_ref, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN TRY_CAST(trim(venue_ref, ' ') AS HUGEINT) END AS v,
    CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
          AND isfinite(TRY_CAST(trim(rating, ' ') AS DOUBLE))
         THEN TRY_CAST(trim(rating, ' ') AS DOUBLE) END AS r
  FROM lines
),
checked AS (
  SELECT batch_id, line_no,
    CASE WHEN u IS NULL THEN 'bad_user' WHEN v IS NULL THEN 'bad_venue' WHEN r IS NULL THEN 'bad_rating' END
      AS reason,
    u, v, r, submitted_at
  FROM parsed
)"""

VALIDATE_RATING_SUBMISSIONS_SQL = f"""
WITH {_LINES_CTE}
SELECT batch_id, line_no,
  CASE WHEN reason IS NULL THEN u::INTEGER END AS "user",
  CASE WHEN reason IS NULL THEN v::INTEGER END AS item,
  CASE WHEN reason IS NULL THEN r END AS rating,
  submitted_at, reason
FROM checked
"""

TRAINING_RATINGS_SQL = f"""
WITH {sql_text.CURATED_CTES}, {_LINES_CTE}
SELECT user_id_hash AS "user", restaurant_id_hash AS item, CAST(review_stars AS DOUBLE) AS rating,
       'review' AS origin, CAST(NULL AS BIGINT) AS line_id
FROM master WHERE review_stars IS NOT NULL
UNION ALL
SELECT u::INTEGER, v::INTEGER, r, 'submission', batch_id * 1000000 + line_no
FROM checked WHERE reason IS NULL
"""

SUBMISSION_REJECTS_BY_REASON_SQL = f"""
WITH {_LINES_CTE}
SELECT batch_id, reason, count(*) AS n_lines FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""

DAILY_SUBMISSION_COUNTS_SQL = f"""
WITH {_LINES_CTE}
SELECT CAST(submitted_at AS DATE) AS day, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected
FROM checked GROUP BY ALL
"""

LATE_SUBMISSION_REPORT_SQL = """
WITH lines AS (SELECT DISTINCT batch_id, line_no, submitted_at FROM rating_log),
batches AS (SELECT batch_id, max(submitted_at) AS batch_max FROM lines GROUP BY batch_id),
horizons AS (
  SELECT batch_id, max(batch_max) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    AS horizon
  FROM batches
)
SELECT l.batch_id, count(*) AS n_lines,
  count(*) FILTER (WHERE l.submitted_at < h.horizon) AS n_late,
  coalesce(max(CASE WHEN l.submitted_at < h.horizon
                    THEN CAST(floor((epoch_us(h.horizon) - epoch_us(l.submitted_at)) / 1000000) AS BIGINT) END),
           0) AS max_lateness_seconds
FROM lines l JOIN horizons h ON l.batch_id = h.batch_id
GROUP BY l.batch_id
"""

SUBMISSION_KEY_CHECK_SQL = f"""
WITH {sql_text.ACTIVE_USERS_CTE}, {sql_text.RESTAURANTS_CTE}, {_LINES_CTE}
SELECT batch_id, line_no, u::INTEGER AS "user", v::INTEGER AS item,
  EXISTS (SELECT 1 FROM active_users a WHERE a.user_id_hash = u) AS user_known,
  EXISTS (SELECT 1 FROM restaurants x WHERE x.restaurant_id_hash = v) AS item_known
FROM checked WHERE reason IS NULL
"""

REVIEWER_RATING_PROFILE_SQL = f"""
WITH {sql_text.CURATED_CTES}, {_LINES_CTE},
training AS (
  SELECT user_id_hash AS "user", CAST(review_stars AS DOUBLE) AS rating, 'review' AS origin
  FROM master WHERE review_stars IS NOT NULL
  UNION ALL
  SELECT u::INTEGER, r, 'submission' FROM checked WHERE reason IS NULL
)
SELECT "user", count(*) FILTER (WHERE origin = 'review') AS n_reviews,
       count(*) FILTER (WHERE origin = 'submission') AS n_submissions, avg(rating) AS mean_rating
FROM training GROUP BY "user"
"""

RATINGS_TABLE_SQL = f"""
WITH {_LINES_CTE}
SELECT batch_id, line_no, u::INTEGER AS "user", v::INTEGER AS item, r AS rating FROM checked WHERE reason IS NULL
"""

FORM_RATINGS_SQL = f"""
WITH {_LINES_CTE}
SELECT u::INTEGER AS "user", v::INTEGER AS item, r AS rating FROM checked WHERE reason IS NULL
"""

REQUESTS_TABLE_SQL = f"""
WITH {sql_text.VALID_SEARCHES_CTE}
SELECT v.request_id, v."user", v.zipcode, s.submitted_at
FROM valid_searches v JOIN (SELECT DISTINCT request_id, submitted_at FROM search_log) s USING (request_id)
"""

SEARCH_REJECTS_BY_REASON_SQL = """
WITH requests AS (SELECT DISTINCT request_id, user_ref, zipcode, batch_id FROM search_log),
checked AS (
  SELECT batch_id,
    CASE WHEN NOT coalesce(regexp_full_match(trim(user_ref, ' '), '-?[0-9]+')
                   AND TRY_CAST(trim(user_ref, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
           THEN 'bad_user'
         WHEN NOT coalesce(length(trim(zipcode, ' ')) > 0, false) THEN 'empty_zip' END AS reason
  FROM requests
)
SELECT batch_id, reason, count(*) AS n_requests FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""
