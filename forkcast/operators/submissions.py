"""Validation and typing of rating and search submissions.

Rating lines are keyed by ``(batch_id, line_no)`` and searches by
``request_id``; a re-delivered line is the same row, so de-duplicating on the
key keeps one. Checks never raise: every line gets either typed values or a
rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions import is_valid_rating, is_valid_ref, parse_rating, parse_ref, trim_spaces

LINE_KEY = ("batch_id", "line_no")
LINE_ID_FACTOR = 1_000_000

BAD_USER, BAD_VENUE, BAD_RATING = "bad_user", "bad_venue", "bad_rating"


def rating_reason() -> Column:
    """The first failing check of a rating line, or null when it is valid."""
    return (
        F.when(~is_valid_ref(F.col("user_ref")), F.lit(BAD_USER))
        .when(~is_valid_ref(F.col("venue_ref")), F.lit(BAD_VENUE))
        .when(~is_valid_rating(F.col("rating")), F.lit(BAD_RATING))
    )


def check_rating_lines(lines: DataFrame, dedupe: bool = True, keep_raw: bool = False) -> DataFrame:
    """One row per rating line: batch_id, line_no, user, item, rating,
    submitted_at, reason (null when valid; typed fields null when not).
    ``keep_raw`` also keeps the submitted text (user_ref, venue_ref,
    rating_text), as the quarantine stores it."""
    if dedupe:
        # Deliveries of a line are copies: a distinct over the line's fields
        # keeps one (a hash aggregate that combines map-side).
        lines = lines.select(*LINE_KEY, "user_ref", "venue_ref", "rating", "submitted_at").distinct()
    checked = lines.withColumn("reason", rating_reason())
    valid = F.col("reason").isNull()
    return checked.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("line_no").cast("int").alias("line_no"),
        F.when(valid, parse_ref(F.col("user_ref"))).alias("user"),
        F.when(valid, parse_ref(F.col("venue_ref"))).alias("item"),
        F.when(valid, parse_rating(F.col("rating"))).alias("rating"),
        "submitted_at",
        "reason",
        *([F.col("user_ref"), F.col("venue_ref"), F.col("rating").alias("rating_text")] if keep_raw else []),
    )


def check_form_lines(lines: DataFrame) -> DataFrame:
    """One row per line of the form's file: line, user, item, rating, reason
    (null when valid; typed fields null when not). Equal lines all stay."""
    reason = rating_reason()
    valid = reason.isNull()
    return lines.select(
        "line",
        F.when(valid, parse_ref(F.col("user_ref"))).alias("user"),
        F.when(valid, parse_ref(F.col("venue_ref"))).alias("item"),
        F.when(valid, parse_rating(F.col("rating"))).alias("rating"),
        reason.alias("reason"),
    )


def valid_ratings(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(*LINE_KEY, "user", "item", "rating")


def rejected_ratings(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


BAD_ZIP = "empty_zip"


def search_reason(require_zip: bool = True) -> Column:
    """The first failing check of a search request, or null when valid."""
    reason = F.when(~is_valid_ref(F.col("user_ref")), F.lit(BAD_USER))
    if require_zip:
        reason = reason.when(~F.coalesce(F.length(trim_spaces(F.col("zipcode"))) > 0, F.lit(False)), F.lit(BAD_ZIP))
    return reason


def search_rejects_by_reason(searches: DataFrame) -> DataFrame:
    """Distinct search requests set aside, per delivery batch and reason."""
    distinct = searches.select("request_id", "user_ref", "zipcode", "batch_id").distinct()
    return (
        distinct.withColumn("reason", search_reason())
        .where(F.col("reason").isNotNull())
        .groupBy("batch_id", "reason")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )


def search_is_valid(require_zip: bool = True) -> Column:
    ok = is_valid_ref(F.col("user_ref"))
    if require_zip:
        zip_text = trim_spaces(F.col("zipcode"))
        ok = ok & F.coalesce(F.length(zip_text) > 0, F.lit(False))
    return ok


def valid_searches(searches: DataFrame, require_zip: bool = True, dedupe: bool = True) -> DataFrame:
    """Distinct valid search requests: request_id, user, zipcode (trimmed
    text, leading zeros kept), submitted_at. With ``require_zip=False`` only
    the user reference is checked (personal recommendations ignore the zip)."""
    if dedupe:
        searches = searches.select("request_id", "user_ref", "zipcode", "submitted_at").distinct()
    return searches.where(search_is_valid(require_zip)).select(
        F.col("request_id").cast("bigint").alias("request_id"),
        parse_ref(F.col("user_ref")).alias("user"),
        trim_spaces(F.col("zipcode")).alias("zipcode"),
        "submitted_at",
    )


def first_search(searches: DataFrame, require_zip: bool = True) -> DataFrame:
    """The valid search with the smallest request_id (one row or none)."""
    return valid_searches(searches, require_zip).orderBy("request_id").limit(1)


def submission_training_rows(checked: DataFrame) -> DataFrame:
    """Valid submitted ratings as training rows with their line id."""
    return valid_ratings(checked).select(
        "user",
        "item",
        "rating",
        F.lit("submission").alias("origin"),
        (F.col("batch_id") * LINE_ID_FACTOR + F.col("line_no")).cast("bigint").alias("line_id"),
    )


def review_training_rows(master: DataFrame) -> DataFrame:
    """Curated review stars as training rows (null stars left out)."""
    return master.where(F.col("review_stars").isNotNull()).select(
        F.col("user_id_hash").alias("user"),
        F.col("restaurant_id_hash").alias("item"),
        F.col("review_stars").cast("double").alias("rating"),
        F.lit("review").alias("origin"),
        F.lit(None).cast("bigint").alias("line_id"),
    )


def training_ratings(master: DataFrame, checked_lines: DataFrame) -> DataFrame:
    """All ratings the model trains on, duplicates kept (UNION ALL)."""
    return review_training_rows(master).unionByName(submission_training_rows(checked_lines))


def rejects_by_reason(checked: DataFrame) -> DataFrame:
    return (
        rejected_ratings(checked)
        .groupBy("batch_id", "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_counts(checked: DataFrame) -> DataFrame:
    """Per UTC day of submitted_at: lines, valid lines and rejected lines."""
    return (
        checked.groupBy(utc_day(F.col("submitted_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("reason").isNull()).alias("n_valid"),
        )
        .withColumn("n_rejected", F.col("n_lines") - F.col("n_valid"))
    )


def late_lines_per_batch(lines: DataFrame) -> DataFrame:
    """Per delivery batch: lines, lines submitted before the latest
    submission time shown by earlier batches, and the largest such lag.

    Batches are first reduced to one row each (partial aggregation), so the
    running maximum over batches is a window over one row per batch, not
    over lines; the lines are then joined back by batch_id for the count.
    """
    distinct = lines.select(*LINE_KEY, "submitted_at").distinct()
    per_batch = distinct.groupBy("batch_id").agg(F.max("submitted_at").alias("batch_max"))
    # One row per delivery batch: the running maximum needs a global order
    # over batches, which is small next to the lines themselves.
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_batch.withColumn("horizon", F.max("batch_max").over(before)).select("batch_id", "horizon")
    joined = distinct.join(earlier, "batch_id", "inner")
    late = F.col("submitted_at") < F.col("horizon")
    lag_s = F.floor(
        (F.unix_micros(F.col("horizon")) - F.unix_micros(F.col("submitted_at"))) / F.lit(1_000_000)
    ).cast("bigint")
    return joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.max(F.when(late, lag_s)), F.lit(0).cast("bigint")).alias("max_lateness_seconds"),
    )

