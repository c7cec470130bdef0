"""Declared schemas of every table the jobs read or write.

Nothing is inferred: postal codes stay text (leading zeros kept), hashed
keys are 32-bit integers and profile counters are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, F32 = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.FloatType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COMPLIMENT_COUNTERS = (
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
)

# Raw inputs. Fields the jobs never use (hours, attributes, friends, ...)
# are left out, so readers skip them.
RAW_VENUE = _struct(
    ("business_id", S),
    ("name", S),
    ("address", S),
    ("city", S),
    ("state", S),
    ("postal_code", S),
    ("latitude", D),
    ("longitude", D),
    ("stars", D),
    ("review_count", L),
    ("categories", S),
)

RAW_REVIEWER = _struct(
    ("user_id", S),
    ("name", S),
    ("review_count", L),
    ("useful", L),
    ("funny", L),
    ("cool", L),
    *[(c, L) for c in COMPLIMENT_COUNTERS],
)

# Delivered profiles are parsed without the lists of friends, which only the table is read for.
REVIEWER_TABLE = _struct(*[(f.name, f.dataType) for f in RAW_REVIEWER.fields], ("friends", S))

RAW_REVIEW = _struct(
    ("review_id", S),
    ("user_id", S),
    ("business_id", S),
    ("stars", D),
    ("useful", L),
    ("funny", L),
    ("cool", L),
    ("text", S),
    ("date", S),
)

# A checked line of the rating form's own file, with the text it came from.
FORM_LINE = _struct(
    ("line", S),
    ("user", I),
    ("item", I),
    ("rating", D),
    ("reason", S),
    ("status", S),
)

# Curated tables.
RESTAURANT = _struct(
    ("business_id", S),
    ("restaurant_name", S),
    ("address", S),
    ("latitude", D),
    ("longitude", D),
    ("postal_code", S),
    ("review_count", L),
    ("restaurant_rating", D),
    ("cuisines", S),
    ("restaurant_id_hash", I),
)

MASTER = _struct(
    ("user_id", S),
    ("user_id_hash", I),
    ("business_id", S),
    ("restaurant_id_hash", I),
    ("review_id", S),
    ("review_stars", F32),
    ("longitude", D),
    ("latitude", D),
    ("postal_code", S),
    ("review_count", L),
    ("restaurant_rating", D),
    ("cuisines", S),
    ("user_name", S),
    ("restaurant_name", S),
    ("address", S),
)

# A recommendation row as exported for the map report.
RECOMMENDATION = _struct(
    ("restaurant_id_hash", I),
    ("rating", D),
    ("business_id", S),
    ("restaurant_name", S),
    ("address", S),
    ("latitude", D),
    ("longitude", D),
    ("postal_code", S),
    ("review_count", L),
    ("restaurant_rating", D),
    ("cuisines", S),
)

# Submission logs as stored in the project's Parquet tables.
RATING_LOG = T.StructType(
    [
        T.StructField("batch_id", L, True),
        T.StructField("line_no", I, True),
        T.StructField("user_ref", S, True),
        T.StructField("venue_ref", S, True),
        T.StructField("rating", S, True),
        T.StructField("submitted_at", T.TimestampType(), True),
    ]
)

SEARCH_LOG = T.StructType(
    [
        T.StructField("request_id", L, True),
        T.StructField("user_ref", S, True),
        T.StructField("zipcode", S, True),
        T.StructField("batch_id", L, True),
        T.StructField("submitted_at", T.TimestampType(), True),
    ]
)

# Delivered submission files: headerless CSV, every field read as text.
# The delivery batch is the ``batch_id=<n>`` folder the file sits in.
RATING_FILE = _struct(
    ("line_no", S),
    ("user_ref", S),
    ("venue_ref", S),
    ("rating", S),
    ("submitted_at", S),
    ("batch_id", L),
)

SEARCH_FILE = _struct(
    ("request_id", S),
    ("user_ref", S),
    ("zipcode", S),
    ("submitted_at", S),
    ("batch_id", L),
)

FACTORS = T.StructType(
    [
        T.StructField("id", I, True),
        T.StructField("features", T.ArrayType(F32, True), True),
    ]
)

RETAIL_ORDER = T.StructType(
    [
        T.StructField("row_id", L, True),
        T.StructField("order_id", S, True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("ship_date", T.DateType(), True),
        T.StructField("ship_mode", S, True),
        T.StructField("customer_id", S, True),
        T.StructField("customer_name", S, True),
        T.StructField("segment", S, True),
        T.StructField("country", S, True),
        T.StructField("city", S, True),
        T.StructField("state", S, True),
        T.StructField("postal_code", I, True),
        T.StructField("region", S, True),
        T.StructField("product_id", S, True),
        T.StructField("category", S, True),
        T.StructField("sub_category", S, True),
        T.StructField("product_name", S, True),
        T.StructField("sales", D, True),
        T.StructField("quantity", I, True),
        T.StructField("discount", D, True),
        T.StructField("profit", D, True),
    ]
)

PRODUCT_MAKER = _struct(("product_name", S), ("manufacturer", S))
ZIP_PLACE = _struct(("postal_code", S), ("city", S), ("state", S))

# Parquet input tables by name.
TABLES = {
    "venues": RAW_VENUE,
    "reviewers": REVIEWER_TABLE,
    "reviews": RAW_REVIEW,
    "rating_log": RATING_LOG,
    "search_log": SEARCH_LOG,
    "user_factors": FACTORS,
    "venue_factors": FACTORS,
    "retail_orders": RETAIL_ORDER,
    "product_makers": PRODUCT_MAKER,
    "zip_places": ZIP_PLACE,
}
