"""Result SQL fragments (DuckDB dialect) that state the curated tables.

The query modules build their result SQL from these fragments; tests run
it in DuckDB over the same Parquet tables and compare with the Spark jobs.
The cuisine rules and venue terms come from :mod:`forkcast.functions.cuisine`
so both sides use one list.
"""

from __future__ import annotations

from forkcast.functions.cuisine import CITY_TERM, CUISINE_RULES, EXCLUDED_TERMS, FOOD_TERMS, OTHER_LABEL


def hash32(col: str) -> str:
    """The signed 32-bit ``31*h + c`` string hash of an ASCII/BMP column."""
    folded = (
        f"list_reduce(list_prepend(0::BIGINT, list_transform(string_split({col}, ''), "
        f"lambda c: unicode(c)::BIGINT)), lambda acc, u: (acc * 31 + u) % 4294967296)"
    )
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL WHEN {col} = '' THEN 0 "
        f"WHEN {folded} >= 2147483648 THEN {folded} - 4294967296 ELSE {folded} END)::INTEGER"
    )


def _any(col: str, terms) -> str:
    return "(" + " OR ".join(f"contains({col}, '{t}')" for t in terms) + ")"


def food_venue(col: str = "categories") -> str:
    lowered = f"lower({col})"
    return f"({_any(lowered, FOOD_TERMS)} AND NOT {_any(lowered, EXCLUDED_TERMS)})"


def cuisine_case(col: str = "categories") -> str:
    lowered = f"lower({col})"
    whens = " ".join(f"WHEN {_any(lowered, terms)} THEN '{label}'" for label, terms in CUISINE_RULES)
    return f"(CASE {whens} ELSE '{OTHER_LABEL}' END)"


ACTIVE_USERS_CTE = f"""
active_users AS (
  SELECT DISTINCT user_id, replace(name, ',', ';') AS user_name, {hash32('user_id')} AS user_id_hash
  FROM reviewers WHERE review_count > 4
)"""

RESTAURANTS_CTE = f"""
restaurants AS (
  SELECT business_id, replace(name, ',', ';') AS restaurant_name, replace(address, ',', ';') AS address,
         latitude, longitude, postal_code, review_count, stars AS restaurant_rating,
         {cuisine_case()} AS cuisines, {hash32('business_id')} AS restaurant_id_hash
  FROM venues
  WHERE business_id IS NOT NULL AND {food_venue()} AND contains(lower(city), '{CITY_TERM}')
)"""

MASTER_CTE = """
clean_reviews AS (
  SELECT DISTINCT review_id, user_id, business_id, stars
  FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
),
master AS (
  SELECT u.user_id, u.user_id_hash, r.business_id, r.restaurant_id_hash, v.review_id,
         CAST(v.stars AS FLOAT) AS review_stars, r.longitude, r.latitude, r.postal_code, r.review_count,
         r.restaurant_rating, r.cuisines, u.user_name, r.restaurant_name, r.address
  FROM clean_reviews v
  JOIN restaurants r ON v.business_id = r.business_id
  JOIN active_users u ON v.user_id = u.user_id
)"""

# WITH-clause body defining active_users, restaurants, clean_reviews, master.
CURATED_CTES = ",".join([ACTIVE_USERS_CTE, RESTAURANTS_CTE, MASTER_CTE])

# Valid searches: user ref valid and zip non-empty, one row per request.
VALID_SEARCHES_CTE = """
valid_searches AS (
  SELECT DISTINCT request_id, CAST(trim(user_ref, ' ') AS BIGINT)::INTEGER AS "user", trim(zipcode, ' ') AS zipcode
  FROM search_log
  WHERE regexp_full_match(trim(user_ref, ' '), '-?[0-9]+')
    AND TRY_CAST(trim(user_ref, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
    AND length(trim(zipcode, ' ')) > 0
)"""
