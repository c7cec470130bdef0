"""Report jobs: map data from recommendations and the workbook's sales
measures. Each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast import schemas
from forkcast.operators import maps, sales
from forkcast.plans import sql_text
from forkcast.plans.model import recommend_first_search, recommendation_rows
from forkcast.session import run_folder, store
from forkcast.sources import csv_files
from forkcast.sources.tables import read_table

DEFAULT_CITY = "Las Vegas"


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One map point per location and score of every request's recommendations."""
    return maps.map_points(recommendation_rows(spark, tables_dir))


def map_viewport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map points inside the fixed Las Vegas viewport with web-map coordinates."""
    points = maps.in_viewport(maps.map_points(recommendation_rows(spark, tables_dir)))
    return points.select("latitude", "longitude", "rating", "n_records", "x", "y")


def rating_color_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each map point's score on a 0-to-1 colour scale."""
    # The scale's bounds are read from the points too, so they are stored.
    points = maps.with_color_scale(store(maps.map_points(recommendation_rows(spark, tables_dir)), "map-points"))
    return points.select("latitude", "longitude", "rating", "rating_scaled")


def report_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default report measures of the recommendation rows per cuisine."""
    return maps.report_measures(recommendation_rows(spark, tables_dir))


def report_city_filter(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Recommendation rows in one city, linked through postal codes."""
    recs = recommendation_rows(spark, tables_dir)
    kept = maps.in_city(recs, read_table(spark, tables_dir, "zip_places"), city)
    return kept.select("restaurant_id_hash", "rating", "business_id", "postal_code")


def recommendation_map_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report job: export the recommendation rows as one CSV file with a
    header, read it back under the declared schema, and produce the
    viewport's map points with labels and colour scale."""
    out_dir = out_dir or run_folder(spark, "map-report")
    csv_files.write_csv(recommendation_rows(spark, tables_dir), f"{out_dir}/recommendations", single_file=True)
    recs = csv_files.read_csv(spark, f"{out_dir}/recommendations", schemas.RECOMMENDATION)
    return report_from_rows(recs)


def report_from_rows(recs: DataFrame) -> DataFrame:
    points = maps.with_color_scale(store(maps.in_viewport(maps.map_points(recs)), "map-points"))
    return points.select(
        "latitude", "longitude", "rating", "n_records", "x", "y", "restaurant_name", "cuisines", "rating_scaled"
    )


def recommendations_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the serving job's rows as CSV with a header and read them back."""
    out_dir = out_dir or run_folder(spark, "csv-roundtrip")
    rows = recommend_first_search(spark, tables_dir, f"{out_dir}/serving")
    csv_files.write_csv(rows, f"{out_dir}/export", single_file=True)
    return csv_files.read_csv(spark, f"{out_dir}/export", schemas.RECOMMENDATION)


def _retail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_orders")


def profit_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit ratio per region and product category."""
    return sales.profit_ratio(_retail(spark, tables_dir), ("region", "category"))


def product_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales row with its manufacturer group."""
    labelled = sales.with_manufacturer(_retail(spark, tables_dir), read_table(spark, tables_dir, "product_makers"))
    return labelled.select("row_id", "product_name", "manufacturer")


def profit_bins(spark: SparkSession, tables_dir: str, width: int = sales.DEFAULT_BIN_WIDTH) -> DataFrame:
    """Histogram of row profit in fixed-width bins from zero."""
    return sales.profit_bins(_retail(spark, tables_dir), width)


def top_customers(spark: SparkSession, tables_dir: str, n: int = sales.DEFAULT_TOP_CUSTOMERS) -> DataFrame:
    """Customers with the highest total profit."""
    return sales.top_customers(_retail(spark, tables_dir), n)


def top_customer_rows(spark: SparkSession, tables_dir: str, n: int = sales.DEFAULT_TOP_CUSTOMERS) -> DataFrame:
    """Sales rows of the top-profit customers."""
    return sales.top_customer_rows(_retail(spark, tables_dir), n)


def geo_drill_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtotals down country, state, city, postal code."""
    return sales.drill_rollup(_retail(spark, tables_dir), sales.GEO_PATH)


def product_drill_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtotals down category, sub-category, manufacturer, product."""
    labelled = sales.with_manufacturer(_retail(spark, tables_dir), read_table(spark, tables_dir, "product_makers"))
    return sales.drill_rollup(labelled, sales.PRODUCT_PATH)


def sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly sales measures."""
    return sales.sales_by_year(_retail(spark, tables_dir))


def manufacturer_profit_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit ratio and row count per manufacturer group."""
    labelled = sales.with_manufacturer(_retail(spark, tables_dir), read_table(spark, tables_dir, "product_makers"))
    sums = labelled.groupBy("manufacturer").agg(
        F.sum("sales").alias("sales_sum"), F.sum("profit").alias("profit_sum"), F.count(F.lit(1)).alias("n_rows")
    )
    return sums.select(
        "manufacturer", "sales_sum", "profit_sum", sales.ratio(F.col("profit_sum"), F.col("sales_sum")).alias("profit_ratio"), "n_rows"
    )


# Result SQL (DuckDB dialect): each query's result stated over the input tables, run by the tests.
PROFIT_RATIO_SQL = """
SELECT region, category, sum(sales) AS sales_sum, sum(profit) AS profit_sum,
       sum(profit) / nullif(sum(sales), 0) AS profit_ratio
FROM retail_orders GROUP BY region, category
"""

_LABELLED = """
labelled AS (
  SELECT o.*, coalesce(m.manufacturer, o.product_name) AS manufacturer
  FROM retail_orders o LEFT JOIN product_makers m ON m.product_name = o.product_name
)"""

PRODUCT_GROUPS_SQL = f"WITH {_LABELLED} SELECT row_id, product_name, manufacturer FROM labelled"

PROFIT_BINS_SQL = """
SELECT CAST(floor(profit / 200) * 200 AS DOUBLE) AS profit_bin, count(*) AS n_rows, sum(sales) AS sales_sum
FROM retail_orders GROUP BY ALL
"""

TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY profit_sum DESC, customer_name) AS INTEGER) AS rank, customer_name, profit_sum
FROM (SELECT customer_name, sum(profit) AS profit_sum FROM retail_orders GROUP BY customer_name)
QUALIFY rank <= 5
"""

TOP_CUSTOMER_ROWS_SQL = f"""
WITH top AS ({TOP_CUSTOMERS_SQL})
SELECT row_id, customer_name, sales, profit FROM retail_orders WHERE customer_name IN (SELECT customer_name FROM top)
"""

_ROLLUP = """
SELECT CAST(bit_count(CAST(grouping({a}, {b}, {c}, {d}) AS INTEGER)) AS INTEGER) AS level, {a}, {b}, {c}, {d},
       sum(sales) AS sales_sum, sum(profit) AS profit_sum, count(*) AS n_rows
FROM {src} GROUP BY ROLLUP ({a}, {b}, {c}, {d})
"""

GEO_DRILL_ROLLUP_SQL = _ROLLUP.format(a="country", b="state", c="city", d="postal_code", src="retail_orders")

PRODUCT_DRILL_ROLLUP_SQL = f"WITH {_LABELLED} " + _ROLLUP.format(
    a="category", b="sub_category", c="manufacturer", d="product_name", src="labelled"
)

SALES_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, avg(discount) AS avg_discount, sum(sales) AS sales_sum,
       sum(profit) AS profit_sum, CAST(sum(quantity) AS BIGINT) AS quantity_sum, count(*) AS n_rows
FROM retail_orders GROUP BY ALL
"""

MANUFACTURER_PROFIT_RATIO_SQL = f"""
WITH {_LABELLED}
SELECT manufacturer, sum(sales) AS sales_sum, sum(profit) AS profit_sum,
       sum(profit) / nullif(sum(sales), 0) AS profit_ratio, count(*) AS n_rows
FROM labelled GROUP BY manufacturer
"""

_FACTOR_CTES = """
uf AS (SELECT id, any_value(features) AS features FROM user_factors GROUP BY id HAVING count(*) = 1),
vf AS (SELECT id, any_value(features) AS features FROM venue_factors GROUP BY id HAVING count(*) = 1),
valid_users AS (
  SELECT DISTINCT request_id, CAST(trim(user_ref, ' ') AS BIGINT)::INTEGER AS "user"
  FROM search_log
  WHERE regexp_full_match(trim(user_ref, ' '), '-?[0-9]+')
    AND TRY_CAST(trim(user_ref, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
),
scored AS (
  SELECT u.id AS "user", v.id AS item,
         round(list_reduce(list_prepend(0::DOUBLE, list_transform(range(1, len(u.features) + 1),
           lambda i: u.features[i]::DOUBLE * v.features[i]::DOUBLE)), lambda x, y: x + y), 6) AS score
  FROM (SELECT DISTINCT "user" FROM valid_users) s JOIN uf u ON u.id = s."user" CROSS JOIN vf v
),
top AS (
  SELECT "user", row_number() OVER (PARTITION BY "user" ORDER BY score DESC, item) AS rank, item, score
  FROM scored QUALIFY rank <= 10
)"""

_RECS_CTE = f"""{sql_text.RESTAURANTS_CTE}, {_FACTOR_CTES},
recs AS (
  SELECT t.item AS restaurant_id_hash, t.score AS rating, r.business_id, r.restaurant_name, r.address,
         r.latitude, r.longitude, r.postal_code, r.review_count, r.restaurant_rating, r.cuisines
  FROM valid_users s JOIN top t ON t."user" = s."user" JOIN restaurants r ON r.restaurant_id_hash = t.item
)"""

_POINTS = """
points AS (
  SELECT latitude, longitude, rating, count(*) AS n_records,
    CASE WHEN min(restaurant_name) IS NULL THEN NULL WHEN min(restaurant_name) = max(restaurant_name)
         THEN min(restaurant_name) ELSE '*' END AS restaurant_name,
    CASE WHEN min(cuisines) IS NULL THEN NULL WHEN min(cuisines) = max(cuisines)
         THEN min(cuisines) ELSE '*' END AS cuisines
  FROM recs GROUP BY latitude, longitude, rating
)"""

_VIEWPORT = """
viewport AS (
  SELECT *, 6378137 * radians(longitude) AS x, 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y
  FROM points
  WHERE longitude BETWEEN -115.523 AND -114.932 AND latitude BETWEEN 35.970 AND 36.297
)"""

MAP_POINTS_SQL = f"WITH {_RECS_CTE}, {_POINTS} SELECT * FROM points"

MAP_VIEWPORT_SQL = f"""
WITH {_RECS_CTE}, {_POINTS}, {_VIEWPORT}
SELECT latitude, longitude, rating, n_records, x, y FROM viewport
"""

RATING_COLOR_SCALE_SQL = f"""
WITH {_RECS_CTE}, {_POINTS},
bounds AS (SELECT min(rating) AS lo, max(rating) AS hi FROM points)
SELECT latitude, longitude, rating,
       CASE WHEN hi > lo THEN (rating - lo) / (hi - lo) END AS rating_scaled
FROM points, bounds
"""

REPORT_MEASURES_SQL = f"""
WITH {_RECS_CTE}
SELECT cuisines, avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude,
       CAST(sum(review_count) AS BIGINT) AS sum_review_count, sum(restaurant_rating) AS sum_restaurant_rating,
       sum(rating) AS sum_rating, count(restaurant_name) AS n_names, count(*) AS n_records
FROM recs GROUP BY cuisines
"""

REPORT_CITY_FILTER_SQL = f"""
WITH {_RECS_CTE}
SELECT restaurant_id_hash, rating, business_id, postal_code FROM recs
WHERE postal_code IN (SELECT postal_code FROM zip_places WHERE city = '{DEFAULT_CITY}')
"""

RECOMMENDATION_MAP_REPORT_SQL = f"""
WITH {_RECS_CTE}, {_POINTS}, {_VIEWPORT},
bounds AS (SELECT min(rating) AS lo, max(rating) AS hi FROM viewport)
SELECT latitude, longitude, rating, n_records, x, y, restaurant_name, cuisines,
       CASE WHEN hi > lo THEN (rating - lo) / (hi - lo) END AS rating_scaled
FROM viewport, bounds
"""
