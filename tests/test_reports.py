"""Map report and sales measures against result SQL."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from forkcast.operators import maps, sales
from forkcast.plans import reports as jobs
from tests.conftest import assert_same_rows

CASES = [
    ("map_points", jobs.map_points, jobs.MAP_POINTS_SQL),
    ("map_viewport", jobs.map_viewport, jobs.MAP_VIEWPORT_SQL),
    ("rating_color_scale", jobs.rating_color_scale, jobs.RATING_COLOR_SCALE_SQL),
    ("report_measures", jobs.report_measures, jobs.REPORT_MEASURES_SQL),
    ("report_city_filter", jobs.report_city_filter, jobs.REPORT_CITY_FILTER_SQL),
    ("recommendation_map_report", jobs.recommendation_map_report, jobs.RECOMMENDATION_MAP_REPORT_SQL),
    ("profit_ratio", jobs.profit_ratio, jobs.PROFIT_RATIO_SQL),
    ("product_groups", jobs.product_groups, jobs.PRODUCT_GROUPS_SQL),
    ("profit_bins", jobs.profit_bins, jobs.PROFIT_BINS_SQL),
    ("top_customers", jobs.top_customers, jobs.TOP_CUSTOMERS_SQL),
    ("top_customer_rows", jobs.top_customer_rows, jobs.TOP_CUSTOMER_ROWS_SQL),
    ("geo_drill_rollup", jobs.geo_drill_rollup, jobs.GEO_DRILL_ROLLUP_SQL),
    ("product_drill_rollup", jobs.product_drill_rollup, jobs.PRODUCT_DRILL_ROLLUP_SQL),
    ("sales_by_year", jobs.sales_by_year, jobs.SALES_BY_YEAR_SQL),
    ("manufacturer_profit_ratio", jobs.manufacturer_profit_ratio, jobs.MANUFACTURER_PROFIT_RATIO_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, tables_dir, duck, name, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


def test_attributes_and_scale_edges(spark):
    # Made-up recommendation rows: a shared point with two names, a null
    # name, and rows without coordinates or rating.
    recs = spark.createDataFrame(
        [
            (36.1, -115.1, 4.0, "A", "Cafe"),
            (36.1, -115.1, 4.0, "B", "Cafe"),
            (36.2, -115.2, 2.0, None, None),
            (None, None, None, "C", "Thai"),
            (None, None, None, "C", None),
        ],
        "latitude double, longitude double, rating double, restaurant_name string, cuisines string",
    )
    points = {(p.latitude, p.rating): p for p in maps.map_points(recs).collect()}
    assert points[(36.1, 4.0)].restaurant_name == "*" and points[(36.1, 4.0)].cuisines == "Cafe"
    assert points[(36.2, 2.0)].restaurant_name is None
    assert points[(None, None)].n_records == 2 and points[(None, None)].cuisines == "Thai"
    scaled = {(r.latitude, r.rating): r.rating_scaled for r in maps.with_color_scale(maps.map_points(recs)).collect()}
    assert scaled[(36.1, 4.0)] == 1.0 and scaled[(36.2, 2.0)] == 0.0 and scaled[(None, None)] is None
    flat = maps.with_color_scale(maps.map_points(recs.where(F.col("rating") == 4.0))).collect()
    assert all(r.rating_scaled is None for r in flat)


def test_sales_measures_of_known_rows(spark):
    """Made-up sales: no sales at all, a small loss, a missing postal code, two
    customers with equal profit and a product without a manufacturer."""
    rows = spark.createDataFrame(
        [
            ("Ann", "pen", "West", "07190", 0.0, -1.0, 0.5, 1, datetime.date(2019, 12, 31)),
            ("Ann", "pen", "East", None, 100.0, 201.0, 0.0, 2, datetime.date(2020, 1, 1)),
            ("Bob", "ink", "East", "07190", 300.0, 200.0, 0.25, 3, datetime.date(2020, 12, 31)),
        ],
        "customer_name string, product_name string, region string, postal_code string, sales double, profit double,"
        " discount double, quantity int, order_date date",
    )
    ratios = {r.region: r.profit_ratio for r in sales.profit_ratio(rows, ["region"]).collect()}
    assert ratios == {"West": None, "East": 401 / 400}
    makers = spark.createDataFrame([("pen", "Acme")], "product_name string, manufacturer string")
    assert {(r.product_name, r.manufacturer) for r in sales.with_manufacturer(rows, makers).collect()} == {("pen", "Acme"), ("ink", "ink")}
    assert sorted(tuple(r) for r in sales.profit_bins(rows, 200).collect()) == [(-200.0, 1, 0.0), (200.0, 2, 400.0)]
    assert [tuple(r) for r in sales.top_customers(rows, 5).orderBy("rank").collect()] == [(1, "Ann", 200.0), (2, "Bob", 200.0)]
    levels = {(r.level, r.region, r.postal_code, r.n_rows) for r in sales.drill_rollup(rows, ("region", "postal_code")).collect()}
    assert levels == {
        (0, "West", "07190", 1), (0, "East", None, 1), (0, "East", "07190", 1),
        (1, "West", None, 1), (1, "East", None, 2), (2, None, None, 3),
    }
    years = [tuple(r) for r in sales.sales_by_year(rows).orderBy("year").collect()]
    assert years == [(2019, 0.5, 0.0, -1.0, 1, 1), (2020, 0.125, 400.0, 401.0, 5, 2)]
