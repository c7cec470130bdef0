"""Sales measures of the report workbook's sample sales source.

Ordinary table operations: ratios of sums, a name-to-group mapping, fixed
width bins, a top-n filter and drill-down subtotals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.operators.sizing import broadcast_if_small

DEFAULT_BIN_WIDTH = 200
BIN_WIDTHS = (50, 100, 150, 200)
DEFAULT_TOP_CUSTOMERS = 5
TOP_CUSTOMER_CHOICES = (5, 10, 15, 20)

GEO_PATH = ("country", "state", "city", "postal_code")
PRODUCT_PATH = ("category", "sub_category", "manufacturer", "product_name")


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(num, F.when(den != 0, den))


def profit_ratio(sales: DataFrame, keys) -> DataFrame:
    sums = sales.groupBy(*keys).agg(F.sum("sales").alias("sales_sum"), F.sum("profit").alias("profit_sum"))
    return sums.withColumn("profit_ratio", ratio(F.col("profit_sum"), F.col("sales_sum")))


def with_manufacturer(sales: DataFrame, makers: DataFrame) -> DataFrame:
    """Label rows with their product's manufacturer group; names missing from
    the mapping keep their own name. The mapping is a fixed lookup (about
    two thousand names), broadcast after its size check."""
    mapping = makers.select("product_name", "manufacturer")
    joined = sales.join(broadcast_if_small(mapping), "product_name", "left")
    return joined.withColumn("manufacturer", F.coalesce(F.col("manufacturer"), F.col("product_name")))


def profit_bins(sales: DataFrame, width: int = DEFAULT_BIN_WIDTH) -> DataFrame:
    """Histogram of row profit in bins of ``width`` starting at 0."""
    if width not in BIN_WIDTHS:
        raise ValueError(f"bin width must be one of {BIN_WIDTHS}")
    binned = sales.withColumn("profit_bin", (F.floor(F.col("profit") / width) * width).cast("double"))
    return binned.groupBy("profit_bin").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("sales").alias("sales_sum")
    )


def top_customers(sales: DataFrame, n: int = DEFAULT_TOP_CUSTOMERS) -> DataFrame:
    """The ``n`` customer names with the largest summed profit (ties by name)."""
    if n not in TOP_CUSTOMER_CHOICES:
        raise ValueError(f"n must be one of {TOP_CUSTOMER_CHOICES}")
    sums = sales.groupBy("customer_name").agg(F.sum("profit").alias("profit_sum"))
    order = (F.desc("profit_sum"), F.asc("customer_name"))
    top = sums.orderBy(*order).limit(n)
    # At most n rows remain; numbering them in one partition is free.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer_name", "profit_sum")


def top_customer_rows(sales: DataFrame, n: int = DEFAULT_TOP_CUSTOMERS) -> DataFrame:
    """Detail rows of the top ``n`` customers (a semi-join with n names)."""
    names = top_customers(sales, n).select("customer_name")
    return sales.join(F.broadcast(names), "customer_name", "left_semi").select(
        "row_id", "customer_name", "sales", "profit"
    )


def drill_rollup(sales: DataFrame, path) -> DataFrame:
    """Subtotals for every prefix of ``path``: level 0 groups by the whole
    path, level len(path) is the grand total; columns not grouped are null."""
    rolled = sales.rollup(*path).agg(
        F.sum("sales").alias("sales_sum"),
        F.sum("profit").alias("profit_sum"),
        F.count(F.lit(1)).alias("n_rows"),
        F.grouping_id().alias("gid"),
    )
    return rolled.select(
        F.bit_count("gid").cast("int").alias("level"), *path, "sales_sum", "profit_sum", "n_rows"
    )


def sales_by_year(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.year("order_date").alias("year")).agg(
        F.avg("discount").alias("avg_discount"),
        F.sum("sales").alias("sales_sum"),
        F.sum("profit").alias("profit_sum"),
        F.sum("quantity").cast("bigint").alias("quantity_sum"),
        F.count(F.lit(1)).alias("n_rows"),
    )
