"""Storage layouts of the curated review table.

* Bracketed text lines, the hand-off format other tools read.
* Parquet partitioned by postal code, so per-zip lists read only their
  zip's files. Spark stores a null partition value and an empty one alike,
  so the partition column is a prefixed copy of the code (``zip-`` + code,
  null stays null) while the code itself stays an ordinary column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast import schemas
from forkcast.plans import sql_text
from forkcast.plans.inputs import curated
from forkcast.session import run_folder
from forkcast.sources import text_lines

ZIP_PART = "zip_part"
ZIP_PREFIX = "zip-"


def master_text_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the review master as bracketed text lines; returns each written
    line with the review_id it came from."""
    out_dir = out_dir or run_folder(spark, "master-text")
    text_lines.write_lines(curated(spark, tables_dir).master, out_dir)
    lines = spark.read.text(out_dir).select(F.col("value").alias("line"))
    review_id = F.get(F.split(F.expr("substring(line, 2, length(line) - 2)"), ",", -1), 4)
    return lines.select(review_id.alias("review_id"), "line")


def write_by_zip(master: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store reviews partitioned by postal code. Rows of one code are brought
    together first, so it gets few files; adaptive execution spreads a code
    with very many reviews over several tasks."""
    part = F.concat(F.lit(ZIP_PREFIX), F.col("postal_code"))
    master.withColumn(ZIP_PART, part).hint("rebalance", ZIP_PART).write.mode(mode).partitionBy(ZIP_PART).parquet(path)


def read_by_zip(spark: SparkSession, path: str, zip_code: str | None = None) -> DataFrame:
    """Read the partitioned table under the declared schema; with
    ``zip_code`` only that zip's partition is read."""
    schema = T.StructType(list(schemas.MASTER.fields) + [T.StructField(ZIP_PART, T.StringType(), True)])
    df = spark.read.schema(schema).parquet(path)
    if zip_code is not None:
        df = df.where(F.col(ZIP_PART) == F.lit(ZIP_PREFIX + zip_code))
    return df.drop(ZIP_PART)


def master_by_zip_layout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the review master partitioned by postal code, read it back and
    count rows per code (null and empty string are separate codes)."""
    out_dir = out_dir or run_folder(spark, "master-by-zip")
    write_by_zip(curated(spark, tables_dir).master, out_dir)
    return read_by_zip(spark, out_dir).groupBy("postal_code").agg(F.count(F.lit(1)).alias("n_rows"))


# Result SQL (DuckDB dialect): each query's result stated over the input tables, run by the tests.
MASTER_BY_ZIP_LAYOUT_SQL = f"""
WITH {sql_text.CURATED_CTES}
SELECT postal_code, count(*) AS n_rows FROM master GROUP BY postal_code
"""

READ_RAW_VENUE_JSON_SQL = """
SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, categories
FROM venues
"""

_FIELDS = (
    "user_id, user_id_hash, business_id, restaurant_id_hash, review_id, review_stars, longitude, latitude, "
    "postal_code, review_count, restaurant_rating, cuisines, user_name, restaurant_name, address"
).split(", ")

MASTER_TEXT_EXPORT_SQL = f"""
WITH {sql_text.CURATED_CTES}
SELECT review_id,
       '[' || concat_ws(',', {", ".join(f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in _FIELDS)}) || ']' AS line
FROM master
"""
