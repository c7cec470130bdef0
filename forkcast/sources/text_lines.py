"""The bracketed text hand-off format of the review master table.

A line is ``[`` + the fields in column order joined by ``,`` + ``]``. Null
is written as ``null`` and numbers in Spark's shortest round-trip form
(``5.0``, ``-115.1723456``). Text is written as is: curated names and
addresses hold no commas. Reading strips the first and last character,
splits on every comma (empty fields kept), maps ``null`` to null and casts
the numeric fields; a line with the wrong number of fields or a number that
does not cast is set aside with the raw line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast import schemas

NULL_TEXT = "null"


def to_line(df: DataFrame, schema: T.StructType = schemas.MASTER) -> Column:
    fields = [F.coalesce(F.col(f.name).cast("string"), F.lit(NULL_TEXT)) for f in schema.fields]
    return F.concat(F.lit("["), F.concat_ws(",", *fields), F.lit("]"))


def export_lines(df: DataFrame, schema: T.StructType = schemas.MASTER) -> DataFrame:
    """One ``line`` per row."""
    return df.select(to_line(df, schema).alias("line"))


def write_lines(df: DataFrame, path: str, schema: T.StructType = schemas.MASTER, mode: str = "errorifexists") -> None:
    export_lines(df, schema).write.mode(mode).text(path)


def parse_lines(lines: DataFrame, schema: T.StructType = schemas.MASTER) -> DataFrame:
    """Parse a ``value`` text column. Adds every schema field plus
    ``_line`` (the raw text) and ``_problem`` (null for a good line)."""
    inner = F.expr("substring(value, 2, length(value) - 2)")
    parts = F.split(inner, ",", -1)
    n = len(schema.fields)
    cols = []
    bad_number = F.lit(False)
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        text = F.when(raw != NULL_TEXT, raw)
        if isinstance(field.dataType, T.StringType):
            value = text
        else:
            value = text.try_cast(field.dataType)
            bad_number = bad_number | (text.isNotNull() & value.isNull())
        cols.append(value.alias(field.name))
    problem = (
        F.when(F.length("value") < 2, F.lit("too short"))
        .when(F.size(parts) != n, F.lit("field count"))
        .when(bad_number, F.lit("bad number"))
    )
    return lines.select(*cols, F.col("value").alias("_line"), problem.alias("_problem"))


def read_lines(spark: SparkSession, path: str, schema: T.StructType = schemas.MASTER) -> tuple[DataFrame, DataFrame]:
    """Read bracketed text files: (typed rows, quarantined lines with reason)."""
    parsed = parse_lines(spark.read.text(path), schema)
    good = parsed.where(F.col("_problem").isNull()).select(*[f.name for f in schema.fields])
    bad = parsed.where(F.col("_problem").isNotNull()).select(
        F.col("_line").alias("line"), F.col("_problem").alias("problem")
    )
    return good, bad
