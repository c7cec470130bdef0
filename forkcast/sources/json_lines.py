"""JSON-lines input with declared schemas.

Raw profiles and reviews arrive as JSON lines, one object per line. Reading
uses a declared schema, so nothing is inferred (postal codes stay text) and
fields outside the schema, nested ``hours``/``attributes`` included, are
skipped. Each field is typed by itself: a value that does not fit its type is
null and the rest of the object is kept. A line that is not one JSON object is
kept aside as a bad line instead of failing the job; blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast import schemas

BAD_LINE = "_bad_line"


def typed(text: Column, to: T.DataType) -> Column:
    """A field's text as its declared type, null where it does not fit. Whole
    numbers may be written with a fraction of zero."""
    if isinstance(to, T.LongType):
        number = text.try_cast("decimal(38,6)")
        return F.coalesce(text.try_cast(to), F.when(number == F.floor(number), number.try_cast(to)))
    return text if isinstance(to, T.StringType) else text.try_cast(to)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All lines of ``path`` under ``schema`` plus a ``_bad_line`` column that
    holds the raw text of lines that are not one object (null otherwise)."""
    as_text = T.ArrayType(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
    # With a null after it, a line that is one object makes a list of two; one
    # with anything after its object, a bracket of its own too, doesn't.
    objects = F.from_json(F.concat(F.lit("["), "value", F.lit(",null]")), as_text)
    lines = spark.read.text(path).where(F.col("value").rlike(r"\S")).select("value", objects.alias("objects"))
    good = F.col("value").rlike(r"^\s*\{") & F.coalesce(F.size("objects") == 2, F.lit(False))
    lines = lines.select(F.when(good, F.col("objects")[0]).alias("object"), F.when(~good, F.col("value")).alias(BAD_LINE))
    return lines.select(*[typed(F.col("object")[f.name], f.dataType).alias(f.name) for f in schema.fields], BAD_LINE)


def good_rows(lines: DataFrame) -> DataFrame:
    return lines.where(F.col(BAD_LINE).isNull()).drop(BAD_LINE)


def stage_json_lines(spark: SparkSession, path: str, schema: T.StructType, out: str, mode: str = "overwrite") -> DataFrame:
    """Parse JSON lines once into Parquet (bad lines kept with their text)
    and return the staged table. Later steps read columns, not JSON text."""
    read_json_lines(spark, path, schema).write.mode(mode).parquet(out)
    return spark.read.parquet(out)


def line_counts(staged: DataFrame, source: str) -> DataFrame:
    """(source, lines, bad_lines) of a staged JSON-lines table."""
    return staged.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(BAD_LINE).isNotNull()).alias("bad_lines"),
    )


def read_venue_json(spark: SparkSession, path: str) -> DataFrame:
    """Venue profiles: the 11 flat columns, bad lines skipped."""
    return good_rows(read_json_lines(spark, path, schemas.RAW_VENUE))


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as JSON lines (null fields omitted)."""
    df.write.mode(mode).json(path)
