"""CSV export for the map report: UTF-8, a header line, read back under a
declared schema so postal codes stay text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Null is written as an empty field and an empty string as a quoted empty
# field (""). On the way back the quoted empty field is read as a marker
# that no text holds and turned back into "", so the two stay apart.
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "nullValue": ""}
# White space around a text and line breaks within it are part of the text.
SPACE_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
WRITE_OPTIONS = {**CSV_OPTIONS, **SPACE_OPTIONS, "emptyValue": '""'}
_EMPTY_MARK = "\u0000"
READ_OPTIONS = {**CSV_OPTIONS, **SPACE_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true"}


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header. ``single_file`` gathers the rows
    into one file for desktop tools, after all other work is done in
    parallel; leave it off for large exports."""
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` under a declared schema."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).option("enforceSchema", "false").csv(path)
    restored = [
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*restored)
