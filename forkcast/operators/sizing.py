"""Join-side sizing.

A side is broadcast only after its size has been checked: its row count is
compared with a bound derived from a byte budget and an estimate of its row
width from the schema. Beyond the bound the join is left to the planner
(sort-merge, with adaptive execution splitting skewed partitions or
broadcasting from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Assumed average width of variable-length values (ids, names, addresses).
TEXT_BYTES = 48
ROW_OVERHEAD_BYTES = 16


def estimated_row_bytes(schema: T.StructType) -> int:
    """A conservative width estimate of one row of ``schema``."""

    def width(dtype: T.DataType) -> int:
        if isinstance(dtype, (T.StringType, T.BinaryType)):
            return TEXT_BYTES
        if isinstance(dtype, T.ArrayType):
            return 16 + 16 * width(dtype.elementType)
        if isinstance(dtype, T.StructType):
            return sum(width(f.dataType) for f in dtype.fields)
        if isinstance(dtype, T.MapType):
            return 16 + 8 * (width(dtype.keyType) + width(dtype.valueType))
        if isinstance(dtype, (T.ByteType, T.BooleanType)):
            return 1
        if isinstance(dtype, T.ShortType):
            return 2
        if isinstance(dtype, (T.IntegerType, T.FloatType, T.DateType)):
            return 4
        if isinstance(dtype, T.DecimalType):
            return 16
        return 8

    return ROW_OVERHEAD_BYTES + sum(width(f.dataType) for f in schema.fields)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is within
    ``max_bytes``.

    The row count stops as soon as the bound is passed (a limit, then a
    count), and reads only the columns ``df`` needs; it is meant for
    dimension-sized inputs such as restaurants or fixed lookups.
    """
    max_rows = max(1, max_bytes // estimated_row_bytes(df.schema))
    within = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if within else df
