"""Integer keys for text ids.

Users and restaurants are known outside the project by a 32-bit key: the
classic string hash ``h = 31 * h + c`` over the UTF-16 code units of the id,
starting from 0 and wrapped to a signed 32-bit integer (the value the JVM's
``String.hashCode`` returns). Spark's ``hash`` is Murmur3, so the key is
built here from native expressions instead: the id is encoded as UTF-16BE,
cut into 4-hex-digit code units, and folded in 64-bit arithmetic modulo 2^32,
which stays exact under ANSI overflow checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MOD = 1 << 32
_HALF = 1 << 31


def string_hash32(col: Column) -> Column:
    """Signed 32-bit ``31*h + c`` hash of a string column; null stays null."""
    units = F.regexp_extract_all(F.hex(F.encode(col, "UTF-16BE")), F.lit("(.{4})"), 1)
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda acc, unit: F.pmod(acc * 31 + F.conv(unit, 16, 10).cast("bigint"), F.lit(_MOD)),
    )
    # Shift [0, 2^32) to [-2^31, 2^31) with the fold referenced once.
    signed = F.pmod(folded + _HALF, F.lit(_MOD)) - _HALF
    return F.when(col.isNotNull(), signed.cast("int"))
