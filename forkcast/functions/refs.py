"""Parsing of free-text submission fields.

The submission form checks nothing, so user and venue references and
ratings arrive as typed text. A reference is valid when, trimmed of spaces,
it is an optional '-' followed by ASCII digits and lies in the signed 32-bit
range. A rating is valid when, trimmed of spaces, it is an optional sign,
ASCII digits and optionally a '.' with more digits, and its value is finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(1 << 31)
INT32_MAX = (1 << 31) - 1

_REF_PATTERN = r"^-?[0-9]+\z"
_RATING_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def trim_spaces(col: Column) -> Column:
    """Trim leading and trailing space characters only (not tabs or newlines)."""
    return F.trim(col)


def _ref_value(col: Column) -> Column:
    text = trim_spaces(col)
    return F.when(text.rlike(_REF_PATTERN), text.try_cast("bigint"))


def is_valid_ref(col: Column) -> Column:
    """True for a decimal 32-bit integer reference, false otherwise (never null)."""
    value = _ref_value(col)
    return F.coalesce(value.between(INT32_MIN, INT32_MAX), F.lit(False))


def parse_ref(col: Column) -> Column:
    """The integer a valid reference names; null for an invalid one."""
    value = _ref_value(col)
    return F.when(value.between(INT32_MIN, INT32_MAX), value.cast("int"))


def _rating_value(col: Column) -> Column:
    text = trim_spaces(col)
    value = F.when(text.rlike(_RATING_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def is_valid_rating(col: Column) -> Column:
    """True for a finite decimal rating, false otherwise (never null)."""
    return _rating_value(col).isNotNull()


def parse_rating(col: Column) -> Column:
    """The value of a valid rating; null for an invalid one."""
    return _rating_value(col)
