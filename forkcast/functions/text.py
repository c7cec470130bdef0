"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_commas(col: Column) -> Column:
    """Replace every ',' with ';' so the value survives comma-separated hand-off
    files. Null stays null; nothing else changes (no trimming, no case change)."""
    return F.translate(col, ",", ";")
