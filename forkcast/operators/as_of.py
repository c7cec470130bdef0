"""Joining events to the latest earlier row of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(events: DataFrame, past: DataFrame, key: str, at: str) -> DataFrame:
    """``events`` with ``latest``: a struct of the row of ``past`` with the same
    ``key`` and the greatest ``at`` not after the event's; null without one.
    At equal times the row with the greatest other columns, in their order, counts.

    Work is split by key and hour, so that a busy key is many groups. What an
    hour inherits from those before it comes from one row per key and hour."""
    others = [c for c in past.columns if c not in (key, at)]
    hour = F.date_trunc("hour", at).alias("hour")
    seen = past.where(F.col(at).isNotNull()).select(key, at, hour, F.struct(at, *others).alias("seen"))
    rows = events.select(key, at, hour, F.struct("*").alias("event")).unionByName(seen, allowMissingColumns=True)
    hours = rows.groupBy(key, "hour").agg(F.max("seen").alias("seen"))
    before = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    inherited = hours.select(key, "hour", F.max("seen").over(before).alias("inherited"))
    # The default frame takes in rows of equal time.
    within = F.max("seen").over(Window.partitionBy(key, "hour").orderBy(at)).alias("within")
    found = rows.select(key, "hour", "event", within).where("event is not null").join(inherited, [key, "hour"], "left")
    return found.select("event.*", F.coalesce("within", "inherited").alias("latest"))
