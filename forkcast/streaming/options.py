"""Options shared by the streaming jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a query with ``partitions`` state (and shuffle) partitions.

    A streaming query takes its partition count from the session when it
    starts and keeps it in its checkpoint for every later restart, so the
    setting only needs to hold while the query starts; the session's own
    value is put back afterwards. ``None`` keeps the session's value.
    """
    if partitions is None:
        yield
        return
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)
