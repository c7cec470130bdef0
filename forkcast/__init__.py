"""forkcast: review analytics and venue recommendations on Spark.

The package curates raw reviewer, venue and review tables into a review
master table, ranks restaurants by area and cuisine, ingests rating and
search submissions in batches or as streams, trains and serves a
collaborative-filtering model, and prepares report aggregates.

Layout:

* ``functions``  column expressions (key hashing, cuisine labels, parsing)
* ``sources``    readers and writers (Parquet tables, JSON lines, CSV logs,
                 bracketed text, factor models)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      runnable jobs over a folder of input tables
* ``streaming``  Structured Streaming ingest and serving
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
