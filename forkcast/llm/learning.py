"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.session import run_folder


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, most: int) -> DataFrame:
    """Rows ``text, label`` of at most ``most`` labelled documents, stored in
    the shared folder. ``labels`` has ``id_column`` and a boolean ``label``;
    rows without either are left out. The choice follows a hash of the id, so
    it is the same in every run."""
    folder = run_folder(docs.sparkSession, "labelled")
    known = labels.select(F.col(id_column).alias("id"), "label").dropna().dropDuplicates(["id"])
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(most)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows.join(F.broadcast(chosen), "id").select("text", "label").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)
