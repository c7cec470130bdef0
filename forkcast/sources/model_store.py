"""Factor model storage.

A saved model is a folder with two Parquet tables, ``users`` and ``venues``,
each ``(id int, features array<float>)``. Both the trained ALS model and the
project's delivered factor tables are served through this one format.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forkcast import schemas
from forkcast.operators.factors import unique_factors
from forkcast.session import store
from forkcast.sources.tables import read_table


@dataclass
class FactorModel:
    users: DataFrame
    venues: DataFrame

    def save(self, path: str, mode: str = "errorifexists") -> None:
        """Write both factor tables under ``path`` (fails if it exists unless
        ``mode`` says otherwise)."""
        self.users.write.mode(mode).parquet(f"{path}/users")
        self.venues.write.mode(mode).parquet(f"{path}/venues")

    def unambiguous(self) -> FactorModel:
        """The model without ids that occur more than once in a table."""
        return FactorModel(unique_factors(self.users), unique_factors(self.venues))

    def prepared(self) -> FactorModel:
        """The unambiguous model, stored once for joins by id."""
        clear = self.unambiguous()
        return FactorModel(store(clear.users, "user-factors"), store(clear.venues, "venue-factors"))


def load(spark: SparkSession, path: str) -> FactorModel:
    reader = spark.read.schema(schemas.FACTORS)
    return FactorModel(reader.parquet(f"{path}/users"), reader.parquet(f"{path}/venues"))


def from_tables(spark: SparkSession, tables_dir: str) -> FactorModel:
    """The model delivered as the ``user_factors`` and ``venue_factors`` input
    tables."""
    return FactorModel(read_table(spark, tables_dir, "user_factors"), read_table(spark, tables_dir, "venue_factors"))
