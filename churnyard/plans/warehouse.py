"""A warehouse: one root folder holding the pipeline's tables, checkpoints and stored schemas.

Layout under the root::

    tables/<schema>/<table>      bronze, silver, gold, predictions and stored check failures
    _checkpoints/<table>         one streaming checkpoint per bronze table
    _schemas/<table>             the inferred schema of each bronze table
    landing/<feed>               landing folders, when a job lands feed rows itself
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnyard.session import new_run_dir, use_utc
from churnyard.sources import tables


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str
    schema: str = "churn"

    @staticmethod
    def fresh(spark: SparkSession, name: str, schema: str = "churn") -> "Warehouse":
        """A new, empty warehouse under the session's shared folder.

        Each fresh warehouse gets its own catalog schema, so runs in one session never clash.
        """
        root = new_run_dir(spark, name)
        return Warehouse(use_utc(spark), root, f"{schema}_{root.rsplit('-', 1)[-1]}")

    @property
    def tables_root(self) -> str:
        return f"{self.root}/tables"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def schema_dir(self, name: str) -> str:
        return f"{self.root}/_schemas/{name}"

    def landing(self, feed: str) -> str:
        return f"{self.root}/landing/{feed}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        return tables.replace_table(df, self.tables_root, self.schema, name)

    def table(self, name: str) -> DataFrame:
        return tables.scan_table(self.spark, self.tables_root, self.schema, name)

    def qualified(self, name: str) -> str:
        return f"{self.schema}.{name}"
