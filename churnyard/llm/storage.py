"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnyard.session import new_run_dir

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


class RunFolder:
    """One run's folder under the shared checkpoint folder; tables written here cut lineage."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_run_dir(spark, name)
        self._count = 0

    def keep(self, df: DataFrame, batch_bytes: int | None = None) -> DataFrame:
        """Write a DataFrame as Parquet and read it back, so a lost executor costs no recompute.

        With ``batch_bytes``, rows go to Python in batches of about that size at most while this is written.
        """
        self._count += 1
        path = f"{self.path}/table-{self._count:03d}"
        if batch_bytes is None:
            df.write.parquet(path)
        else:
            usual = self.spark.conf.get(_BATCH_BYTES)
            self.spark.conf.set(_BATCH_BYTES, str(batch_bytes))
            try:
                df.write.parquet(path)
            finally:
                self.spark.conf.set(_BATCH_BYTES, usual)
        return self.spark.read.schema(df.schema).parquet(path)
