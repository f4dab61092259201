"""The raw feed tables as they land, before any cleaning.

``feed_users``, ``feed_orders`` and ``feed_events`` hold the rows of the three landing feeds with
their batch write time; ``churn_model`` holds the coefficients of the registered churn model.
They are stored as Parquet under one data folder, one file or folder per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from churnyard.session import use_utc

FEEDS = {"users": "feed_users", "orders": "feed_orders", "events": "feed_events"}

# The write-time columns every feed carries: the batch write time and its landing partitions.
WRITE_TIME = "insert_timestamp"
WRITE_TIME_COLUMNS = [WRITE_TIME, "year", "month", "day", "hour", "minute"]
PARTITION_COLUMNS = ["year", "month", "day", "hour", "minute"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data folder."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_users")


def feed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_orders")


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_events")


def churn_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_model")


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataStreamReader:
    """A streaming reader over one stored table (call ``.load()`` after adding options).

    A file stream watches a folder. A table stored as a folder is watched directly; a table
    stored as one file is watched through its parent folder, filtered to its file name.
    """
    use_utc(spark)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.format("parquet").schema(schema)
    local = path.removeprefix("file:") if path.startswith("file:") or "://" not in path else None
    if local is not None and os.path.isfile(local):
        return reader.option("path", data_dir).option("pathGlobFilter", f"{name}.parquet")
    return reader.option("path", path)


def feed_stream(spark: SparkSession, data_dir: str, name: str) -> DataStreamReader:
    """A feed as a stream, by its short name: 'users', 'orders' or 'events'."""
    return table_stream(spark, data_dir, FEEDS[name])


def feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A feed by its short name: 'users', 'orders' or 'events'."""
    return read_table(spark, data_dir, FEEDS[name])
