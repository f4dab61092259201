"""Landing folders: feed rows written as files, partitioned by write-time minute.

Users and orders land as JSON lines, events as CSV with a header row. Folders are Hive-style
(``year=2026/month=1/.../minute=10``), so reading a folder from its root recovers the partition
values from the folder names. Writes append by default; overwriting a landing folder deletes
files that may not have been ingested yet, so it is done only on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnyard.sources.feeds import PARTITION_COLUMNS

# Timestamps are written with microseconds and an explicit offset, so they read back exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Stands for NULL when reading CSV: unquoted empty cells come back as this token, then as NULL.
NULL_TOKEN = "\u0000null\u0000"

JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8"}
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "escape": '"',
    # NULL is written as nothing and empty text as "", which read back as NULL and "".
    "nullValue": "",
    "emptyValue": '""',
    # Text keeps the spaces around it.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "escape": '"',
    # The reader sees an unquoted empty cell as its null token and a quoted "" as empty text.
    # A token no feed value holds makes only unquoted empty cells NULL.
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    # Bind columns by header name: a file whose header differs from the schema fails.
    "enforceSchema": "false",
    # Quoted text may hold line breaks.
    "multiLine": "true",
    "mode": "FAILFAST",
}

# Partitions of the shuffle before a landing write. Adaptive execution merges small ones.
SHUFFLE_PARTITIONS = 2000

FORMAT_OF_FEED = {"users": "json", "orders": "json", "events": "csv"}


def _writer(df: DataFrame, mode: str, partition_by: list[str]):
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    # Group rows of one landing partition into the same task so each minute folder gets few
    # files; adaptive execution splits an oversized partition into several advisory-size tasks.
    # Every piece of a split holds rows of all its folders, so few folders may share a partition.
    return df.hint("rebalance", SHUFFLE_PARTITIONS, *partition_by).write.mode(mode).partitionBy(*partition_by)


def land_json(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Write rows as JSON lines partitioned by the write-time parts. NULL fields are omitted."""
    _writer(df, mode, partition_by or PARTITION_COLUMNS).options(**JSON_OPTIONS).json(path)


def land_csv(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Write rows as CSV with a header, partitioned by the write-time parts."""
    _writer(df, mode, partition_by or PARTITION_COLUMNS).options(**CSV_OPTIONS).csv(path)


def land_feed(df: DataFrame, path: str, feed: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Land a feed in its own format: users and orders as JSON lines, events as CSV."""
    land = land_json if FORMAT_OF_FEED[feed] == "json" else land_csv
    land(df, path, mode, partition_by)


def scan_partitioned(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a landing folder from its root; partition values come from folder names as ints.

    Without a schema, JSON types are inferred and CSV columns are text, named by the first file's header.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "json":
        return reader.options(**JSON_OPTIONS).json(path)
    if fmt == "csv":
        return reader.options(**CSV_READ_OPTIONS).csv(path)
    return reader.format(fmt).load(path)
