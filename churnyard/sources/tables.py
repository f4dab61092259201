"""Named tables backed by explicit folders.

Every table lives at a path under a warehouse root, ``{root}/{schema}/{name}``, and is registered
in the session catalog as ``schema.name``. Because the data is addressed by path, a new Spark session
(or a new cluster) re-registers the same tables and sees the same rows; the session catalog itself
is only a name index.

Replacing a table writes a new folder, notes it in the table's list of versions and then points the name
to it. A write that stops partway leaves the name with the old rows, and a view that was created
over the name shows the new rows once they are complete. Folders of old versions stay until their
owner removes them, so queries that still read them are not disturbed.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table or schema name: {name!r}")
    return name


def table_path(root: str, schema: str, name: str) -> str:
    return f"{root.rstrip('/')}/{_check(schema)}/{_check(name)}"


def ensure_schema(spark: SparkSession, root: str, schema: str) -> None:
    """Create the schema (database) if missing, located under the warehouse root."""
    location = f"{root.rstrip('/')}/{_check(schema)}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{location}'")


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds a table's rows: that of its latest complete version, or the path itself
    for tables that were not written by ``replace_table``."""
    try:
        versions = spark.read.schema("written_at long, folder string").json(f"{path}/versions")
        return versions.agg(F.max(F.struct("written_at", "folder")).alias("last")).first()["last"]["folder"]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return path


def _point(spark: SparkSession, schema: str, name: str, fmt: str, folder: str, dtypes: list[tuple[str, str]] | None = None) -> None:
    """Make ``schema.name`` read the rows of a folder, whose column types are read from it if not given."""
    qualified = f"`{schema}`.`{_check(name)}`"
    if spark.catalog.tableExists(f"{schema}.{name}"):
        if spark.table(qualified).dtypes == (dtypes or spark.read.format(fmt).load(folder).dtypes):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(f"{schema}.{name}")
            return
        spark.sql(f"DROP TABLE {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING {fmt} LOCATION '{folder}'")


def register_table(spark: SparkSession, root: str, schema: str, name: str, fmt: str = "parquet") -> str:
    """Register ``schema.name`` over its latest complete version, also if the session knows an older one."""
    ensure_schema(spark, root, schema)
    _point(spark, schema, name, fmt, current_folder(spark, table_path(root, schema, name)))
    return f"{schema}.{name}"


def replace_table(df: DataFrame, root: str, schema: str, name: str, fmt: str = "parquet", rebalance: bool = False) -> DataFrame:
    """Replace a table in full with a query result and return the table.

    Readers get the old rows until all new ones are written. One job at a time may replace a table. With
    ``rebalance`` a shuffle before the write lets adaptive execution size the output files; without it a
    query that only selects columns is written without any shuffle.
    """
    spark = df.sparkSession
    ensure_schema(spark, root, schema)
    path = table_path(root, schema, name)
    folder = f"{path}/version-{uuid.uuid4().hex}"
    (df.hint("rebalance") if rebalance else df).write.format(fmt).save(folder)
    version = spark.createDataFrame([(time.time_ns(), folder)], "written_at long, folder string")
    version.coalesce(1).write.mode("append").json(f"{path}/versions")
    _point(spark, schema, name, fmt, folder, df.dtypes)
    return spark.table(f"{schema}.{name}")


def scan_table(spark: SparkSession, root: str, schema: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a table by qualified name, registering its latest complete version first."""
    return spark.table(register_table(spark, root, schema, name, fmt))


def publish_view(spark: SparkSession, table: str, view: str) -> DataFrame:
    """Expose a registered table as a session view. The view looks the table up by name whenever it is
    read, so it shows the new rows after the table was replaced."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{_check(view)}` AS SELECT * FROM {'.'.join(f'`{_check(p)}`' for p in table.split('.'))}")
    return spark.table(view)
