"""Plain files in the folder that all executors share, written and read inside tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

# Kinds of storage that tasks can open by themselves.
SCHEMES = {"file", "hdfs", "viewfs", "s3", "gs", "gcs", "abfs", "abfss"}


def shared_address(spark: SparkSession, folder: str) -> str:
    """The full address of a folder, as tasks open it.

    A folder without a scheme lies in the file system that is Spark's default, not on the machine that
    a task happens to run on. Storage that tasks can't open is an error before anything is written.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    scheme, _, rest = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().partition(":")
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    if scheme not in SCHEMES:
        raise ValueError(f"tasks can't open files in {folder}: storage of the kind {scheme!r} is not supported")
    return f"{scheme}:{rest}" if rest.startswith("//") else f"{scheme}://{rest}"


def create(folder: str, suffix: str):
    """Open a new file of a unique name for writing; returns (its address, the stream).

    A task that runs twice writes two files. Only the one named in the rows of the attempt that
    Spark accepted is ever read.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_random(address: str):
    """Open a file of ``create`` for reads at any offset."""
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_file(path)
