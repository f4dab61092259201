"""Where archives and shards lie, and how their work is spread over tasks."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnyard.llm.licenses import scan_licenses
from churnyard.llm.shared_files import shared_address
from churnyard.llm.storage import RunFolder
from churnyard.llm.warc import read_warc, write_warc


def test_folders_without_a_scheme_lie_in_the_default_file_system(spark):
    assert shared_address(spark, "/some/folder") == "file:///some/folder"
    assert shared_address(spark, "file:/some/folder") == "file:///some/folder"
    configuration = spark._jsc.hadoopConfiguration()
    # A file system that the test names itself; only its name matters here.
    settings = {"fs.defaultFS": "viewfs://shared/", "fs.viewfs.mounttable.shared.link./data": "file:///tmp"}
    old = {key: configuration.get(key) for key in settings}
    try:
        for key, value in settings.items():
            configuration.set(key, value)
        assert shared_address(spark, "/data/folder") == "viewfs://shared/data/folder"
    finally:
        for key, value in old.items():
            configuration.unset(key) if value is None else configuration.set(key, value)
    with pytest.raises(ValueError, match="not supported"):
        shared_address(spark, "webhdfs://localhost:1/folder")


def test_equal_pages_and_reads_are_spread_over_tasks(spark):
    draw = random.Random(9)
    # Half of the pages are equal; the others are random text that hardly compresses.
    rows = [(i, "u", "same" if i % 2 else "".join(draw.choices("abcdefghijklmnop", k=500))) for i in range(4000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(8)
    # Shuffle as for tables that are too large to broadcast or to join small partitions.
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {key: spark.conf.get(key) for key in large}
    try:
        for key, value in large.items():
            spark.conf.set(key, value)
        index = write_warc(pages, RunFolder(spark, "warc"))
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    written = Counter(r.file for r in index.select("file").collect())
    assert max(written.values()) < len(rows) * 0.25
    back = read_warc(index).select("id", "record_type", "refers_to", F.spark_partition_id().alias("task")).collect()
    assert {(r.id, r.record_type, r.refers_to) for r in back} == {(i, "revisit", 1) if i % 2 and i > 1 else (i, "response", None) for i in range(4000)}
    assert len({r.task for r in back}) == min(len(written), 8)


def test_repeated_and_null_page_ids(spark):
    rows = [(1, "u", "x"), (1, "u", "x"), (1, "u", "y"), (2, "u", "x"), (2, "u", "y"), (None, "u", "x"), (3, None, None), (4, "u", "")]
    found = read_warc(write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), RunFolder(spark, "warc"))).collect()
    assert Counter((r.id, r.payload_bytes, r.record_type, r.refers_to) for r in found) == Counter([
        (1, 1, "response", None), (1, 1, "response", None), (1, 1, "response", None), (2, 1, "revisit", 1), (2, 1, "revisit", 1),
        (None, 1, "revisit", 1), (3, 0, "response", None), (4, 0, "revisit", 3),
    ])


def test_a_phrase_ends_where_its_last_word_ends(spark):
    texts = ["under the mit license", "under the mit license\u0085", "under the mit license ", "under the mit license\n", "under the mit license\u0085 x"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r.n_base for r in scan_licenses(table, {"under the mit license": "mit"}).collect()}
    assert found == {0: 1, 1: 0, 2: 0, 3: 1, 4: 0}
