"""Landing and incremental ingestion on a few hours of the odd-row feeds."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnyard.plans import ingest_jobs
from churnyard.plans.ingest_jobs import  written_between
from churnyard.plans.warehouse import Warehouse
from churnyard.session import small_files_session
from churnyard.sources import feeds, landing
from pyspark.sql import types as T

T0 = dt.datetime(2026, 1, 5)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _hours(spark, data_dir, feed, start_hour, end_hour, base=T0):
    return written_between(feeds.feed(spark, data_dir, feed), base + dt.timedelta(hours=start_hour),
                           base + dt.timedelta(hours=end_hour))


def test_csv_landing_keeps_padded_and_multi_line_text(spark, tmp_path):
    texts = [" u1 ", "  ", "", None, 'a "quoted", text', "two\nlines", "007"]  # made up for the test
    df = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "n int, t string, part int")
    landing.land_csv(df, str(tmp_path / "csv"), partition_by=["part"])
    back = landing.scan_partitioned(spark, str(tmp_path / "csv"), "csv", df.schema)
    assert [r.t for r in back.orderBy("n").collect()] == texts


def _write(folder, name, text):
    """Put one made-up file into a landing partition."""
    folder = folder.removeprefix("file:") + "/year=2026/month=1/day=1/hour=0/minute=0"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write(text)


def _few_rows(spark, source_dir, tmp_path):
    """A data folder with the first rows of each feed."""
    for feed in ("users", "orders", "events"):
        feeds.feed(spark, source_dir, feed).orderBy("insert_timestamp", "id" if feed != "events" else "event_id").limit(25).coalesce(1).write.parquet(f"{tmp_path}/feed_{feed}.parquet")
    return str(tmp_path)


def test_partition_values_come_from_folder_names(spark, odd_dir, tmp_path):
    data_dir = _few_rows(spark, odd_dir, tmp_path)
    columns = ["user_id", "event_id", *feeds.PARTITION_COLUMNS]
    assert _rows(ingest_jobs.scan_landing_partitions(spark, data_dir).select(*columns)) == _rows(feeds.feed_events(spark, data_dir).select(*columns))


def test_a_day_is_read_alone_and_small_batches_land_on_several_cores(spark, odd_dir):
    wh, days = Warehouse.fresh(spark, "t-days"), [dt.date(2026, 1, day) for day in (5, 6, 7)]
    batches = ingest_jobs.feeds_by_day(small_files_session(spark), odd_dir, wh, days)
    for feed in ("users", "orders", "events"):
        source = feeds.feed(spark, odd_dir, feed)
        bounds = [None, dt.datetime(2026, 1, 6), dt.datetime(2026, 1, 7), None]
        for batch, start, end in zip(batches, bounds, bounds[1:]):
            assert _rows(batch[feed]) == _rows(written_between(source, start, end))
    assert "PartitionFilters: [isnotnull(batch_day" in batches[1]["orders"]._jdf.queryExecution().executedPlan().toString()
    ingest_jobs.land_batches(wh, batches[1])
    files = landing.scan_partitioned(spark, wh.landing("events"), "csv").inputFiles()
    assert len({file.rsplit("/", 1)[1].split("-")[1] for file in files}) > 1  # the number of the task that wrote it


def test_daily_overwrites_read_each_feed_once_and_keep_all_rows(spark, odd_dir, tmp_path, monkeypatch):
    for feed in ("users", "orders", "events"):
        rows = _hours(spark, odd_dir, feed, 0, 24).limit(10).unionByName(_hours(spark, odd_dir, feed, 24, 48).limit(10))
        rows.write.parquet(f"{tmp_path}/feed_{feed}.parquet")
    read, feed_of = [], feeds.feed
    monkeypatch.setattr(ingest_jobs.feeds, "feed", lambda session, folder, name: read.append(name) or feed_of(session, folder, name))
    monkeypatch.setattr(ingest_jobs, "_days", lambda: [dt.date(2026, 1, day) for day in (5, 6)])
    counts = ingest_jobs.ingest_after_landing_overwrite(spark, str(tmp_path)).collect()
    assert {r.table_name: r.row_count for r in counts} == {"users": 20, "orders": 20, "events": 20}
    assert sorted(read) == ["events", "orders", "users"]


def test_large_folders_do_not_share_the_pieces_of_a_split(spark, tmp_path):
    rows = spark.range(0, 40_000, 1, 4).select(
        F.sha2(F.col("id").cast("string"), 512).alias("text"), F.lit(5).alias("day"), F.expr("int(id % 100 div 10)").alias("hour"), F.expr("int(id % 10)").alias("minute")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "300k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    rows.write.parquet(str(tmp_path / "rows"))
    session.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    landing.land_json(session.read.parquet(str(tmp_path / "rows")), str(tmp_path / "landed"), partition_by=["day", "hour", "minute"])
    landed = list((tmp_path / "landed").rglob("part-*.json"))
    assert len({file.parent for file in landed}) == len(landed) == 100
