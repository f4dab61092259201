"""Landing and ingestion jobs: feed rows replayed into landing folders and ingested to bronze.

Each job takes ``(spark, data_dir)``, lands the whole feed tables of ``data_dir`` into a fresh
warehouse's landing folders (users and orders as JSON lines, events as CSV with a header,
partitioned by write-time minute), ingests them incrementally and reports on the bronze tables.
Landing steps split the feeds by their own write time, as batches would have arrived.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnyard.plans.warehouse import Warehouse
from churnyard.session import small_files_session, use_utc
from churnyard.sources import feeds, landing
from churnyard.sources.feeds import PARTITION_COLUMNS
from churnyard.streaming.ingest import BronzeTarget, bronze_exists, bronze_table, ingest, resolve_schema

FEED_NAMES = ("users", "orders", "events")
FEED_START = dt.date(2025, 12, 20)
FEED_END = dt.date(2026, 1, 20)  # exclusive: the feeds land up to 2026-01-19 inclusive
# Cut points of the "several landing steps" replays.
STEP_CUTS = [dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 10)]
COUPON_CUT = dt.datetime(2026, 1, 10)
RESUME_CUT = dt.datetime(2026, 1, 1)


def bronze_target(warehouse: Warehouse, feed: str) -> BronzeTarget:
    """The bronze table of a feed (named 'users', 'orders' or 'events') and its ingest state."""
    return BronzeTarget(
        tables_root=warehouse.tables_root,
        schema=warehouse.schema,
        table=feed,
        checkpoint=warehouse.checkpoint(feed),
        schema_dir=warehouse.schema_dir(feed),
    )


def written_between(df: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Rows whose write time is in [start, end); a range on the column prunes the scan."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("insert_timestamp") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("insert_timestamp") < F.lit(end))
    return df.where(cond)


def land_step(spark: SparkSession, data_dir: str, warehouse: Warehouse, feed: str,
              start: dt.datetime | None = None, end: dt.datetime | None = None, mode: str = "append",
              partition_by: list[str] | None = None) -> None:
    rows = written_between(feeds.feed(spark, data_dir, feed), start, end)
    landing.land_feed(rows, warehouse.landing(feed), feed, mode, partition_by)


def land_feeds(spark: SparkSession, data_dir: str, warehouse: Warehouse, start: dt.datetime | None = None, end: dt.datetime | None = None,
               mode: str = "append") -> None:
    """Land the rows of all feeds. The feeds are independent, so they land together."""
    with ThreadPoolExecutor(len(FEED_NAMES)) as pool:
        list(pool.map(lambda feed: land_step(spark, data_dir, warehouse, feed, start, end, mode), FEED_NAMES))


def ingest_feeds_into(spark: SparkSession, warehouse: Warehouse, names=FEED_NAMES, fmt_known: bool = True) -> dict[str, int]:
    """Ingest the landing folders of ``names`` into their bronze tables, concurrently."""
    return ingest(small_files_session(spark), {
        name: (warehouse.landing(name), bronze_target(warehouse, name), landing.FORMAT_OF_FEED[name] if fmt_known else None)
        for name in names
    })


def bronze_count(warehouse: Warehouse, feed: str) -> DataFrame:
    """One row: the bronze table's name and row count (0 before anything has landed)."""
    spark = warehouse.spark
    target = bronze_target(warehouse, feed)
    if not bronze_exists(spark, target):
        return spark.createDataFrame([(feed, 0)], "table_name string, row_count bigint")
    return bronze_table(spark, target).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(feed).alias("table_name"), "row_count"
    )


def bronze_counts(warehouse: Warehouse, names=FEED_NAMES) -> DataFrame:
    parts = [bronze_count(warehouse, n) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _days(start: dt.date = FEED_START, end: dt.date = FEED_END):
    d = start
    while d < end:
        yield d
        d += dt.timedelta(days=1)


def feeds_by_day(spark: SparkSession, data_dir: str, warehouse: Warehouse, days: list[dt.date]) -> list[dict[str, DataFrame]]:
    """The rows of all feeds for each of these write-time days, which follow each other. The first and last day also take what was written
    before and after these days.

    The feeds are copied once into a folder per day, so a day's batch is read without the rest of the feed.
    """
    day = F.greatest(F.lit(days[0]), F.least(F.lit(days[-1]), F.to_date("insert_timestamp")))

    def split(feed: str) -> DataFrame:
        folder = f"{warehouse.root}/by_day/{feed}"
        feeds.feed(spark, data_dir, feed).withColumn("batch_day", day).hint("rebalance", "batch_day").write.partitionBy("batch_day").parquet(folder)
        return spark.read.parquet(folder)

    with ThreadPoolExecutor(len(FEED_NAMES)) as pool:
        copies = dict(zip(FEED_NAMES, pool.map(split, FEED_NAMES)))
    return [{feed: rows.where(F.col("batch_day") == F.lit(d)).drop("batch_day") for feed, rows in copies.items()} for d in days]


def land_batches(warehouse: Warehouse, batches: dict[str, DataFrame], mode: str = "append") -> None:
    """Land one batch of each feed. The feeds are independent, so they land together."""
    with ThreadPoolExecutor(len(batches)) as pool:
        list(pool.map(lambda feed: landing.land_feed(batches[feed], warehouse.landing(feed), feed, mode), batches))


def land_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three feeds and report, per partition folder, the rows read back from it."""
    use_utc(spark)
    warehouse = Warehouse.fresh(spark, "landing")
    reports = []
    for feed in FEED_NAMES:
        source = feeds.feed(spark, data_dir, feed)
        landing.land_feed(source, warehouse.landing(feed), feed)
        back = landing.scan_partitioned(spark, warehouse.landing(feed), landing.FORMAT_OF_FEED[feed], source.schema)
        reports.append(
            back.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(feed).alias("feed"), *PARTITION_COLUMNS, "row_count")
        )
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def scan_landing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land events as CSV and read the folder from its root, partition values from names."""
    use_utc(spark)
    warehouse = Warehouse.fresh(spark, "scan")
    landing.land_csv(feeds.feed_events(spark, data_dir), warehouse.landing("events"))
    back = landing.scan_partitioned(spark, warehouse.landing("events"), "csv")
    return back.select("user_id", "event_id", *PARTITION_COLUMNS)


def in_feed_order(bronze: DataFrame, source: DataFrame) -> DataFrame:
    """The bronze columns by name, in the order of the feed; a column that never had a value is NULL."""
    return bronze.select(*[
        F.col(f.name) if f.name in bronze.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in source.schema.fields
    ])


def _stepwise_ingest(spark: SparkSession, data_dir: str, feed: str, cuts: list[dt.datetime]) -> DataFrame:
    warehouse = Warehouse.fresh(spark, f"ingest-{feed}")
    bounds = [None, *cuts, None]
    for start, end in zip(bounds, bounds[1:]):
        land_step(spark, data_dir, warehouse, feed, start, end)
        ingest_feeds_into(spark, warehouse, [feed])
    return in_feed_order(bronze_table(spark, bronze_target(warehouse, feed)), feeds.feed(spark, data_dir, feed))


def ingest_users_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users landed in several steps by write time, ingested after each step."""
    use_utc(spark)
    return _stepwise_ingest(spark, data_dir, "users", STEP_CUTS)


def ingest_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders landed one write-time day at a time and ingested after each day; the column that
    appears in later files is added to bronze."""
    use_utc(spark)
    cuts = [dt.datetime(d.year, d.month, d.day) for d in _days(FEED_START + dt.timedelta(days=1))]
    return _stepwise_ingest(spark, data_dir, "orders", cuts)


def ingest_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events landed as CSV in several steps, ingested after each step."""
    use_utc(spark)
    return _stepwise_ingest(spark, data_dir, "events", STEP_CUTS)


def evolve_orders_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders written before the coupon column existed, then the rest, on one checkpoint."""
    use_utc(spark)
    return _stepwise_ingest(spark, data_dir, "orders", [COUPON_CUT])


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all three feeds, ingest them as concurrent streams, then count each bronze table."""
    use_utc(spark)
    warehouse = Warehouse.fresh(spark, "ingest")
    land_feeds(spark, data_dir, warehouse)
    ingest_feeds_into(spark, warehouse)
    return bronze_counts(warehouse)


def ingest_bronze_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing folder with no format or schema given: the format comes from the
    file extensions and every column is taken. Reports rows and columns per bronze table."""
    use_utc(spark)
    warehouse = Warehouse.fresh(spark, "auto")
    land_feeds(spark, data_dir, warehouse)
    ingest_feeds_into(spark, warehouse, fmt_known=False)
    spark_rows = []
    for feed in FEED_NAMES:
        table = bronze_table(spark, bronze_target(warehouse, feed))
        spark_rows.append(
            table.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(feed).alias("table_name"), "row_count", F.lit(len(table.columns)).alias("column_count")
            )
        )
    return spark_rows[0].unionByName(spark_rows[1]).unionByName(spark_rows[2])


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landing folder's column types and store them per table; report the columns."""
    use_utc(spark)
    warehouse = Warehouse.fresh(spark, "schemas")
    rows = []
    for feed in FEED_NAMES:
        land_step(spark, data_dir, warehouse, feed)
        _, schema = resolve_schema(spark, warehouse.landing(feed), landing.FORMAT_OF_FEED[feed], warehouse.schema_dir(feed))
        rows.extend((feed, f.name, f.dataType.simpleString()) for f in schema.fields)
    out = T.StructType([
        T.StructField("feed", T.StringType()), T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ])
    return spark.createDataFrame(rows, out)


def resume_ingest_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three runs, each in a new session whose catalog has forgotten the tables: the rows
    written before 2026-01-01, a rerun with no new files, then the rest. Reports rows added by
    and total rows after each run."""
    use_utc(spark)
    warehouse = Warehouse.fresh(spark, "resume")
    report = []

    def run(number: int, session: SparkSession, land: tuple[dt.datetime | None, dt.datetime | None] | None):
        wh = Warehouse(use_utc(session), warehouse.root, warehouse.schema)
        for feed in FEED_NAMES:
            # A new session starts from table folders, not from a remembered catalog.
            session.sql(f"DROP TABLE IF EXISTS `{wh.schema}`.`{feed}`")
        before = {}
        for feed in FEED_NAMES:
            before[feed] = bronze_table(session, bronze_target(wh, feed)).count() if number > 1 else 0
        if land is not None:
            land_feeds(session, data_dir, wh, *land)
        ingest_feeds_into(session, wh)
        for feed in FEED_NAMES:
            total = bronze_table(session, bronze_target(wh, feed)).count()
            report.append((number, feed, total - before[feed], total))

    run(1, spark.newSession(), (None, RESUME_CUT))
    run(2, spark.newSession(), None)
    run(3, spark.newSession(), (RESUME_CUT, None))
    schema = "run int, table_name string, rows_added bigint, total_rows bigint"
    return spark.createDataFrame(report, schema)


def ingest_after_landing_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each write-time day replaces the whole landing folder of every feed, then an ingest run
    follows; bronze keeps rows whose files are gone and ingests no file twice."""
    use_utc(spark)
    warehouse = Warehouse.fresh(spark, "overwrite")
    for batches in feeds_by_day(small_files_session(spark), data_dir, warehouse, list(_days())):
        land_batches(warehouse, batches, mode="overwrite")
        ingest_feeds_into(spark, warehouse)
    return bronze_counts(warehouse)
