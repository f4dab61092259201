"""Labelling jobs over the raw feeds: rollups, joins, risk rules and labelled users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnyard.operators import labels
from churnyard.plans.warehouse import Warehouse
from churnyard.session import DEFAULT_AS_OF, use_utc
from churnyard.sources import feeds, landing


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.order_rollup(feeds.feed_orders(spark, data_dir))


def event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return labels.event_rollup(feeds.feed_events(spark, data_dir))


def join_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.join_activity(order_rollup(spark, data_dir), event_rollup(spark, data_dir))


def join_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = labels.customers_of(feeds.feed_users(spark, data_dir))
    return labels.join_profile(join_activity(spark, data_dir), customers)


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.churn_risk(join_profile(spark, data_dir), DEFAULT_AS_OF)


def label_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers with activity, land them as JSON partitioned by write-time minute, and
    return the landed rows read back from the landing folder."""
    use_utc(spark)
    labelled = labels.label_users(
        feeds.feed_users(spark, data_dir), feeds.feed_orders(spark, data_dir), feeds.feed_events(spark, data_dir),
        as_of=DEFAULT_AS_OF, seed=42, at=DEFAULT_AS_OF,
    )
    path = Warehouse.fresh(spark, "labels").landing("users")
    landing.land_json(labelled, path)
    return landing.scan_partitioned(spark, path, "json", labelled.schema).select(*labelled.columns)
