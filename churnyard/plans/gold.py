"""Batch jobs over the feed tables: silver, per-user statistics, gold features and their parts.

The feed tables stand for the bronze tables (``feed_users`` is bronze users, and so on). Every
job takes ``(spark, data_dir)``, reads whole tables from ``data_dir`` and returns a DataFrame;
jobs whose purpose is to (re)build a table write it into a fresh warehouse and return the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnyard.operators import features, profiles, silver, stats
from churnyard.plans.warehouse import Warehouse
from churnyard.session import DEFAULT_AS_OF, use_utc
from churnyard.sources import feeds


def silver_users_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_users(feeds.feed_users(spark, data_dir))


def silver_orders_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_orders(feeds.feed_orders(spark, data_dir))


def silver_events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_events(feeds.feed_events(spark, data_dir))


def gold_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold feature table over the feed tables, as one lazy plan."""
    use_utc(spark)
    return features.churn_features(
        silver_users_of(spark, data_dir), silver_orders_of(spark, data_dir), silver_events_of(spark, data_dir),
        DEFAULT_AS_OF,
    )


def build_silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver users table from bronze users (creating the schema if missing)."""
    return Warehouse.fresh(spark, "silver-users").replace("silver_users", silver_users_of(spark, data_dir))


def build_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver orders table from bronze orders."""
    return Warehouse.fresh(spark, "silver-orders").replace("silver_orders", silver_orders_of(spark, data_dir))


def build_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver events table from bronze events."""
    return Warehouse.fresh(spark, "silver-events").replace("silver_events", silver_events_of(spark, data_dir))


def churn_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the gold churn feature table in full and return it."""
    return Warehouse.fresh(spark, "gold").replace("gold_churn_features", gold_of(spark, data_dir))


def order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.order_stats(silver_orders_of(spark, data_dir))


def event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stats.event_stats(silver_events_of(spark, data_dir))


def distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.distinct_sessions(feeds.feed_events(spark, data_dir))


def approx_distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_distinct_sessions(feeds.feed_events(spark, data_dir))


def first_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.first_platform(feeds.feed_events(spark, data_dir))


def join_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.join_user_stats(
        silver_users_of(spark, data_dir),
        stats.order_stats(silver_orders_of(spark, data_dir)),
        stats.event_stats(silver_events_of(spark, data_dir)),
    )


def recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = join_user_stats(spark, data_dir)
    return features.recency_features(joined, DEFAULT_AS_OF).select("user_id", *features.RECENCY_COLUMNS)


def bronze_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each bronze table (the feed tables stand for them), as one job."""
    parts = [
        feeds.feed(spark, data_dir, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in ("users", "orders", "events")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile history from the rows landed before 2026-01-05, then extend it by the later ones."""
    users, split = feeds.feed_users(spark, data_dir), F.lit("2026-01-05 00:00:00").cast("timestamp")
    warehouse = Warehouse.fresh(spark, "profiles")
    history = warehouse.replace("user_profile_history", profiles.extend_history(None, users.where(F.col(feeds.WRITE_TIME) < split)))
    return warehouse.replace("user_profile_history", profiles.extend_history(history, users.where(F.col(feeds.WRITE_TIME) >= split)))
