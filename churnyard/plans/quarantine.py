"""From dirty feeds to predictions: rows that fail the data checks are set aside, the rest is scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnyard.operators import quarantine, silver
from churnyard.plans.pipeline import check_and_score
from churnyard.plans.scoring import production_model
from churnyard.plans.warehouse import Warehouse
from churnyard.sources import feeds


def set_aside(warehouse: Warehouse, users: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw users and orders into rows that pass all data checks, which are returned, and the rest.

    The rest is stored in the tables ``set_aside_users`` and ``set_aside_orders``: the check a row
    failed, the number of equal rows, and the row. What each step keeps is stored before the next one reads it.
    So are the user ids whose orders go: they are few, and a stored table's size tells Spark to send it to
    the orders instead of shuffling these.
    """
    users, rejected = quarantine.sound_users(users)
    users = warehouse.replace("kept_users", users)
    warehouse.replace("set_aside_users", rejected)
    orders, repeated = quarantine.unique_orders(orders)
    orders = warehouse.replace("unique_orders", orders)
    unknown = warehouse.replace("unknown_buyers", quarantine.unknown_buyers(orders, users))
    orders, orphans = quarantine.without_buyers(orders, unknown, "relationships_orders_user_id")
    orders = warehouse.replace("known_orders", orders)
    below_zero = warehouse.replace("negative_buyers", quarantine.negative_buyers(orders))
    orders, negative = quarantine.without_buyers(orders, below_zero, "assert_orders_amount_must_be_above_zero")
    orders = warehouse.replace("kept_orders", orders)
    warehouse.replace("set_aside_orders", repeated.unionByName(orphans).unionByName(negative))
    return users, orders


def quarantine_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside the feed rows that fail the data checks, rebuild gold from the rest, and publish
    predictions once all six checks pass."""
    warehouse = Warehouse.fresh(spark, "quarantine-score")
    users, orders = set_aside(warehouse, feeds.feed_users(spark, data_dir), feeds.feed_orders(spark, data_dir))
    silver_tables = {
        "users": warehouse.replace("silver_users", silver.clean_users(users)),
        "orders": warehouse.replace("silver_orders", silver.clean_orders(orders)),
        "events": silver.clean_events(feeds.feed_events(spark, data_dir)),
    }
    check_and_score(warehouse, silver_tables, production_model(spark, data_dir))
    return warehouse.table("churn_prediction")
