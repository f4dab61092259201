"""The gold churn feature table: silver users joined to per-user statistics, plus recency.

Orders and events are aggregated per user *before* the join; joining first would multiply each
user's orders by their events. Both statistics come out of their final aggregation hash-
partitioned on ``user_id``, so the equi-joins reuse that partitioning and only the users side
is shuffled. No side is broadcast by hint: all three grow with the user count, and Spark's own
size check (and AQE at run time) decides when a side is small enough.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnyard.functions import days_since
from churnyard.operators import silver
from churnyard.operators.silver import SILVER_USERS_COLUMNS
from churnyard.operators.stats import EVENT_STATS_COLUMNS, ORDER_STATS_COLUMNS, event_stats, order_stats
from churnyard.session import DEFAULT_AS_OF

JOINED_COLUMNS = (
    SILVER_USERS_COLUMNS
    + [c for c in ORDER_STATS_COLUMNS if c != "user_id"]
    + [c for c in EVENT_STATS_COLUMNS if c != "user_id"]
)
RECENCY_COLUMNS = ["days_since_creation", "days_since_last_activity", "days_last_event"]
GOLD_COLUMNS = JOINED_COLUMNS + RECENCY_COLUMNS

# The model inputs, in the order the scoring struct takes them. The churn label is not one.
MODEL_INPUT_COLUMNS = [
    "user_id", "age_group", "canal", "country", "gender", "order_count", "total_amount",
    "total_item", "platform", "event_count", "session_count", "days_since_creation",
    "days_since_last_activity", "days_last_event",
]


def join_user_stats(silver_users: DataFrame, orders_by_user: DataFrame, events_by_user: DataFrame) -> DataFrame:
    """Inner equi-join on ``user_id``: users with no orders, no events or a NULL id drop out; a
    user id repeated in silver users gives one row per repeat."""
    joined = silver_users.join(orders_by_user, "user_id", "inner").join(events_by_user, "user_id", "inner")
    return joined.select(*JOINED_COLUMNS)


def recency_features(joined: DataFrame, as_of: dt.datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Adds calendar days from creation, last activity and last event to ``as_of``."""
    return joined.withColumns({
        "days_since_creation": days_since("creation_date", as_of),
        "days_since_last_activity": days_since("last_activity_date", as_of),
        "days_last_event": days_since("last_event", as_of),
    })


def churn_features(
    silver_users: DataFrame,
    silver_orders: DataFrame,
    silver_events: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """The 23-column gold feature table, as one plan: aggregate, join, add recency."""
    orders_by_user = order_stats(silver_orders.where(F.col("user_id").isNotNull()))
    events_by_user = event_stats(silver_events.where(F.col("user_id").isNotNull()))
    users = silver_users.where(F.col("user_id").isNotNull())
    return recency_features(join_user_stats(users, orders_by_user, events_by_user), as_of)


def empty_gold(spark) -> DataFrame:
    """An empty gold table with the gold columns and types."""
    users = spark.createDataFrame([], "id string, firstname string, lastname string, email string, address string, "
                                  "canal string, country string, creation_date string, last_activity_date string, "
                                  "gender double, age_group double, churn boolean")
    orders = spark.createDataFrame([], "user_id string, id string, transaction_date string, item_count double, amount double")
    events = spark.createDataFrame([], "user_id string, event_id string, platform string, date string, action string, "
                                   "session_id string, url string")
    return churn_features(silver.clean_users(users), silver.clean_orders(orders), silver.clean_events(events))
