"""Silver cleaning: typed, renamed projections of the bronze feeds.

Each function maps one bronze row to one silver row; no row is dropped, merged or added, and
repeated rows stay. The select lists are fixed, so a column added to bronze later never reaches
silver or gold. These are narrow transforms: they fuse into the scan's code-generated stage and
prune the scan to the columns they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnyard.functions import flag_to_int, hash_email, parse_feed_timestamp, title_case, to_int

SILVER_USERS_COLUMNS = [
    "user_id", "email", "creation_date", "last_activity_date", "firstname", "lastname",
    "address", "canal", "country", "gender", "age_group", "churn",
]
SILVER_ORDERS_COLUMNS = ["amount", "order_id", "user_id", "item_count", "creation_date"]
SILVER_EVENTS_COLUMNS = ["user_id", "session_id", "event_id", "date", "platform", "action", "url"]


def clean_users(bronze_users: DataFrame, *carried: str) -> DataFrame:
    """Silver users: ``id`` renamed to ``user_id``, email hashed (SHA-1 hex, not anonymisation:
    names and address stay readable), both dates parsed, names title-cased, numerics truncated
    to int and the boolean churn label turned into 1/0. ``carried`` columns follow unchanged."""
    return bronze_users.select(
        F.col("id").alias("user_id"),
        hash_email("email").alias("email"),
        parse_feed_timestamp("creation_date").alias("creation_date"),
        parse_feed_timestamp("last_activity_date").alias("last_activity_date"),
        title_case("firstname").alias("firstname"),
        title_case("lastname").alias("lastname"),
        F.col("address"),
        F.col("canal"),
        F.col("country"),
        to_int("gender").alias("gender"),
        to_int("age_group").alias("age_group"),
        flag_to_int("churn").alias("churn"),
        *carried,
    )


def clean_orders(bronze_orders: DataFrame, *carried: str) -> DataFrame:
    """Silver orders: amount and item count truncated to int (out of range gives NULL), ``id``
    renamed to ``order_id`` and ``transaction_date`` parsed into ``creation_date``."""
    return bronze_orders.select(
        to_int("amount").alias("amount"),
        F.col("id").alias("order_id"),
        F.col("user_id"),
        to_int("item_count").alias("item_count"),
        parse_feed_timestamp("transaction_date").alias("creation_date"),
        *carried,
    )


def clean_events(bronze_events: DataFrame, *carried: str) -> DataFrame:
    """Silver events: a fixed seven-column projection; the event ``date`` stays text."""
    return bronze_events.select(*[F.col(c).cast("string").alias(c) for c in SILVER_EVENTS_COLUMNS], *carried)
