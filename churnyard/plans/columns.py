"""Jobs that apply one column function to whole feed tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that report one row per distinct
value (dates, amounts, write times) deduplicate with a hash aggregate before applying the
function, so the function runs once per distinct value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnyard.functions import (
    calendar_parts as parts_of,
    flag_to_int as flag_int,
    format_feed_timestamp,
    hash_email as sha1_hex,
    mask_url_host as mask,
    parse_feed_timestamp,
    scale_round as rescale,
    title_case,
    to_int,
)
from churnyard.operators.labels import sample_label as label_draw, stamp_batch as stamp, union_batches as union
from churnyard.session import use_utc
from churnyard.sources import feeds

SHOP_BASE_URL = "https://shop.example.com/"
STAMP_AT = dt.datetime(2026, 3, 1, 7, 5, 9, 123456)


def hash_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_users(spark, data_dir).select("email", sha1_hex("email").alias("email_sha1"))


def title_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_users(spark, data_dir).select(
        "firstname", "lastname",
        title_case("firstname").alias("firstname_title"),
        title_case("lastname").alias("lastname_title"),
    )


def all_write_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct batch write times over the three feeds."""
    return (
        feeds.feed_users(spark, data_dir).select("insert_timestamp")
        .union(feeds.feed_orders(spark, data_dir).select("insert_timestamp"))
        .union(feeds.feed_events(spark, data_dir).select("insert_timestamp"))
        .distinct()
    )


def all_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct date texts over every date column of the feeds."""
    users = feeds.feed_users(spark, data_dir)
    return (
        users.select(F.col("creation_date").alias("date_text"))
        .union(users.select(F.col("last_activity_date").alias("date_text")))
        .union(feeds.feed_orders(spark, data_dir).select(F.col("transaction_date").alias("date_text")))
        .union(feeds.feed_events(spark, data_dir).select(F.col("date").alias("date_text")))
        .distinct()
    )


def parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return all_date_texts(spark, data_dir).select("date_text", parse_feed_timestamp("date_text").alias("parsed"))


def truncate_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    amounts = feeds.feed_orders(spark, data_dir).select("amount").distinct()
    return amounts.select("amount", to_int("amount").alias("amount_int"))


def flag_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = feeds.feed_users(spark, data_dir).select("churn").distinct()
    return flags.select("churn", flag_int("churn").alias("churn_int"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    times = all_write_times(spark, data_dir)
    return times.select("insert_timestamp", *[c.alias(n) for n, c in parts_of("insert_timestamp").items()])


def format_feed_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return all_write_times(spark, data_dir).select("insert_timestamp", format_feed_timestamp("insert_timestamp").alias("text"))


def mask_url_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_events(spark, data_dir).select("url", mask("url", SHOP_BASE_URL).alias("masked"))


def scale_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_orders(spark, data_dir).select("amount", rescale("amount", 0.5, 0.25).alias("scaled"))


def sample_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_users(spark, data_dir).select("id", label_draw("id", 30, seed=42, purpose="label").alias("label"))


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    orders = feeds.feed_orders(spark, data_dir).select("user_id", "id")
    return stamp(orders, STAMP_AT).select("user_id", "id", "insert_timestamp", "year", "month", "day", "hour", "minute")


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    users = feeds.feed_users(spark, data_dir).select(F.lit("users").alias("source"), F.col("id").alias("user_id"), "insert_timestamp")
    orders = feeds.feed_orders(spark, data_dir).select(F.lit("orders").alias("source"), "user_id", "insert_timestamp")
    events = feeds.feed_events(spark, data_dir).select("insert_timestamp", "user_id", F.lit("events").alias("source"))
    return union([users, orders, events])
