"""Per-user statistics of silver orders and events.

Every aggregate here is a partial/final pair: executors combine rows per user before the shuffle,
so a hot account (one user owning a large share of all events) reaches the reduce side as one
row per map task, not as its raw rows. All NULL user ids form one group, as in SQL GROUP BY.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnyard.functions import parse_feed_timestamp

ORDER_STATS_COLUMNS = ["user_id", "order_count", "total_amount", "total_item", "last_transaction"]
EVENT_STATS_COLUMNS = ["platform", "user_id", "event_count", "session_count", "last_event"]


def earliest_platform_key(event_time: Column, event_id: Column, platform: Column) -> Column:
    """An order key whose minimum picks the first event: by time, then event id, then platform,
    ascending with NULLs last in each key. Spark sorts NULLs first inside a struct, so each key
    is preceded by its NULL flag."""
    return F.struct(
        event_time.isNull().alias("t_null"), event_time.alias("t"),
        event_id.isNull().alias("id_null"), event_id.alias("id"),
        platform.isNull().alias("p_null"), platform.alias("platform"),
    )


def first_platform_agg(date_text: Column, event_id: Column, platform: Column) -> Column:
    """Aggregate: the platform of the earliest event; NULL when that event has none."""
    return F.min(earliest_platform_key(parse_feed_timestamp(date_text), event_id, platform))["platform"]


def order_stats(silver_orders: DataFrame) -> DataFrame:
    """Per user: ``order_count`` (all rows, NULL order ids and repeats included),
    ``total_amount`` and ``total_item`` (sums of the int columns, NULL if all NULL; amounts were
    truncated to int before summing) and ``last_transaction`` (latest parsed order time)."""
    return silver_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").alias("total_amount"),
        F.sum("item_count").alias("total_item"),
        F.max("creation_date").alias("last_transaction"),
    )


def event_stats(silver_events: DataFrame) -> DataFrame:
    """Per user: ``platform`` of the earliest event, ``event_count`` (all rows),
    ``session_count`` (distinct non-NULL session ids) and ``last_event`` (latest event time).

    The text date is parsed before ``max``: its text order differs from time order across the
    year boundary. Spark plans the distinct count in two levels: rows are first combined per
    (user, session), shuffled on both keys, then combined per user, so one user's sessions
    spread over all reducers.
    """
    ts = parse_feed_timestamp("date")
    return silver_events.groupBy("user_id").agg(
        F.min(earliest_platform_key(ts, F.col("event_id"), F.col("platform")))["platform"].alias("platform"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("session_id").alias("session_count"),
        F.max(ts).alias("last_event"),
    ).select(*EVENT_STATS_COLUMNS)


def distinct_sessions(events: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL session ids per user; a user with only NULL sessions
    gives 0. Session ids compare byte for byte."""
    return events.groupBy("user_id").agg(F.count_distinct("session_id").alias("session_count"))


def approx_distinct_sessions(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct sessions per user with HyperLogLog++ sketches.

    One shuffle with fixed-size buffers that merge map-side, for event volumes where even the
    two-level exact count is too costly. At ``rsd=0.02`` the relative standard error is 2%;
    small counts are near exact. Repeated rows do not change a sketch.
    """
    return events.groupBy("user_id").agg(
        F.approx_count_distinct("session_id", rsd).cast("long").alias("session_count_approx")
    )


def first_platform(events: DataFrame) -> DataFrame:
    """One platform per user: that of the earliest event by parsed date, then event id, then
    platform, NULLs last in each. The result does not depend on row order or partitioning."""
    return events.groupBy("user_id").agg(
        first_platform_agg(F.col("date"), F.col("event_id"), F.col("platform")).alias("platform")
    )
