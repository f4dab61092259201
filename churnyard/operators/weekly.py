"""Gold features as they stood at the end of each week, from one pass over the feeds.

Rows are first reduced to what each week adds to each user. Running sums over a user's weeks then give
the user's statistics at every week's end, so no week is computed from the raw rows again and a user
never takes more rows than there are weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnyard.functions import parse_feed_timestamp
from churnyard.operators import features, silver
from churnyard.operators.stats import earliest_platform_key
from churnyard.sources.feeds import WRITE_TIME


def week_end(time: Column) -> Column:
    """The Monday after a time: the first day that no longer belongs to its week."""
    return F.date_add(F.to_date(F.date_trunc("week", time)), 7)


def landed_weeks(*feeds: DataFrame) -> list[dt.date]:
    """The ends of all weeks in which a row of any feed landed."""
    weeks = feeds[0].select(week_end(F.col(WRITE_TIME)).alias("week_end"))
    for feed in feeds[1:]:
        weeks = weeks.union(feed.select(week_end(F.col(WRITE_TIME))))
    return sorted(row["week_end"] for row in weeks.distinct().collect())


def _in_each_week(rows: DataFrame, weeks: list[dt.date], until: Column | None = None) -> DataFrame:
    """Repeat rows for every listed week from their own up to, not including, ``until``."""
    end = F.lit(weeks[-1]) if until is None else F.coalesce(F.date_sub(until, 7), F.lit(weeks[-1]))
    every = F.explode(F.sequence("week_end", end, F.expr("interval 7 days")))
    return rows.withColumn("week_end", every).where(F.col("week_end").isin(weeks))


def features_by_week(users: DataFrame, orders: DataFrame, events: DataFrame, weeks: list[dt.date]) -> DataFrame:
    """The gold feature rows, with ``week_end``, that the raw feed rows landed before each week's end give.

    The rows of one week equal ``churn_features`` over those feed rows, with days counted to its end.
    """
    week = week_end(F.col(WRITE_TIME))
    so_far = Window.partitionBy("user_id").orderBy("week_end")
    following = F.lead("week_end").over(so_far)

    order_rows = silver.clean_orders(orders.where(F.col("user_id").isNotNull()).withColumn("week_end", week), "week_end")
    added = order_rows.groupBy("user_id", "week_end").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("total_amount"),
        F.sum("item_count").alias("total_item"), F.max("creation_date").alias("last_transaction"),
    )
    order_stats = added.select(
        "user_id", "week_end", following.alias("until"), *[F.sum(c).over(so_far).alias(c) for c in ("order_count", "total_amount", "total_item")],
        F.max("last_transaction").over(so_far).alias("last_transaction"),
    )

    event_rows = silver.clean_events(events.where(F.col("user_id").isNotNull()).withColumn("week_end", week), "week_end")
    time = parse_feed_timestamp("date")
    added = event_rows.groupBy("user_id", "week_end").agg(
        F.count(F.lit(1)).alias("event_count"), F.max(time).alias("last_event"),
        F.min(earliest_platform_key(time, F.col("event_id"), F.col("platform"))).alias("first_key"),
    )
    # A session counts from the week in which it first appears.
    sessions = event_rows.where(F.col("session_id").isNotNull()).groupBy("user_id", "session_id").agg(F.min("week_end").alias("week_end"))
    added = added.join(sessions.groupBy("user_id", "week_end").agg(F.count(F.lit(1)).alias("sessions")), ["user_id", "week_end"], "left")
    event_stats = added.select(
        "user_id", "week_end", following.alias("until"), F.min("first_key").over(so_far)["platform"].alias("platform"),
        F.sum("event_count").over(so_far).alias("event_count"), F.coalesce(F.sum("sessions").over(so_far), F.lit(0)).alias("session_count"),
        F.max("last_event").over(so_far).alias("last_event"),
    )

    user_rows = silver.clean_users(users.where(F.col("id").isNotNull()).withColumn("week_end", week), "week_end")
    joined = _in_each_week(user_rows, weeks)
    for stats in (order_stats, event_stats):
        joined = joined.join(_in_each_week(stats, weeks, F.col("until")).drop("until"), ["user_id", "week_end"])
    return features.recency_features(joined, F.col("week_end")).select("week_end", *features.GOLD_COLUMNS)


def active_weeks(orders: DataFrame, events: DataFrame) -> DataFrame:
    """(user_id, week_end) for each week in which an order or event of the user landed."""
    week = week_end(F.col(WRITE_TIME)).alias("week_end")
    return orders.select("user_id", week).union(events.select("user_id", week)).where(F.col("user_id").isNotNull()).distinct()


def returning_churners(scored: DataFrame, active: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per week: customers, their mean score, those likely to churn, and how many of them came back in
    the week after. A customer counts once, with the highest of its scores.

    ``scored`` is (week_end, user_id, churn_prediction).
    """
    customers = scored.groupBy("week_end", "user_id").agg(F.max("churn_prediction").alias("churn_prediction"))
    back = active.select("user_id", F.date_sub("week_end", 7).alias("week_end"), F.lit(1).alias("back"))
    likely = F.col("churn_prediction") >= threshold
    return customers.join(back, ["user_id", "week_end"], "left").groupBy("week_end").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("churn_prediction").alias("avg_prediction"),
        F.count_if(likely).alias("predicted_churners"), F.count_if(likely & F.col("back").isNotNull()).alias("returned_churners"),
    )
