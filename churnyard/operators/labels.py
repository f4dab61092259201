"""Churn labelling of existing customers from their raw activity, and batch stamping.

The labeller works on raw feed rows (doubles, text dates): orders and events are rolled up per
user, joined to each other and to the customer profiles, scored by ten risk rules, and a
repeatable draw turns the risk into a boolean label. Draws are hashes of a seed and the key, so
a retried or repartitioned task gives the same labels.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnyard.functions import calendar_parts, days_since, draw_below, parse_feed_timestamp
from churnyard.operators.stats import first_platform_agg
from churnyard.session import DEFAULT_AS_OF
from churnyard.sources.feeds import WRITE_TIME_COLUMNS

CUSTOMER_COLUMNS = [
    "id", "firstname", "lastname", "email", "address", "canal", "country",
    "creation_date", "last_activity_date", "gender", "age_group",
]
ACTIVITY_COLUMNS = ["user_id", "item_sum", "order_count", "platform", "action_count"]

HIGH_RISK = 85
LOW_RISK = 25


def customers_of(raw_users: DataFrame) -> DataFrame:
    """Customer profiles: raw users without the label and the write-time columns."""
    return raw_users.select(*CUSTOMER_COLUMNS)


def order_rollup(raw_orders: DataFrame) -> DataFrame:
    """Per user on raw rows: ``item_sum`` (sum of the double item count, NULL if all NULL) and
    ``order_count`` (all rows)."""
    return raw_orders.groupBy("user_id").agg(
        F.sum("item_count").alias("item_sum"),
        F.count(F.lit(1)).alias("order_count"),
    )


def event_rollup(raw_events: DataFrame) -> DataFrame:
    """Per user on raw rows: the platform of the earliest event and ``action_count`` (all rows)."""
    return raw_events.groupBy("user_id").agg(
        first_platform_agg(F.col("date"), F.col("event_id"), F.col("platform")).alias("platform"),
        F.count(F.lit(1)).alias("action_count"),
    )


def join_activity(orders_by_user: DataFrame, events_by_user: DataFrame) -> DataFrame:
    """Users with both orders and events; the NULL-user group matches nothing."""
    return orders_by_user.join(events_by_user, "user_id", "inner").select(*ACTIVITY_COLUMNS)


def join_profile(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach profiles on ``user_id = id``; a repeated customer id gives one row per repeat."""
    return activity.join(customers, activity["user_id"] == customers["id"], "inner").select(
        *[activity[c] for c in ACTIVITY_COLUMNS], *[customers[c] for c in CUSTOMER_COLUMNS]
    )


def risk_rules(as_of: dt.datetime = DEFAULT_AS_OF) -> dict[int, Column]:
    """The ten churn-risk rules over a profiled activity row.

    ``n`` order count, ``s`` item sum, ``p`` platform, ``e`` action count, ``g`` gender,
    ``a`` age group. Text compares exactly. Rule 8 parses the sign-up text before counting days.
    """
    n, s, p, e = F.col("order_count"), F.col("item_sum"), F.col("platform"), F.col("action_count")
    g, a = F.col("gender"), F.col("age_group")
    return {
        1: (n >= 5) & (p == "ios"),
        2: (n == 3) & (g == 0),
        3: (n == 2) & (g == 1) & (a <= 3),
        4: (s <= 1) & (p == "android"),
        5: (s >= 10) & (p == "ios"),
        6: e >= 4,
        7: F.col("country") == "USA",
        8: days_since(parse_feed_timestamp("creation_date"), as_of) >= 90,
        9: (a >= 7) & (g == 0),
        10: (a <= 2) & (g == 1),
    }


def risk_column(as_of: dt.datetime = DEFAULT_AS_OF, rules: Iterable[int] | None = None) -> Column:
    """85 when any selected rule holds, else 25. A rule with a NULL operand does not hold."""
    all_rules = risk_rules(as_of)
    chosen = [all_rules[i] for i in (rules if rules is not None else sorted(all_rules))]
    any_rule = reduce(lambda x, y: x | y, [F.coalesce(r, F.lit(False)) for r in chosen], F.lit(False))
    return F.when(any_rule, F.lit(HIGH_RISK)).otherwise(F.lit(LOW_RISK)).cast("int")


def churn_risk(profiled: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, rules: Iterable[int] | None = None) -> DataFrame:
    """One row per profiled activity row: ``id`` and ``risk``."""
    return profiled.select("id", risk_column(as_of, rules).alias("risk"))


def sample_label(key: Column | str, percent: float, seed: int = 42, purpose: str = "label") -> Column:
    """A repeatable boolean, true when ``100 * u < percent`` for the hash draw ``u`` of the key.
    A NULL key gives NULL."""
    return draw_below(key, seed, purpose, percent)


def stamp_batch(df: DataFrame, at: dt.datetime | Column | None = None) -> DataFrame:
    """Set ``insert_timestamp`` to the batch write time and add its five calendar parts.

    ``at`` defaults to the current time, evaluated once per query.
    """
    if at is None:
        ts = F.current_timestamp()
    elif isinstance(at, Column):
        ts = at
    else:
        ts = F.lit(at).cast("timestamp")
    stamped = df.withColumn("insert_timestamp", ts)
    return stamped.withColumns(calendar_parts(F.col("insert_timestamp")))


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Concatenate same-shaped batches by column name, keeping duplicates."""
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    return reduce(lambda x, y: x.unionByName(y), batches)


def label_users(
    raw_users: DataFrame,
    raw_orders: DataFrame,
    raw_events: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    seed: int = 42,
    at: dt.datetime | None = None,
    rules: Iterable[int] | None = None,
) -> DataFrame:
    """Label customers that have raw orders and raw events, then stamp the batch write time.

    ``churn = 100 * u < risk`` with ``u`` drawn from ``'{seed}:churn:{id}'``, so rows sharing an
    id share the label. Helper columns (counts, sums, platform, risk) are dropped.
    """
    activity = join_activity(order_rollup(raw_orders), event_rollup(raw_events))
    profiled = join_profile(activity, customers_of(raw_users))
    labelled = profiled.select(
        *CUSTOMER_COLUMNS,
        draw_below(F.col("id"), seed, "churn", risk_column(as_of, rules).cast("double")).alias("churn"),
    )
    return stamp_batch(labelled, at if at is not None else as_of).select(
        *CUSTOMER_COLUMNS, "churn", *WRITE_TIME_COLUMNS
    )
