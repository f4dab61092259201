"""Setting aside the feed rows that fail the data checks, so that the rest can be scored.

Each step keeps what passes one check and returns the rest with the name of that check. Steps build
on each other: an order is only an orphan once the users rows that go are known. Rows are compared and
counted in aggregations that combine in the map tasks, so an id that owns a large share of the
rows, or a file delivered many times, does not fill one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnyard.functions import to_int
from churnyard.sources.feeds import WRITE_TIME


def _marked(rows: DataFrame, check: str, copies=None) -> DataFrame:
    """Rows set aside by a check: the check, the number of equal rows, and the row."""
    return rows.select(F.lit(check).alias("failed_check"), (F.lit(1) if copies is None else copies).cast("long").alias("copies"), *[F.col(c) for c in rows.columns if c != "copies"])


def keep_latest(rows: DataFrame, key: str, check: str) -> tuple[DataFrame, DataFrame]:
    """Of the rows of each non-NULL key keep the one that landed last; return (kept, set aside).

    Of rows that landed together the greatest is kept, comparing columns in table order with NULL lowest.
    Of equal rows one stays. Rows with a NULL key are in neither result. Only the rows of repeated keys are
    compared for the second result.
    """
    columns = rows.columns
    rows = rows.where(F.col(key).isNotNull())
    # Within a key, the write time and the other columns order rows as all columns do.
    order = F.struct(WRITE_TIME, *[c for c in columns if c not in (key, WRITE_TIME)])

    def latest(of: DataFrame) -> DataFrame:
        return of.groupBy(key).agg(F.max(order).alias("latest"))

    repeated = rows.groupBy(F.col(key).alias("repeated")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("repeated")
    # Copies of a row are one row from here on.
    distinct = rows.join(repeated, F.col(key) == F.col("repeated"), "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    rest = distinct.join(latest(distinct), key).withColumn("copies", F.col("copies") - order.eqNullSafe(F.col("latest")).cast("long"))
    kept = latest(rows).select(key, "latest.*").select(*columns)
    return kept, _marked(rest.where("copies > 0").select(*columns, "copies"), check, F.col("copies"))


def sound_users(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One users row for each non-NULL id, and the rows set aside."""
    kept, older = keep_latest(users, "id", "unique_users_user_id")
    return kept, _marked(users.where(F.col("id").isNull()), "not_null_users_user_id").unionByName(older)


def unique_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row for each non-NULL order id and all rows without one, and the rows set aside."""
    kept, older = keep_latest(orders, "id", "unique_orders_order_id")
    return kept.unionByName(orders.where(F.col("id").isNull())), older


def unknown_buyers(orders: DataFrame, users: DataFrame) -> DataFrame:
    """The non-NULL user ids of orders that no users row has, once each, as ``buyer``."""
    buyers = orders.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("buyer")).distinct()
    return buyers.join(users.select(F.col("id").alias("known")), F.col("buyer") == F.col("known"), "left_anti")


def negative_buyers(orders: DataFrame) -> DataFrame:
    """The user ids whose orders' whole amounts sum below zero, as ``buyer``. Orders without a user id
    count as those of one user, whose id is NULL."""
    return orders.groupBy(F.col("user_id").alias("buyer")).agg(F.sum(to_int("amount")).alias("total")).where("total < 0").select("buyer")


def without_buyers(orders: DataFrame, buyers: DataFrame, check: str) -> tuple[DataFrame, DataFrame]:
    """Split orders into those of other user ids than ``buyers`` and the rows set aside."""
    same = F.col("user_id").eqNullSafe(F.col("buyer"))
    return orders.join(buyers, same, "left_anti"), _marked(orders.join(buyers, same, "left_semi"), check)
