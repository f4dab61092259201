"""A history of customer profiles: each version of a user's attributes with the time in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnyard.operators import silver
from churnyard.sources.feeds import WRITE_TIME

# Activity changes all the time and says nothing about the profile.
ATTRIBUTES = [c for c in silver.SILVER_USERS_COLUMNS if c not in ("user_id", "last_activity_date")]
HISTORY_COLUMNS = ["user_id", *ATTRIBUTES, "valid_from", "valid_to"]


def extend_history(history: DataFrame | None, users: DataFrame) -> DataFrame:
    """The history after more raw ``users`` rows have landed, or the first one without a ``history``.

    Of the rows of an id that landed together the greatest counts, comparing columns in table order with NULL
    lowest. A version starts where any attribute differs from the row before, and ends where the next one
    starts; the current one has no end. Rows without an id are left out. Rows that are in the history
    already change nothing. Each user's rows are one per write time before they are put in order.
    """
    landed = users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("of"), F.col(WRITE_TIME).alias("at")).agg(F.max(F.struct(*users.columns)).alias("row"))
    rows = silver.clean_users(landed.select("row.*"), WRITE_TIME).select("user_id", *ATTRIBUTES, F.col(WRITE_TIME).alias("valid_from"))
    if history is not None:
        current = history.where(F.col("valid_to").isNull()).select(*rows.columns)
        since = current.select(F.col("user_id").alias("known"), F.col("valid_from").alias("since"))
        newer = rows.join(since, F.col("user_id") == F.col("known"), "left").where("since is null or valid_from > since")
        rows = current.union(newer.select(*rows.columns))
    in_order = Window.partitionBy("user_id").orderBy("valid_from")
    profile = F.struct(*ATTRIBUTES)
    starts = rows.withColumn("before", F.lag(profile).over(in_order)).where(~profile.eqNullSafe(F.col("before"))).drop("before")
    versions = starts.withColumn("valid_to", F.lead("valid_from").over(in_order)).select(*HISTORY_COLUMNS)
    return versions if history is None else history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS).union(versions)
