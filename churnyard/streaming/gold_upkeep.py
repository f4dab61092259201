"""Incremental upkeep of the gold churn features, batch by batch.

Rather than rebuilding gold from all history after every landing batch, the job keeps what merges:
silver user rows, running order and event figures per user, and the distinct (user, session) pairs.
A batch adds to the figures of the users it touches, and only their gold rows are replaced.

Several waiting batches are applied in one pass. Their rows are summed per user and batch, and running
totals over a user's batches then give the figures after each of them, so every batch still leaves gold
rows of its own and gold can be read as of any of them. The cost of a pass depends on its rows, not on
the number of its batches.

Each pass writes a new folder and changes no older one. It counts once a line in ``commits`` names
the folders that hold the state, so a run that stops halfway leaves the state as it was, and a batch
that is applied again changes nothing. Now and then the folders are merged into a new one, so that a
pass never reads more than ``merge_every`` of them; of each user's gold rows only the last are kept then.
Replaced folders stay until their owner removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnyard.functions import parse_feed_timestamp
from churnyard.operators import features, silver
from churnyard.operators.stats import earliest_platform_key
from churnyard.session import DEFAULT_AS_OF

_COMMIT = "batch long, run int, folders array<string>"

# How the figures of several rows, batches or passes combine into one. NULLs are ignored by each.
_FIGURES = {
    "order_count": F.sum, "total_amount": F.sum, "total_item": F.sum, "last_transaction": F.max,
    "event_count": F.sum, "first_key": F.min, "last_event": F.max, "session_count": F.sum,
}


def _latest(rows: DataFrame) -> DataFrame:
    """Of each user's rows those of the last batch that touched the user."""
    latest = F.max("batch").over(Window.partitionBy("user_id"))
    return rows.withColumn("latest", latest).where("batch = latest").drop("latest")


_MERGE = {"users": lambda rows: rows, "sessions": lambda rows: rows, "figures": _latest, "gold": _latest}


@dataclass
class GoldUpkeep:
    """State and gold tables under one folder, kept current by one writer.

    Batches are applied in ascending order of their ids. A new object over an existing folder goes on
    where the last one stopped, whatever the session's settings. ``run`` is kept with the gold rows
    that the object writes.
    """

    spark: SparkSession
    root: str
    as_of: dt.datetime = DEFAULT_AS_OF
    merge_every: int = 16
    run: int = 1

    def _committed(self) -> tuple[int | None, int, list[str]]:
        """The last batch that counts, the run that applied it, and the folders that hold the state after it."""
        try:
            commits = self.spark.read.schema(_COMMIT).json(f"{self.root}/commits")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return None, 0, []
        last = commits.agg(F.max(F.struct("batch", "run", "folders")).alias("last")).first()["last"]
        return tuple(last) if last else (None, 0, [])

    def _stored(self, table: str, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{f}/{table}" for f in folders])

    def last_batch(self) -> int | None:
        """The last batch that is part of gold; None before the first."""
        return self._committed()[0]

    def last_run(self) -> int:
        """The run that applied the last batch; 0 before the first."""
        return self._committed()[1]

    def gold(self, batch: int | None = None, *carried: str) -> DataFrame:
        """The gold table in the gold column order, as of the last applied batch or an earlier one.

        Earlier batches can be asked for back to the last merge of folders. ``carried`` may name
        ``batch`` and ``last_run``, the batch and the run that last replaced a user's rows.
        """
        _, _, folders = self._committed()
        if not folders:
            return features.empty_gold(self.spark).withColumns({"batch": F.lit(0).cast("long"), "last_run": F.lit(0)}).select(
                *features.GOLD_COLUMNS, *carried)
        rows = self._stored("gold", folders)
        return _latest(rows if batch is None else rows.where(F.col("batch") <= batch)).select(*features.GOLD_COLUMNS, *carried)

    def apply(self, batch_id: int, raw_users: DataFrame, raw_orders: DataFrame, raw_events: DataFrame) -> None:
        """Take in one batch of raw feed rows and replace the gold rows of the users it touches."""
        self.apply_all(batch_id, *[rows.withColumn("batch", F.lit(batch_id)) for rows in (raw_users, raw_orders, raw_events)])

    def apply_all(self, upto: int, raw_users: DataFrame, raw_orders: DataFrame, raw_events: DataFrame) -> None:
        """Take in all batches up to ``upto`` that are not part of gold yet, each as if applied alone.

        The column ``batch`` of the raw rows holds the id of their batch. Rows with a NULL user id never
        reach gold and are skipped, as are rows of batches that were applied before.
        """
        last, _, folders = self._committed()
        if last is not None and upto <= last:
            return
        waiting = F.col("batch") <= upto
        if last is not None:
            waiting &= F.col("batch") > last
        users, orders, events = (
            rows.withColumn("batch", F.col("batch").cast("long")).where(waiting) for rows in (raw_users, raw_orders, raw_events)
        )
        known = F.col("user_id").isNotNull()
        users = silver.clean_users(users, "batch").where(known)
        orders = silver.clean_orders(orders, "batch").where(known)
        events = silver.clean_events(events, "batch").where(known)

        folder = f"batch-{upto}-{uuid.uuid4().hex[:8]}"
        users.write.parquet(f"{self.root}/{folder}/users")
        self._new_sessions(events, folders).write.parquet(f"{self.root}/{folder}/sessions")
        self._new_figures(folder, folders, orders, events).write.parquet(f"{self.root}/{folder}/figures")
        folders = [*folders, folder]
        self._new_gold(folder, folders).write.parquet(f"{self.root}/{folder}/gold")
        if len(folders) > self.merge_every:
            merged = f"merged-{upto}-{uuid.uuid4().hex[:8]}"
            for table, merge in _MERGE.items():
                merge(self._stored(table, folders)).write.parquet(f"{self.root}/{merged}/{table}")
            folders = [merged]
        self.spark.createDataFrame([(upto, self.run, folders)], _COMMIT).coalesce(1).write.mode("append").json(f"{self.root}/commits")

    def _new_sessions(self, events: DataFrame, folders: list[str]) -> DataFrame:
        """The sessions not seen before, each with the batch that brought it."""
        found = events.where("session_id is not null").groupBy("user_id", "session_id").agg(F.min("batch").alias("batch"))
        return found.join(self._stored("sessions", folders), ["user_id", "session_id"], "left_anti") if folders else found

    def _new_figures(self, folder: str, folders: list[str], orders: DataFrame, events: DataFrame) -> DataFrame:
        """For each new batch and user it touches, the user's figures over all rows up to that batch."""
        one, time = F.lit(1).cast("long"), parse_feed_timestamp("date")
        rows = [
            self._stored("users", [folder]).select("user_id", "batch"),
            orders.select("user_id", "batch", one.alias("order_count"), F.col("amount").cast("long").alias("total_amount"),
                          F.col("item_count").cast("long").alias("total_item"), F.col("creation_date").alias("last_transaction")),
            events.select("user_id", "batch", one.alias("event_count"), time.alias("last_event"),
                          earliest_platform_key(time, F.col("event_id"), F.col("platform")).alias("first_key")),
            self._stored("sessions", [folder]).select("user_id", "batch", one.alias("session_count")),
        ]
        new = rows[0]
        for more in rows[1:]:
            new = new.unionByName(more, allowMissingColumns=True)
        new = new.groupBy("user_id", "batch").agg(*[merge(c).alias(c) for c, merge in _FIGURES.items()]).withColumn("new", F.lit(True))
        if folders:
            old = _latest(self._stored("figures", folders)).withColumn("new", F.lit(False))
            new = new.unionByName(old)
        so_far = Window.partitionBy("user_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return new.withColumns({c: merge(c).over(so_far) for c, merge in _FIGURES.items()}).where("new").drop("new")

    def _new_gold(self, folder: str, folders: list[str]) -> DataFrame:
        """For each new batch, the gold rows of the users it touches: their profiles landed by then, with
        their figures. Users without orders or without events have none."""
        users = self._stored("users", folders).withColumnRenamed("batch", "landed")
        figures = self._stored("figures", [folder]).where("order_count is not null and event_count is not null").withColumns({
            "platform": F.col("first_key.platform"), "session_count": F.coalesce("session_count", F.lit(0).cast("long")),
        })
        joined = users.join(figures, "user_id").where("landed <= batch").select(*features.JOINED_COLUMNS, "batch")
        return features.recency_features(joined, self.as_of).withColumn("last_run", F.lit(self.run))
