"""Jobs that keep the gold churn features current as feed batches arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnyard.plans.ingest_jobs import written_between
from churnyard.plans.warehouse import Warehouse
from churnyard.session import DEFAULT_AS_OF, use_utc
from churnyard.sources import feeds
from churnyard.streaming.gold_upkeep import GoldUpkeep


def merge_batches(
    spark: SparkSession,
    root: str,
    users: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    run: int,
    minutes: int = 10,
    batches_per_pass: int = 1008,
) -> None:
    """Merge feed rows into the gold state under ``root``, in batches of one write-time window each.

    Batches are applied oldest first, up to ``batches_per_pass`` windows (by default those of a week) in
    one pass over the rows; a stop loses at most the pass it falls in. Batches that are part of the state
    are skipped. Rows without a write time belong to no batch.
    """
    upkeep = GoldUpkeep(use_utc(spark), root, DEFAULT_AS_OF, run=run)
    window, span = minutes * 60, minutes * 60 * batches_per_pass
    written = F.unix_seconds(F.col("insert_timestamp").cast("timestamp"))
    parts = [rows.withColumn("batch", written - F.pmod(written, F.lit(window))) for rows in (users, orders, events)]
    passes = None
    for part in parts:
        found = part.where("batch is not null").groupBy((F.col("batch") - F.pmod("batch", F.lit(span))).alias("start")).agg(F.max("batch").alias("upto"))
        passes = found if passes is None else passes.union(found)
    done = upkeep.last_batch()
    # One row a pass reaches the driver, however many rows the feeds hold.
    for start, upto in passes.groupBy("start").agg(F.max("upto")).orderBy("start").collect():
        if done is None or upto > done:
            lo, hi = (dt.datetime.fromtimestamp(t, dt.timezone.utc) for t in (start, start + span))
            upkeep.apply_all(upto, *[written_between(part, lo, hi) for part in parts])


def merge_feed_batches(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Merge all feed rows that are not part of the gold state under ``root`` yet, as a run of its own,
    and return the gold table."""
    use_utc(spark)
    run = GoldUpkeep(spark, root).last_run() + 1
    merge_batches(spark, root, *[feeds.feed(spark, data_dir, n) for n in ("users", "orders", "events")], run)
    return GoldUpkeep(spark, root).gold()


def incremental_churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feeds in ten-minute landing batches, oldest first; each batch replaces the gold rows of
    the users it touches by rows computed over all that had landed by then."""
    return merge_feed_batches(spark, data_dir, f"{Warehouse.fresh(spark, 'incremental').root}/gold_upkeep")


_FEED_TAG = "__feed"


def _tagged(stream: DataFrame, name: str, all_columns: dict[str, list]) -> DataFrame:
    """One feed's stream in a shape shared by the three feeds, so they union into one stream."""
    cols = [F.lit(name).alias(_FEED_TAG)]
    for feed, fields in all_columns.items():
        struct = F.struct(*[F.col(f.name) for f in fields]) if feed == name else F.lit(None).cast(
            "struct<" + ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in fields) + ">"
        )
        cols.append(struct.alias(feed))
    return stream.select(*cols)


def stream_gold(spark: SparkSession, data_dir: str, root: str, files_per_batch: int = 100) -> DataFrame:
    """Read the three feeds as one checkpointed stream and merge each micro-batch into the gold state
    under ``root``. A retried micro-batch reuses its id and merges nothing twice; a run over an
    existing folder resumes from its checkpoint. Returns gold once all available rows have been read."""
    use_utc(spark)
    state = f"{root}/gold_upkeep"
    schemas = {name: feeds.feed(spark, data_dir, name).schema.fields for name in ("users", "orders", "events")}
    streams = []
    for name in schemas:
        stream = feeds.feed_stream(spark, data_dir, name).option("maxFilesPerTrigger", files_per_batch).load()
        streams.append(_tagged(stream, name, schemas))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.checkpoint(eager=True)
        parts = [rows.where(F.col(_FEED_TAG) == name).select(f"{name}.*") for name in schemas]
        GoldUpkeep(use_utc(batch.sparkSession), state, DEFAULT_AS_OF).apply(batch_id, *parts)

    query = (
        streams[0].unionByName(streams[1]).unionByName(streams[2]).writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{root}/_checkpoints/gold_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return GoldUpkeep(spark, state, DEFAULT_AS_OF).gold()


def streaming_churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep gold current from the three feeds read as a stream, and return it once all is read."""
    return stream_gold(spark, data_dir, Warehouse.fresh(spark, "streaming").root)
