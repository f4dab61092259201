"""Incremental gold upkeep equals the batch gold table over the same rows, and a batch
applied twice changes nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnyard.operators import features, silver
from churnyard.plans.ingest_jobs import written_between
from churnyard.plans.streaming_jobs import merge_batches
from churnyard.plans.warehouse import Warehouse
from churnyard.sources import feeds
from churnyard.streaming.gold_upkeep import GoldUpkeep

START = dt.datetime(2026, 1, 5)


def _rows(df):
    return Counter(tuple(r) for r in df.select(*features.GOLD_COLUMNS).collect())


def _stop(*_):
    raise InterruptedError


def test_batches_merge_to_batch_gold(spark, odd_dir, monkeypatch):
    root = Warehouse.fresh(spark, "t-upkeep").root + "/state"
    upkeep = GoldUpkeep(spark, root, merge_every=2)
    windows = [(START + dt.timedelta(hours=12 * i), START + dt.timedelta(hours=12 * (i + 1))) for i in range(3)]
    for i, (lo, hi) in enumerate(windows):
        parts = [written_between(feeds.feed(spark, odd_dir, n), lo, hi) for n in ("users", "orders", "events")]
        if i == 1:
            # A run that stops before its batch counts, then a new one with another shuffle setting.
            with monkeypatch.context() as patch:
                patch.setattr(GoldUpkeep, "_new_gold", _stop)
                with pytest.raises(InterruptedError):
                    upkeep.apply(i, *parts)
            monkeypatch.setattr(upkeep, "merge_every", 1)
            spark.conf.set("spark.sql.shuffle.partitions", "3")
            assert upkeep.last_batch() == 0
        upkeep.apply(i, *parts)
        if i == 1:
            # A retried batch: merging it again must not double any count.
            upkeep.apply(i, *parts)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    upkeep = GoldUpkeep(spark, root)
    lo, hi = windows[0][0], windows[-1][1]
    expected = features.churn_features(
        silver.clean_users(written_between(feeds.feed_users(spark, odd_dir), lo, hi)),
        silver.clean_orders(written_between(feeds.feed_orders(spark, odd_dir), lo, hi)),
        silver.clean_events(written_between(feeds.feed_events(spark, odd_dir), lo, hi)),
    )
    got = upkeep.gold()
    assert got.count() > 0
    assert _rows(got) == _rows(expected)
    assert upkeep.last_batch() == 2


def test_waiting_batches_each_leave_their_own_gold(spark, odd_dir):
    """Batches applied in one pass give, after each of them, the features of all rows landed by then."""
    root = Warehouse.fresh(spark, "t-waiting").root + "/state"
    hours = [0, 5, 11, 30, 36]
    times = [START + dt.timedelta(hours=h) for h in hours]
    batch = F.lit(None).cast("long")
    for number, start in reversed(list(enumerate(times[:-1]))):
        batch = F.when(F.col("insert_timestamp") < F.lit(times[number + 1]), F.lit(number)).otherwise(batch)
    rows = [written_between(feeds.feed(spark, odd_dir, n), START, times[-1]).withColumn("batch", batch) for n in ("users", "orders", "events")]
    # The first batch alone, then three at once, given together with the rows applied already.
    GoldUpkeep(spark, root).apply_all(0, *rows)
    GoldUpkeep(spark, root, run=2).apply_all(3, *rows)
    for number, end in enumerate(times[1:]):
        landed = [written_between(part, START, end) for part in rows]
        expected = features.churn_features(silver.clean_users(landed[0]), silver.clean_orders(landed[1]), silver.clean_events(landed[2]))
        got = GoldUpkeep(spark, root).gold(number, "batch", "last_run").collect()
        assert Counter(tuple(r)[:-2] for r in got) == _rows(expected)
        ids = [{r[0] for r in part.where(F.col("batch") == number).select(c).collect()} for part, c in zip(rows, ("id", "user_id", "user_id"))]
        assert {r.user_id for r in got if r.batch == number} == {r.user_id for r in got} & set().union(*ids)
        assert all(r.last_run == (1 if r.batch == 0 else 2) for r in got)
    assert got


def test_feeds_merge_in_passes_and_resume(spark, odd_dir):
    root = Warehouse.fresh(spark, "t-passes").root + "/state"
    rows = [written_between(feeds.feed(spark, odd_dir, n), START, START + dt.timedelta(days=2)) for n in ("users", "orders", "events")]
    early = [written_between(part, None, START + dt.timedelta(hours=20)) for part in rows]
    merge_batches(spark, root, *early, run=1, batches_per_pass=100)
    merge_batches(spark, root, *rows, run=2, batches_per_pass=100)
    upkeep = GoldUpkeep(spark, root)
    expected = features.churn_features(silver.clean_users(rows[0]), silver.clean_orders(rows[1]), silver.clean_events(rows[2]))
    assert _rows(upkeep.gold()) == _rows(expected) and upkeep.last_run() == 2
    merge_batches(spark, root, *rows, run=3, batches_per_pass=100)
    assert upkeep.last_run() == 2 and _rows(upkeep.gold()) == _rows(expected)
