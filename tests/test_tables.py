"""Replacing tables: readers keep the old rows until the new ones are complete."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnyard.operators.scoring import LogisticChurnModel
from churnyard.plans.quarantine import set_aside
from churnyard.operators import silver
from churnyard.plans.warehouse import Warehouse
from churnyard.sources import feeds, tables


def _ids(df):
    return sorted(r[0] for r in df.collect())


def test_a_stopped_write_leaves_the_old_rows_and_a_view_follows_the_table(spark):
    wh = Warehouse.fresh(spark, "t-replace")
    wh.replace("t", spark.range(3))
    view = tables.publish_view(spark, wh.qualified("t"), "t_replace_view")
    assert _ids(view) == [0, 1, 2]
    # Some tasks finish, one fails.
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") > 90, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        wh.replace("t", broken)
    assert _ids(spark.table(wh.qualified("t"))) == _ids(spark.table("t_replace_view")) == [0, 1, 2]
    old = spark.table(wh.qualified("t"))
    wh.replace("t", spark.range(7, 9))
    assert _ids(spark.table("t_replace_view")) == [7, 8]
    assert _ids(old) == [0, 1, 2]  # a query planned before goes on reading what it saw
    # A session that has forgotten the table, or knows an old version of it, finds the latest one.
    spark.sql(f"DROP TABLE {wh.qualified('t')}")
    assert _ids(wh.table("t")) == [7, 8]


def test_a_table_may_change_its_columns(spark):
    wh = Warehouse.fresh(spark, "t-columns")
    wh.replace("t", spark.range(2))
    assert wh.replace("t", spark.range(2).select(F.lit("x").alias("name"))).columns == ["name"]
    assert wh.table("t").columns == ["name"]


def _silver(users, orders, events):
    return {"users": silver.clean_users(users), "orders": silver.clean_orders(orders), "events": silver.clean_events(events)}
