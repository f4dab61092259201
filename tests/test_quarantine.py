"""Setting aside rows that fail the data checks."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from churnyard.plans import quarantine
from churnyard.plans.warehouse import Warehouse

T = [dt.datetime(2026, 1, day) for day in (1, 2)]


def test_rows_are_set_aside_without_a_shuffle_of_all_orders(spark, monkeypatch):
    # Made-up users and orders.
    users = [(f"u{n}", "A", T[0]) for n in range(5000)] + [("u1", "B", T[1]), ("u2", None, T[0]), ("u2", None, T[0]), (None, "C", T[0])]
    orders = [(f"o{n}", f"u{n}", 5.0, T[0]) for n in range(5000)]
    orders += [("o1", "u1", 7.0, T[1]), ("o2", "u2", 5.0, T[0]), ("x1", "nobody", 1.0, T[0]), ("x2", "u3", -9.0, T[0]), (None, None, 2.0, T[0])]
    plans, replace = {}, Warehouse.replace

    def noted(self, name, df):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return replace(self, name, df)

    monkeypatch.setattr(Warehouse, "replace", noted)
    wh = Warehouse.fresh(spark, "t-aside")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")  # less than the users take
    try:
        kept_users, kept_orders = quarantine.set_aside(
            wh, spark.createDataFrame(users, "id string, name string, insert_timestamp timestamp"),
            spark.createDataFrame(orders, "id string, user_id string, amount double, insert_timestamp timestamp"),
        )
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning" not in plans["known_orders"] + plans["kept_orders"]
    assert kept_users.count() == 5000
    assert {r.id: r.name for r in kept_users.where("id in ('u1', 'u2')").collect()} == {"u1": "B", "u2": "A"}
    gone = wh.table("set_aside_users").select("failed_check", "copies", "id", "name").collect()
    assert Counter(map(tuple, gone)) == Counter([
        ("unique_users_user_id", 1, "u1", "A"), ("unique_users_user_id", 2, "u2", None), ("not_null_users_user_id", 1, None, "C"),
    ])
    assert kept_orders.count() == 5000  # all first ones but that of u3, and the one without an id
    gone = wh.table("set_aside_orders").select("failed_check", "copies", "id", "amount").collect()
    assert Counter(map(tuple, gone)) == Counter([
        ("unique_orders_order_id", 1, "o1", 5.0), ("unique_orders_order_id", 1, "o2", 5.0), ("relationships_orders_user_id", 1, "x1", 1.0),
        ("assert_orders_amount_must_be_above_zero", 1, "o3", 5.0), ("assert_orders_amount_must_be_above_zero", 1, "x2", -9.0),
    ])
