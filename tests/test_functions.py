"""Column functions and small operators on hand-written rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from churnyard.functions import (
    hash_email,
    mask_url_host,
    parse_feed_timestamp,
    scale_round,
    title_case,
    to_int,
    unit_draw,
)
from churnyard.operators import features, quality, silver, stats
from churnyard.operators.labels import risk_column


def _one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_title_case_per_character(spark):
    names = ["mcDONALD o'neil anne-marie", " ıKA", "straße", "LUİCASCAS", "İSTANBUL", "  double  space ", "", None]
    got = [r[0] for r in _one_col(spark, names, "s string").select(title_case("s")).collect()]
    assert got == ["Mcdonald O'neil Anne-marie", " Ika", "Straße", "Luicascas", "İstanbul", "  Double  Space ", "", None]
    for src, out in zip(names, got):
        if src is not None:
            assert len(src) == len(out)


def test_parse_feed_timestamp_is_strict(spark):
    texts = ["12-31-2025 23:59:59", "1-5-2026 01:02:03", "02-30-2026 01:02:03", "2026-01-05 10:00:00",
             "01-07-2026", "", "junk", "12-31-2025 23:59:59 ", None]
    got = [r[0] for r in _one_col(spark, texts, "s string").select(parse_feed_timestamp("s")).collect()]
    assert got[0] == dt.datetime(2025, 12, 31, 23, 59, 59)
    assert got[1:] == [None] * 8


def test_to_int_truncates_and_nulls_out_of_range(spark):
    vals = [2.7, -2.7, 27.9, -27.9, -0.5, 3e10, None]
    got = [r[0] for r in _one_col(spark, vals, "x double").select(to_int("x")).collect()]
    assert got == [2, -2, 27, -27, 0, None, None]


def test_hash_email_known_digest(spark):
    got = _one_col(spark, ["abc", " abc", None], "s string").select(hash_email("s")).collect()
    assert got[0][0] == "a9993e364706816aba3e25717850c26c9cd0d89d"
    assert got[1][0] != got[0][0]
    assert got[2][0] is None


def test_mask_url_host_examples_and_idempotence(spark):
    base = "https://shop.example.com/"
    urls = ["https://cdn.example.org:8443/cart/7", "http://shop.example.com/home/1?ref=mail", "https://m.example.net", None]
    df = _one_col(spark, urls, "u string").select(mask_url_host("u", base).alias("m"))
    got = [r[0] for r in df.collect()]
    assert got == ["https://shop.example.com/cart/7", "https://shop.example.com/home/1?ref=mail", "https://m.example.net", None]
    twice = [r[0] for r in df.select(mask_url_host("m", base)).collect()]
    assert twice == got


def test_scale_round_halves_away_from_zero(spark):
    got = [r[0] for r in _one_col(spark, [54.5, -55.5, 5.5, None], "x double").select(scale_round("x", 0.5, 0.25)).collect()]
    assert got == [28.0, -28.0, 3.0, None]


def test_unit_draw_matches_md5_rule(spark):
    import hashlib

    got = _one_col(spark, ["abc", None], "k string").select(unit_draw("k", 42, "label")).collect()
    expect = int(hashlib.md5(b"42:label:abc").hexdigest()[:8], 16) / 2**32
    assert got[0][0] == expect
    assert got[1][0] is None


def _events(spark, rows):
    return spark.createDataFrame(rows, "user_id string, session_id string, event_id string, date string, "
                                       "platform string, action string, url string")


def test_event_stats_edge_cases(spark):
    # Made-up events: text order differs from time order across the year boundary, and the
    # earliest event of user b has no platform.
    ev = _events(spark, [
        ("a", "s1", "e1", "12-31-2025 10:00:00", "ios", "view", "u"),
        ("a", "s1", "e2", "01-01-2026 09:00:00", "android", "view", "u"),
        ("a", None, "e3", "junk", "other", "view", "u"),
        ("b", "s9", "e5", "01-02-2026 00:00:00", None, "log", "u"),
        ("b", "s9", "e6", "01-03-2026 00:00:00", "ios", "log", "u"),
    ])
    got = {r["user_id"]: r for r in stats.event_stats(ev).collect()}
    assert got["a"]["platform"] == "ios"
    assert got["a"]["event_count"] == 3 and got["a"]["session_count"] == 1
    assert got["a"]["last_event"] == dt.datetime(2026, 1, 1, 9, 0, 0)
    assert got["b"]["platform"] is None


def test_quarantine_reports_only_negative_totals(spark):
    orders = spark.createDataFrame(
        [(-5, "u1"), (10, "u1"), (0, "u2"), (None, "u3"), (-5, "u4"), (2, "u4")], "amount int, user_id string"
    )
    got = quality.check_nonnegative_total(orders).collect()
    assert [(r["user_id"], r["total_amount"]) for r in got] == [("u4", -3)]


def test_checks_on_empty_inputs_pass(spark):
    users = silver.clean_users(spark.createDataFrame([], "id string, firstname string, lastname string, email string, "
                                                         "address string, canal string, country string, creation_date string, "
                                                         "last_activity_date string, gender double, age_group double, churn boolean"))
    orders = silver.clean_orders(spark.createDataFrame([], "user_id string, id string, transaction_date string, "
                                                           "item_count double, amount double"))
    report = quality.quality_report(spark, quality.pipeline_checks(users, orders)).collect()
    assert len(report) == 6 and all(r["passed"] for r in report)


def test_gold_counts_are_not_multiplied(spark):
    users = silver.clean_users(spark.createDataFrame(
        [("u1", "A", "B", "a@x", "addr", "WEBAPP", "FR", "01-01-2025 00:00:00", "01-10-2026 00:00:00", 1.0, 3.0, True)],
        "id string, firstname string, lastname string, email string, address string, canal string, country string, "
        "creation_date string, last_activity_date string, gender double, age_group double, churn boolean"))
    orders = silver.clean_orders(spark.createDataFrame(
        [("u1", "o1", "01-02-2026 00:00:00", 1.0, 2.7), ("u1", "o2", "01-03-2026 00:00:00", 2.0, 2.7)],
        "user_id string, id string, transaction_date string, item_count double, amount double"))
    events = silver.clean_events(_events(spark, [("u1", "s", f"e{i}", "01-20-2026 23:00:00", "ios", "view", "u") for i in range(3)]))
    row = features.churn_features(users, orders, events).collect()[0]
    assert (row["order_count"], row["event_count"], row["total_amount"]) == (2, 3, 4)
    assert row["days_last_event"] == 1


def test_risk_rules_null_operand_does_not_hold(spark):
    df = spark.createDataFrame(
        [(None, None, None, None, None, None, "FR", "junk")],
        "order_count long, item_sum double, platform string, action_count long, gender double, age_group double, "
        "country string, creation_date string",
    )
    assert df.select(risk_column()).first()[0] == 25
    usa = df.withColumn("country", F.lit("USA"))
    assert usa.select(risk_column()).first()[0] == 85


def test_title_case_keeps_the_length(spark):
    names = ["ßeta", "ŉom", "ﬁn Ada", "ΐota", "  éVA  mcNAME"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(title_case("n")).collect()]
    assert got == ["ßeta", "ŉom", "ﬁn Ada", "ΐota", "  Éva  Mcname"]
