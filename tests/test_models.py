"""Model versions: comparing, promoting, tracking week by week, and scoring through SQL."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from churnyard.operators import features, model_selection, scoring, silver, weekly
from churnyard.plans import scoring as scoring_jobs
from churnyard.plans import training as training_jobs
from churnyard.plans.warehouse import Warehouse
from churnyard.sources import feeds


def test_roc_area_equals_counting_all_pairs(spark):
    draw = random.Random(8)
    # Many ties, both ends of the range, and a version with one label only.
    rows = [(v, draw.choice([0.0, 1.0, 0.5, 0.50001, round(draw.random(), 2), round(draw.random(), 9)]), draw.randint(0, 1)) for v in (1, 2) for _ in range(300)]
    rows += [(3, 0.5, 1), (3, 0.7, 1)]
    found = {r.version: (r.labelled_rows, r.roc_auc) for r in model_selection.roc_areas(spark.createDataFrame(rows, "version int, score double, label int")).collect()}
    for version in (1, 2):
        ones, zeros = ([s for v, s, y in rows if (v, y) == (version, label)] for label in (1, 0))
        won = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
        assert found[version] == (300, won / (len(ones) * len(zeros)))
    assert found[3] == (2, None)


def test_the_best_version_is_promoted_and_used(spark, sf0001):
    registry = feeds.churn_model_table(spark, sf0001)
    areas = spark.createDataFrame([(1, 9, 0.7), (2, 9, 0.7), (3, 9, None)], "version int, labelled_rows long, roc_auc double")
    report, promoted = model_selection.promote_best(registry.withColumn("stage", F.when(F.col("version") == 3, "Production").otherwise("Staging")), areas)
    assert {r.version: (r.old_stage, r.new_stage) for r in report.collect()} == {1: ("Staging", "Staging"), 2: ("Staging", "Production"), 3: ("Production", "Archived")}
    stored = Warehouse.fresh(spark, "t-registry").replace("model_registry", promoted)
    assert scoring.load_registered_model(stored).version == 2
    report, same = model_selection.promote_best(registry, areas.where("version = 3"))
    assert report.where("old_stage <> new_stage").count() == 0 and scoring.load_registered_model(same).version == 2


def test_weeks_equal_features_built_from_the_rows_landed_so_far(spark, odd_dir):
    users, orders, events = (feeds.feed(spark, odd_dir, name) for name in ("users", "orders", "events"))
    weeks = weekly.landed_weeks(users, orders, events)
    assert len(weeks) > 3 and all(week.weekday() == 0 for week in weeks)
    found = weekly.features_by_week(users, orders, events, weeks).cache()
    for week in weeks[1:4]:
        end = dt.datetime.combine(week, dt.time())
        landed = [f.where(F.col("insert_timestamp") < F.lit(end)) for f in (users, orders, events)]
        wanted = features.churn_features(silver.clean_users(landed[0]), silver.clean_orders(landed[1]), silver.clean_events(landed[2]), end)
        rows = found.where(F.col("week_end") == F.lit(week)).drop("week_end")
        assert wanted.count() == rows.count() and not wanted.exceptAll(rows).count()


def test_returning_churners_are_counted_once_and_by_the_week_after(spark):
    monday, next_monday = dt.date(2026, 1, 5), dt.date(2026, 1, 12)
    scored = [(monday, "a", 0.2), (monday, "a", 0.9), (monday, "b", 0.5), (monday, "c", 0.1), (next_monday, "a", 0.9)]
    active = [("a", next_monday), ("c", next_monday), ("b", monday)]
    found = weekly.returning_churners(
        spark.createDataFrame(scored, "week_end date, user_id string, churn_prediction double"), spark.createDataFrame(active, "user_id string, week_end date")
    )
    rows = {r.week_end: r for r in found.collect()}
    assert tuple(rows[monday])[1:2] + tuple(rows[monday])[3:] == (3, 2, 1) and math.isclose(rows[monday].avg_prediction, 0.5)
    assert tuple(rows[next_monday])[3:] == (1, 0)


def test_sql_and_direct_scores_of_a_trained_version_agree(spark, sf0001, monkeypatch):
    first, second = (training_jobs.score_trained_model_sql(spark, sf0001).collect() for _ in range(2))
    assert first and {r.model_version + 1 for r in first} == {r.model_version for r in second}
    assert all(0 <= r.sql_prediction <= 1 and abs(r.sql_prediction - r.direct_prediction) < 1e-9 for r in first + second)
    # NULL inputs and text unseen in training.
    odd = spark.createDataFrame([(None,) * 14, ("u", None, "unseen", "", None, 1, None, None, "é", None, 0, None, -5, None)],
                                "user_id string, age_group int, canal string, country string, gender int, order_count long, total_amount long, total_item long, "
                                "platform string, event_count long, session_count long, days_since_creation int, days_since_last_activity int, days_last_event int")
    model = scoring_jobs.production_model(spark, sf0001)
    scoring.register_model_sql(spark, "predict_odd", model)
    odd.select("*", model.score_column().alias("direct")).createOrReplaceTempView("odd_gold")
    for row in spark.sql(f"SELECT direct, predict_odd(struct({', '.join(features.MODEL_INPUT_COLUMNS)})) AS by_sql FROM odd_gold").collect():
        assert abs(row.direct - row.by_sql) < 1e-9
