"""Scoring jobs: gold rows scored by the registered model, from DataFrames or SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnyard.operators import audience, drift, model_selection, scoring, weekly
from churnyard.operators.features import MODEL_INPUT_COLUMNS
from churnyard.plans.gold import gold_of
from churnyard.plans.warehouse import Warehouse
from churnyard.session import DEFAULT_AS_OF
from churnyard.sources import feeds, tables

PREDICT_FUNCTION = "predict_churn"


def production_model(spark: SparkSession, data_dir: str) -> scoring.LogisticChurnModel:
    return scoring.load_registered_model(feeds.churn_model_table(spark, data_dir), "customer_churn", "Production")


def publish_predictions(warehouse: Warehouse, gold: DataFrame, model: scoring.LogisticChurnModel) -> DataFrame:
    """Replace the predictions table by the scores of all gold rows. Readers see the old rows until
    all new ones are written, also if the job stops before that."""
    return warehouse.replace("churn_prediction", scoring.score_churn(gold, model))


def score_churn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every gold row with the production model and replace the predictions table."""
    return publish_predictions(Warehouse.fresh(spark, "predictions"), gold_of(spark, data_dir), production_model(spark, data_dir))


def churn_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the predictions as a view and summarise it by country, channel and platform."""
    warehouse = Warehouse.fresh(spark, "dashboard")
    publish_predictions(warehouse, gold_of(spark, data_dir), production_model(spark, data_dir))
    view = tables.publish_view(spark, warehouse.qualified("churn_prediction"), "churn_predictions_view")
    return audience.churn_by_segment(view)


def churn_email_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the e-mail addresses of customers likely to churn, each once."""
    return audience.campaign_addresses(score_churn_predictions(spark, data_dir), feeds.feed_users(spark, data_dir))


def churn_by_shop_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the parts of the shop whose visitors are likely to churn."""
    return audience.churn_by_section(score_churn_predictions(spark, data_dir), feeds.feed_events(spark, data_dir))


def weekly_churn_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers as they stood at each week's end, and count the likely churners who came back."""
    users, orders, events = (feeds.feed(spark, data_dir, name) for name in ("users", "orders", "events"))
    weeks = weekly.landed_weeks(users, orders, events)
    every_week = spark.createDataFrame([(week,) for week in weeks], "week_end date")
    if not weeks:
        weeks = [DEFAULT_AS_OF.date()]
    gold = weekly.features_by_week(users, orders, events, weeks)
    scored = scoring.score_churn(gold, production_model(spark, data_dir)).select("week_end", "user_id", "churn_prediction")
    tracked = every_week.join(weekly.returning_churners(scored, weekly.active_weeks(orders, events)), "week_end", "left")
    counts = ("customers", "predicted_churners", "returned_churners")
    return tracked.withColumns({c: F.coalesce(c, F.lit(0)) for c in counts})


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the model's inputs moved from 2026-01-05 to 2026-01-19, from one pass over the feeds."""
    dates = [dt.date(2026, 1, 5), dt.date(2026, 1, 19)]
    landed = F.col(feeds.WRITE_TIME) < F.lit(dt.datetime.combine(dates[-1], dt.time()))
    gold = weekly.features_by_week(*(feeds.feed(spark, data_dir, name).where(landed) for name in ("users", "orders", "events")), dates)
    return drift.input_drift(*(gold.where(F.col("week_end") == F.lit(date)) for date in dates))


def promote_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all registered model versions on labelled gold rows, and store a registry in which the
    best one is in production."""
    registry = feeds.churn_model_table(spark, data_dir)
    scores = model_selection.scores_by_version(gold_of(spark, data_dir), scoring.load_all_versions(registry))
    warehouse = Warehouse.fresh(spark, "promotion")
    areas = warehouse.replace("model_comparison", model_selection.roc_areas(scores))
    report, promoted = model_selection.promote_best(registry, areas)
    warehouse.replace("model_registry", promoted)
    return report


def predict_churn_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the production model as the SQL function ``predict_churn`` and score gold rows
    with a SQL query."""
    model = production_model(spark, data_dir)
    scoring.register_model_sql(spark, PREDICT_FUNCTION, model)
    view = "gold_churn_features_view"
    gold_of(spark, data_dir).createOrReplaceTempView(view)
    inputs = ", ".join(f"`{c}`" for c in MODEL_INPUT_COLUMNS)
    return spark.sql(
        f"SELECT user_id, {PREDICT_FUNCTION}(struct({inputs})) AS churn_prediction FROM {view}"
    )


def baseline_churn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.baseline_score(gold_of(spark, data_dir), seed=42)


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model = production_model(spark, data_dir)
    return scoring.preview_predictions(scoring.score_churn(gold_of(spark, data_dir), model), 10)
