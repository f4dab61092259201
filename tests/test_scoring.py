"""Scoring through the pandas UDF, SQL and a JVM expression agree; training meets its bound."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from churnyard.operators import scoring, training
from churnyard.plans import gold
from churnyard.plans import scoring as scoring_jobs
from churnyard.plans import training as training_jobs


def test_udf_sql_and_expression_scores_agree(spark, sf0001):
    model = scoring_jobs.production_model(spark, sf0001)
    features = gold.gold_of(spark, sf0001)
    both = scoring.score_churn(features, model).select("user_id", "churn_prediction", model.score_column().alias("b"))
    rows = both.collect()
    assert rows
    for r in rows:
        assert math.isclose(r["churn_prediction"], r["b"], rel_tol=1e-12)
    by_sql = sorted((r[0], round(r[1], 12)) for r in scoring_jobs.predict_churn_sql(spark, sf0001).collect())
    by_udf = sorted((r["user_id"], round(r["churn_prediction"], 12)) for r in rows)
    assert by_sql == by_udf


def test_score_ignores_churn_label(spark, sf0001):
    model = scoring_jobs.production_model(spark, sf0001)
    features = gold.gold_of(spark, sf0001)
    flipped = features.withColumn("churn", 1 - F.col("churn"))
    a = {r[0] for r in scoring.score_churn(features, model).select("churn_prediction").collect()}
    b = {r[0] for r in scoring.score_churn(flipped, model).select("churn_prediction").collect()}
    assert a == b


def test_preview_takes_smallest_ids(spark, sf0001):
    preview = scoring_jobs.preview_predictions(spark, sf0001).collect()
    ids = sorted(r["user_id"] for r in gold.gold_of(spark, sf0001).select("user_id").collect())
    assert [r["user_id"] for r in preview] == ids[:10]


def test_trained_model_ranks_churners_higher(spark, sf001):
    predictions = training_jobs.train_churn_model(spark, sf001)
    labels = gold.gold_of(spark, sf001).select("user_id", "churn")
    scored = predictions.join(labels.dropDuplicates(["user_id"]), "user_id")
    assert predictions.count() == gold.gold_of(spark, sf001).count()
    assert training.roc_auc(scored) >= 0.65


def test_training_keeps_all_levels_and_adds_versions(spark, tmp_path):
    # Made-up customers from 120 countries; those of country 7 churn.
    rows = spark.range(1200).selectExpr(
        "concat('c', id % 120) as country", "'web' as canal", "if(id % 5 = 0, null, 'ios') as platform",
        "int(id % 120 = 7) as churn", *[f"id % 3 as {c}" for c in scoring.NUMERIC_INPUTS],
    )
    models = [training_jobs.train_next_version(rows, str(tmp_path / "registry")) for _ in range(2)]
    assert [m.version for m in models] == [1, 2]
    weights = {level: w for (column, level), w in models[1].levels.items() if column == "country"}
    assert len(weights) == 120 and max(weights, key=weights.get) == "c7"
