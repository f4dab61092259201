"""Training job: fit a churn classifier on the gold features and score every gold row."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnyard.operators import scoring, training
from churnyard.operators.features import MODEL_INPUT_COLUMNS
from churnyard.plans.gold import gold_of
from churnyard.plans.warehouse import Warehouse
from churnyard.session import shared_root

TRAINED_MODEL = "customer_churn_trained"


def train_next_version(gold: DataFrame, registry: str) -> scoring.LogisticChurnModel:
    """Train on gold rows with a churn label, add the model to the registry folder as its next
    version, and return it as stored. One training run at a time may write a registry."""
    spark = gold.sparkSession
    try:
        past = spark.read.schema(training.REGISTRY_SCHEMA).parquet(registry).where(F.col("model_name") == TRAINED_MODEL)
        version = (past.agg(F.max("version")).first()[0] or 0) + 1
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        version = 1
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = training.registry_rows(spark, training.train_logistic(gold), TRAINED_MODEL, version, "Staging", now)
    rows.write.mode("append").parquet(registry)
    return scoring.load_registered_model(spark.read.parquet(registry), TRAINED_MODEL, "Staging")


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a churn model, store it as the next version in the shared folder's registry, and score
    every gold row with it."""
    warehouse = Warehouse.fresh(spark, "training")
    gold = warehouse.replace("gold_churn_features", gold_of(spark, data_dir))
    model = train_next_version(gold, f"{shared_root(spark)}/churnyard/model_registry")
    return scoring.score_churn(gold, model).select("user_id", "churn_prediction")


def score_trained_model_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the next model version, and score every gold row with it twice: by its SQL
    function, and by its weights in a plain column expression."""
    warehouse = Warehouse.fresh(spark, "training-sql")
    gold = warehouse.replace("gold_churn_features", gold_of(spark, data_dir))
    model = train_next_version(gold, f"{shared_root(spark)}/churnyard/model_registry")
    scoring.register_model_sql(spark, "predict_trained_churn", model)
    gold.select("*", model.score_column().alias("direct_prediction")).createOrReplaceTempView("gold_with_direct_scores")
    inputs = ", ".join(f"`{c}`" for c in MODEL_INPUT_COLUMNS)
    return spark.sql(
        f"SELECT user_id, {model.version} AS model_version, predict_trained_churn(struct({inputs})) AS sql_prediction, "
        "direct_prediction FROM gold_with_direct_scores"
    )
