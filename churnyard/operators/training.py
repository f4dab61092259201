"""Training a logistic churn classifier on the gold features with Spark ML.

The fit is distributed (gradient sums are aggregated over partitions), so the training set
never passes through the driver or one task. The fitted model is written out as coefficient
rows in the same registry layout the scorer reads (model name, version, stage, feature,
weight, registration time), so a trained model scores through the same pandas UDF and SQL
function as a registered one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnyard.operators.scoring import CATEGORICAL_INPUTS, NUMERIC_INPUTS, LogisticChurnModel

REGISTRY_SCHEMA = "model_name string, version int, stage string, feature string, weight double, registered_at timestamp"


def train_logistic(gold: DataFrame, label: str = "churn", reg_param: float = 0.01, max_iter: int = 30):
    """Fit a logistic regression of ``label`` (1/0) on the model inputs; NULL labels are left out.

    Numeric inputs count NULL as 0; every level of a categorical input has a weight of its own, and
    NULL has none. Inputs are standardised inside the fit, and the coefficients are those of the raw
    inputs. Returns the model as a ``LogisticChurnModel``.
    """
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_INPUTS]
    rows = gold.where(F.col(label).isNotNull()).select(*numeric, *CATEGORICAL_INPUTS, F.col(label).cast("double").alias("label"))
    codes, slots = [f"{c}_code" for c in CATEGORICAL_INPUTS], [f"{c}_slots" for c in CATEGORICAL_INPUTS]
    fitted = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL_INPUTS, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=slots),  # leaves out the last code, that of NULL
        VectorAssembler(inputCols=[*NUMERIC_INPUTS, *slots], outputCol="features"),
        LogisticRegression(regParam=reg_param, maxIter=max_iter),
    ]).fit(rows)
    levels = [(c, v) for c, values in zip(CATEGORICAL_INPUTS, fitted.stages[0].labelsArray) for v in values]
    weights = fitted.stages[-1].coefficients.toArray().tolist()
    n = len(NUMERIC_INPUTS)
    return LogisticChurnModel(fitted.stages[-1].intercept, dict(zip(NUMERIC_INPUTS, weights)), dict(zip(levels, weights[n:], strict=True)))


def registry_rows(spark: SparkSession, model: LogisticChurnModel, name: str, version: int, stage: str,
                  registered_at: dt.datetime) -> DataFrame:
    """The model as coefficient rows in the registry layout."""
    rows = [(name, version, stage, "intercept", float(model.intercept), registered_at)]
    rows += [(name, version, stage, f, float(w), registered_at) for f, w in model.numeric.items()]
    rows += [(name, version, stage, f"{c}={v}", float(w), registered_at) for (c, v), w in model.levels.items()]
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


def roc_auc(scored: DataFrame, score: str = "churn_prediction", label: str = "churn", bins: int = 100_000) -> float:
    """Area under the ROC curve of a score in [0, 1] against a 0/1 ``label``.

    Scores are counted in ``bins`` equal-width bins with one hash aggregate; the cumulative
    sums then run over at most ``bins`` rows. Pairs in the same bin count half, so the result
    is exact up to ties within a bin of width 1/bins.
    """
    from pyspark.sql import Window

    rows = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    binned = rows.select(
        F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("long").alias("b"),
        F.col(label).cast("int").alias("y"),
    )
    by_bin = binned.groupBy("b").agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
    w = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_bin.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("num"),
        F.sum("pos").alias("p"), F.sum("neg").alias("n"),
    ).first()
    if not agg["p"] or not agg["n"]:
        return float("nan")
    return float(agg["num"]) / (float(agg["p"]) * float(agg["n"]))
