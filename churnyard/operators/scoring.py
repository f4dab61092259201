"""Scoring gold rows with the registered churn model, from DataFrames or SQL.

The registry holds logistic-regression coefficients, one row per (version, feature). The model
is a small fixed-size object (one weight per feature), so it is read once on the driver behind a
size check and shipped with the scoring function; each Python worker builds its weight arrays
once per task and scores Arrow batches with NumPy, never one row at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from churnyard.functions import unit_draw
from churnyard.operators.features import MODEL_INPUT_COLUMNS

# Gold columns a coefficient may weight directly; NULL counts as 0.
NUMERIC_INPUTS = [
    "age_group", "gender", "order_count", "total_amount", "total_item", "event_count",
    "session_count", "days_since_creation", "days_since_last_activity", "days_last_event",
]
# Gold columns a coefficient may weight by level, written 'column=value'.
CATEGORICAL_INPUTS = ["canal", "country", "platform"]

# A registered model has one row per feature; far more than this is not a model.
MAX_MODEL_FEATURES = 100_000


@dataclass(frozen=True)
class LogisticChurnModel:
    """A logistic churn model: ``p = 1 / (1 + exp(-z))`` with
    ``z = intercept + sum(w * x) + sum(w_level * [column == level])``."""

    intercept: float = 0.0
    numeric: dict[str, float] = field(default_factory=dict)
    levels: dict[tuple[str, str], float] = field(default_factory=dict)
    name: str = "customer_churn"
    version: int | None = None

    @staticmethod
    def from_rows(rows, name: str = "customer_churn", version: int | None = None) -> "LogisticChurnModel":
        intercept, numeric, levels = 0.0, {}, {}
        for feature, weight in rows:
            if feature == "intercept":
                intercept += float(weight)
            elif "=" in feature:
                column, value = feature.split("=", 1)
                levels[(column, value)] = levels.get((column, value), 0.0) + float(weight)
            else:
                numeric[feature] = numeric.get(feature, 0.0) + float(weight)
        return LogisticChurnModel(intercept, numeric, levels, name, version)

    def predict(self, pdf: pd.DataFrame) -> np.ndarray:
        """Scores for a pandas batch holding the model input columns."""
        z = np.full(len(pdf), self.intercept, dtype="float64")
        for column, weight in self.numeric.items():
            if column in pdf:
                z += weight * pd.to_numeric(pdf[column], errors="coerce").fillna(0.0).to_numpy("float64")
        for (column, value), weight in self.levels.items():
            if column in pdf:
                z += weight * (pdf[column] == value).fillna(False).to_numpy("bool").astype("float64")
        return 1.0 / (1.0 + np.exp(-z))

    def score_column(self) -> Column:
        """The same score as a built-in Column expression over gold columns (no Python)."""
        z = F.lit(self.intercept)
        for column, weight in self.numeric.items():
            z = z + F.lit(weight) * F.coalesce(F.col(column).cast("double"), F.lit(0.0))
        for (column, value), weight in self.levels.items():
            z = z + F.when(F.col(column) == F.lit(value), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def load_registered_model(
    registry: DataFrame, name: str = "customer_churn", stage: str = "Production"
) -> LogisticChurnModel:
    """The highest version of ``name`` at ``stage`` from a coefficient registry table
    (model_name, version, stage, feature, weight)."""
    versions = registry.where((F.col("model_name") == name) & (F.col("stage") == stage))
    top = versions.agg(F.max("version").alias("v")).first()
    if top is None or top["v"] is None:
        raise LookupError(f"no {stage} version of model {name!r} is registered")
    rows = versions.where(F.col("version") == top["v"]).select("feature", "weight").limit(MAX_MODEL_FEATURES + 1).collect()
    if len(rows) > MAX_MODEL_FEATURES:
        raise ValueError(f"model {name!r} v{top['v']} has more than {MAX_MODEL_FEATURES} features")
    # Registered rows are unique per (version, feature); repeated copies are one coefficient.
    unique = dict((r["feature"], r["weight"]) for r in rows)
    return LogisticChurnModel.from_rows(unique.items(), name, int(top["v"]))


def load_all_versions(registry: DataFrame, name: str = "customer_churn") -> list[LogisticChurnModel]:
    """Every registered version of a model, whatever its stage, in ascending order."""
    rows = registry.where(F.col("model_name") == name).select("version", "feature", "weight").distinct().limit(MAX_MODEL_FEATURES + 1).collect()
    if len(rows) > MAX_MODEL_FEATURES:
        raise ValueError(f"the versions of model {name!r} have more than {MAX_MODEL_FEATURES} features together")
    weights: dict[int, dict[str, float]] = {}
    for row in rows:
        weights.setdefault(row["version"], {})[row["feature"]] = row["weight"]
    return [LogisticChurnModel.from_rows(weights[v].items(), name, v) for v in sorted(weights)]


def model_udf(model: LogisticChurnModel):
    """A pandas UDF ``struct<model inputs> -> double`` applying ``model``.

    Weights are unpacked once per task (the iterator form), then each Arrow batch is scored
    with vectorised NumPy.
    """
    spec = (model.intercept, dict(model.numeric), dict(model.levels))

    @pandas_udf("double")
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        loaded = LogisticChurnModel(*spec)
        for pdf in batches:
            yield pd.Series(loaded.predict(pdf))

    return predict


def model_inputs_struct() -> Column:
    """The 14 model inputs as one struct, in the scoring order."""
    return F.struct(*[F.col(c) for c in MODEL_INPUT_COLUMNS])


def register_model_sql(spark: SparkSession, name: str, model: LogisticChurnModel):
    """Make the model callable from SQL as ``name(struct(...))``."""
    return spark.udf.register(name, model_udf(model))


def score_churn(features: DataFrame, model: LogisticChurnModel) -> DataFrame:
    """``churn_prediction`` first, then every feature column unchanged and in order."""
    udf = model_udf(model)
    return features.select(udf(model_inputs_struct()).alias("churn_prediction"), *features.columns)


def baseline_score(features: DataFrame, seed: int = 42) -> DataFrame:
    """A repeatable coin flip per user, for runs with no model: 1.0 when the draw of
    ``'{seed}:baseline:{user_id}'`` is below 0.5, else 0.0."""
    flip = F.when(unit_draw(F.col("user_id"), seed, "baseline") < 0.5, 1.0).otherwise(0.0)
    return features.select(flip.alias("churn_prediction"), *features.columns)


def preview_predictions(predictions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest user ids, projected for display (a top-k, not a sort
    of the whole table)."""
    return (
        predictions.select("user_id", "platform", "country", "firstname", "lastname", "churn_prediction")
        .orderBy(F.col("user_id").asc_nulls_last())
        .limit(n)
    )


__all__ = [
    "CATEGORICAL_INPUTS",
    "LogisticChurnModel",
    "NUMERIC_INPUTS",
    "baseline_score",
    "load_registered_model",
    "model_inputs_struct",
    "model_udf",
    "preview_predictions",
    "register_model_sql",
    "score_churn",
]
