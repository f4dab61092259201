"""Comparing all versions of a churn model on labelled rows, and promoting the best one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnyard.operators.scoring import LogisticChurnModel

# Scores are rounded to this many decimals before they are ranked.
DECIMALS = 9
# Scores are ranked within steps of this width, so no task ranks more than a step's distinct scores.
STEPS = 10_000


def scores_by_version(gold: DataFrame, models: list[LogisticChurnModel]) -> DataFrame:
    """(version, score, label) for every labelled gold row and model version, from one pass."""
    scores = F.array(*[F.struct(F.lit(m.version).alias("version"), F.round(m.score_column(), DECIMALS).alias("score")) for m in models])
    labelled = gold.where(F.col("churn").isNotNull())
    return labelled.select(F.explode(scores).alias("s"), F.col("churn").alias("label")).select("s.version", "s.score", "label")


def roc_areas(scores: DataFrame) -> DataFrame:
    """The exact area under the ROC curve for each version: (version, labelled_rows, roc_auc).

    It is the share of pairs of a row labelled 1 and one labelled 0 in which the first has the higher
    score; equal scores count half. NULL if there is no such pair. ``scores`` is (version, score from 0
    to 1, label). Pairs are not formed: a score's rank is the number of rows in lower steps plus that of
    lower scores in its step.
    """
    counts = scores.groupBy("version", F.floor(F.col("score") * STEPS).alias("step"), "score").agg(
        F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros")
    )
    before = Window.partitionBy("version").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = counts.groupBy("version", "step").agg(F.sum("zeros").alias("zeros")).select(
        "version", "step", F.coalesce(F.sum("zeros").over(before), F.lit(0)).alias("lower_steps")
    )
    lower = Window.partitionBy("version", "step").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("lower", F.coalesce(F.sum("zeros").over(lower), F.lit(0))).join(steps, ["version", "step"])
    # Twice the number of pairs won, in whole numbers, so that equal areas come out equal.
    won = F.col("ones").cast("decimal(18,0)") * (2 * (F.col("lower_steps") + F.col("lower")) + F.col("zeros")).cast("decimal(19,0)")
    totals = ranked.groupBy("version").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"), F.sum(won).alias("won"))
    pairs = F.col("ones").cast("double") * F.col("zeros")
    return totals.select(
        "version", (F.col("ones") + F.col("zeros")).alias("labelled_rows"), F.when(pairs > 0, F.col("won").cast("double") / (2 * pairs)).alias("roc_auc")
    )


def promote_best(registry: DataFrame, areas: DataFrame, name: str = "customer_churn") -> tuple[DataFrame, DataFrame]:
    """Put the version with the largest area into production; return (report, registry with new stages).

    Ties go to the higher version. A version that was in production is archived. Without any area no
    stage changes. Versions without labelled rows are reported with 0 rows.
    """
    best = areas.where(F.col("roc_auc").isNotNull()).orderBy(F.desc("roc_auc"), F.desc("version")).first()
    stage, changed = F.col("stage"), F.col("stage")
    if best is not None:
        changed = F.when(F.col("version") == best["version"], "Production").when(stage == "Production", "Archived").otherwise(stage)
    versions = registry.where(F.col("model_name") == name).groupBy("version").agg(F.max("stage").alias("stage"))
    report = versions.join(areas, "version", "left").select(
        "version", F.coalesce("labelled_rows", F.lit(0)).alias("labelled_rows"), "roc_auc", stage.alias("old_stage"), changed.alias("new_stage")
    )
    return report, registry.withColumn("stage", F.when(F.col("model_name") == name, changed).otherwise(stage))
