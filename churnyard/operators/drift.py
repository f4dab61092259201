"""How far the inputs of the churn model have moved between two sets of gold rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnyard.operators.scoring import CATEGORICAL_INPUTS, NUMERIC_INPUTS

# Numbers are added up within steps of this width first, so no task orders more distinct values than that.
STEP = 1 << 16


def _inputs(gold: DataFrame, is_current: bool) -> DataFrame:
    """One row per gold row and model input: (feature, number, text, baseline, current)."""
    columns = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("long").alias("number"), F.lit(None).cast("string").alias("text")) for c in NUMERIC_INPUTS]
    columns += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("long").alias("number"), F.col(c).alias("text")) for c in CATEGORICAL_INPUTS]
    counted = F.lit(int(not is_current)).alias("baseline"), F.lit(int(is_current)).alias("current")
    return gold.select(F.explode(F.array(*columns)).alias("i"), *counted).select("i.*", "baseline", "current")


def input_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Per model input: its share of NULLs in both sets, and its drift from 0 (alike) to 1.

    The drift of a number is the greatest difference between the sets' shares of values up to any limit; that
    of a text is half the sum of the differences of each value's shares. Both look at values that are not
    NULL, and are NULL if a set has none. Repeated rows count each time.
    """
    counts = _inputs(baseline, False).union(_inputs(current, True)).groupBy("feature", "number", "text").agg(
        F.sum("baseline").alias("baseline"), F.sum("current").alias("current")
    )
    empty = F.col("number").isNull() & F.col("text").isNull()
    totals = counts.groupBy("feature").agg(*[
        F.coalesce(F.sum(F.when(which, F.col(side))), F.lit(0)).alias(f"{side}_{name}")
        for side in ("baseline", "current") for name, which in (("nulls", empty), ("values", ~empty))
    ])
    values = counts.where(~empty).withColumn("step", F.floor(F.col("number") / STEP))
    before = Window.partitionBy("feature").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = values.groupBy("feature", "step").agg(F.sum("baseline").alias("b"), F.sum("current").alias("c")).select(
        "feature", F.col("step").alias("own_step"), *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in ("b", "c")]
    )
    upto = Window.partitionBy("feature", "step").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = values.withColumns({"b": F.sum("baseline").over(upto), "c": F.sum("current").over(upto)}).join(
        steps.withColumnRenamed("feature", "of"), (F.col("feature") == F.col("of")) & F.col("step").eqNullSafe(F.col("own_step"))
    ).drop("of").join(totals, "feature")

    def apart(b, c):
        return F.abs(b / F.nullif("baseline_values", F.lit(0)) - c / F.nullif("current_values", F.lit(0)))

    drift = placed.groupBy("feature").agg(
        F.max(F.when(F.col("number").isNotNull(), apart(F.col("b_before") + F.col("b"), F.col("c_before") + F.col("c")))).alias("of_numbers"),
        (F.sum(F.when(F.col("text").isNotNull(), apart(F.col("baseline"), F.col("current")))) / 2).alias("of_texts"),
    )
    every = current.sparkSession.createDataFrame([(c,) for c in (*NUMERIC_INPUTS, *CATEGORICAL_INPUTS)], "feature string")
    shares = [(F.col(f"{s}_nulls") / F.nullif(F.col(f"{s}_nulls") + F.col(f"{s}_values"), F.lit(0))).alias(f"{s}_null_share") for s in ("baseline", "current")]
    return every.join(totals, "feature", "left").join(drift, "feature", "left").select("feature", *shares, F.coalesce("of_numbers", "of_texts").alias("drift"))
