"""Data-quality checks on silver users and orders.

Each check returns its violations as a DataFrame and passes when that is empty. NULL keys are
ignored by the uniqueness, accepted-values and relationship checks; only the not-null check
reports them. Checks are aggregations or anti joins, never collects: the driver only receives
one count per check.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six checks of the gold pipeline, in report order.
CHECK_NAMES = [
    "unique_users_user_id",
    "not_null_users_user_id",
    "accepted_values_users_churn",
    "unique_orders_order_id",
    "relationships_orders_user_id",
    "assert_orders_amount_must_be_above_zero",
]

REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType(), False),
    T.StructField("failures", T.LongType(), False),
    T.StructField("passed", T.BooleanType(), False),
])


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values found in two or more rows, with ``n`` rows each."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is NULL, all columns kept. Empty text is not NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with ``n`` rows each."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key; repeated rows repeat.

    The anti join reads both sides straight from their shuffles, so adaptive execution can
    split a child key that holds a large share of the rows.
    """
    keys = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("__parent_key"))
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("__parent_key"), "left_anti"
    )


def check_nonnegative_total(df: DataFrame, key: str = "user_id", value: str = "amount") -> DataFrame:
    """Groups whose summed value is negative. Zero, positive and NULL totals pass, even when
    single rows are negative; the NULL-key group is one group."""
    return (
        df.groupBy(key)
        .agg(F.sum(value).alias("total_amount"))
        .where(F.col("total_amount") < 0)
    )


def pipeline_checks(silver_users: DataFrame, silver_orders: DataFrame) -> dict[str, DataFrame]:
    """The six checks on silver users and orders, by check name."""
    return {
        "unique_users_user_id": check_unique(silver_users, "user_id"),
        "not_null_users_user_id": check_not_null(silver_users, "user_id"),
        "accepted_values_users_churn": check_accepted_values(silver_users, "churn", [1, 0]),
        "unique_orders_order_id": check_unique(silver_orders, "order_id"),
        "relationships_orders_user_id": check_relationship(silver_orders, "user_id", silver_users, "user_id"),
        "assert_orders_amount_must_be_above_zero": check_nonnegative_total(silver_orders, "user_id", "amount"),
    }


def quality_report(
    spark: SparkSession,
    checks: Mapping[str, DataFrame],
    store_failures: Callable[[str, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """One row per check: ``check_name``, ``failures`` (rows it returns) and ``passed``.

    With ``store_failures``, each check's violations are handed to it first (for example to
    save them as a table) and the count is taken from what it returns, so a stored check is
    computed once. The counts are one union of global aggregates, evaluated as a single job.
    """
    parts = []
    for name, violations in checks.items():
        if store_failures is not None:
            violations = store_failures(name, violations)
        parts.append(violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("check_name"), F.col("failures")
        ))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select("check_name", "failures", (F.col("failures") == 0).alias("passed"))


def all_passed(report: DataFrame) -> bool:
    """True when every check in a report passed (one small global aggregate)."""
    row = report.agg(F.sum(F.when(F.col("passed"), 0).otherwise(1)).alias("bad")).first()
    return row is None or not row["bad"]
