"""Data-check jobs over silver users and orders built from the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnyard.operators import quality
from churnyard.plans.gold import silver_orders_of, silver_users_of
from churnyard.plans.warehouse import Warehouse

AMOUNT_CHECK = "assert_orders_amount_must_be_above_zero"


def check_user_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(silver_users_of(spark, data_dir), "user_id")


def check_user_id_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(silver_users_of(spark, data_dir), "user_id")


def check_churn_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(silver_users_of(spark, data_dir), "churn", [1, 0])


def check_order_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(silver_orders_of(spark, data_dir), "order_id")


def check_order_user_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_relationship(silver_orders_of(spark, data_dir), "user_id", silver_users_of(spark, data_dir), "user_id")


def store_amount_failures(warehouse: Warehouse):
    """A ``store_failures`` hook that saves the amount check's violations as a table."""

    def store(name: str, violations: DataFrame) -> DataFrame:
        if name == AMOUNT_CHECK:
            return warehouse.replace(AMOUNT_CHECK, violations)
        return violations

    return store


def quarantine_negative_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the users whose summed amount is negative as a table; silver orders are untouched."""
    violations = quality.check_nonnegative_total(silver_orders_of(spark, data_dir), "user_id", "amount")
    return Warehouse.fresh(spark, "quarantine").replace(AMOUNT_CHECK, violations)


def data_quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six checks, storing the amount failures as a table, and report each check."""
    warehouse = Warehouse.fresh(spark, "checks")
    checks = quality.pipeline_checks(silver_users_of(spark, data_dir), silver_orders_of(spark, data_dir))
    return quality.quality_report(spark, checks, store_amount_failures(warehouse))
