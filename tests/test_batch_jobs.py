"""Batch jobs over whole feed tables compared with their DuckDB statements."""

from __future__ import annotations

import pytest

from churnyard.operators import profiles
from churnyard.plans import checks, columns, duckdb_sql as sql, gold, labelling, quarantine, scoring
from churnyard.sources import feeds
from conftest import assert_same_multiset, duck

CASES = {
    "churn_features": (gold.churn_features_table, sql.CHURN_FEATURES_SQL),
    "order_stats": (gold.order_stats, sql.ORDER_STATS_SQL),
    "event_stats": (gold.event_stats, sql.EVENT_STATS_SQL),
    "distinct_sessions": (gold.distinct_sessions, sql.DISTINCT_SESSIONS_SQL),
    "first_platform": (gold.first_platform, sql.FIRST_PLATFORM_SQL),
    "join_user_stats": (gold.join_user_stats, sql.JOIN_USER_STATS_SQL),
    "recency_features": (gold.recency_features, sql.RECENCY_FEATURES_SQL),
    "bronze_row_counts": (gold.bronze_row_counts, sql.BRONZE_ROW_COUNTS_SQL),
    "build_silver_users": (gold.build_silver_users, sql.SILVER_USERS_SQL),
    "build_silver_orders": (gold.build_silver_orders, sql.SILVER_ORDERS_SQL),
    "build_silver_events": (gold.build_silver_events, sql.SILVER_EVENTS_SQL),
    "hash_email": (columns.hash_email, sql.HASH_EMAIL_SQL),
    "title_case_names": (columns.title_case_names, sql.TITLE_CASE_NAMES_SQL),
    "parse_feed_dates": (columns.parse_feed_dates, sql.PARSE_FEED_DATES_SQL),
    "truncate_to_int": (columns.truncate_to_int, sql.TRUNCATE_TO_INT_SQL),
    "flag_to_int": (columns.flag_to_int, sql.FLAG_TO_INT_SQL),
    "calendar_parts": (columns.calendar_parts, sql.CALENDAR_PARTS_SQL),
    "format_feed_timestamp": (columns.format_feed_timestamp_job, sql.FORMAT_FEED_TIMESTAMP_SQL),
    "mask_url_host": (columns.mask_url_host, sql.MASK_URL_HOST_SQL),
    "scale_round": (columns.scale_round, sql.SCALE_ROUND_SQL),
    "sample_label": (columns.sample_label, sql.SAMPLE_LABEL_SQL),
    "stamp_batch": (columns.stamp_batch, sql.STAMP_BATCH_SQL),
    "union_batches": (columns.union_batches, sql.UNION_BATCHES_SQL),
    "order_rollup": (labelling.order_rollup, sql.ORDER_ROLLUP_SQL),
    "event_rollup": (labelling.event_rollup, sql.EVENT_ROLLUP_SQL),
    "join_activity": (labelling.join_activity, sql.JOIN_ACTIVITY_SQL),
    "join_profile": (labelling.join_profile, sql.JOIN_PROFILE_SQL),
    "churn_risk": (labelling.churn_risk, sql.CHURN_RISK_SQL),
    "label_users": (labelling.label_users, sql.LABEL_USERS_SQL),
    "check_user_id_unique": (checks.check_user_id_unique, sql.CHECK_USER_ID_UNIQUE_SQL),
    "check_user_id_not_null": (checks.check_user_id_not_null, sql.CHECK_USER_ID_NOT_NULL_SQL),
    "check_churn_values": (checks.check_churn_values, sql.CHECK_CHURN_VALUES_SQL),
    "check_order_id_unique": (checks.check_order_id_unique, sql.CHECK_ORDER_ID_UNIQUE_SQL),
    "check_order_user_exists": (checks.check_order_user_exists, sql.CHECK_ORDER_USER_EXISTS_SQL),
    "quarantine_negative_totals": (checks.quarantine_negative_totals, sql.QUARANTINE_NEGATIVE_TOTALS_SQL),
    "data_quality_tests": (checks.data_quality_tests, sql.DATA_QUALITY_TESTS_SQL),
    "score_churn_predictions": (scoring.score_churn_predictions, sql.SCORE_CHURN_PREDICTIONS_SQL),
    "predict_churn_sql": (scoring.predict_churn_sql, sql.PREDICT_CHURN_SQL_SQL),
    "user_profile_history": (gold.user_profile_history, sql.USER_PROFILE_HISTORY_SQL),
    "quarantine_and_score": (quarantine.quarantine_and_score, sql.QUARANTINE_AND_SCORE_SQL),
    "churn_dashboard": (scoring.churn_dashboard, sql.CHURN_DASHBOARD_SQL),
    "churn_email_campaign": (scoring.churn_email_campaign, sql.CHURN_EMAIL_CAMPAIGN_SQL),
    "churn_by_shop_section": (scoring.churn_by_shop_section, sql.CHURN_BY_SHOP_SECTION_SQL),
    "baseline_churn_score": (scoring.baseline_churn_score, sql.BASELINE_CHURN_SCORE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    from conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    job, statement = CASES[name]
    assert_same_multiset(job(spark, data_dir), duck(data_dir), statement)


def test_profile_history_does_not_change_with_rows_it_knows(spark, odd_dir):
    users = feeds.feed_users(spark, odd_dir)
    history = profiles.extend_history(None, users).cache()
    again = profiles.extend_history(history, users)
    assert history.count() == again.count() and not history.exceptAll(again).count()
