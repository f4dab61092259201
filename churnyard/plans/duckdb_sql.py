"""The jobs' results stated as DuckDB SQL over the feed tables, used to test the Spark jobs.

Each constant is a standalone query over views named like the tables (``feed_users``,
``feed_orders``, ``feed_events``, ``churn_model``). The SQL spells out the same rules as the
Spark code in another engine, so a match is evidence of the rules, not of shared code.
DuckDB differs from Spark in ways the fragments below handle: double to int rounds in DuckDB
(so truncate first), sums of ints are HUGEINT (so cast to BIGINT), there is no ``initcap``
(so title case is spelled out per character) and its date parser accepts one-digit fields (so
the text shape is tested first).
"""

from __future__ import annotations


def _parse(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({x}, '%m-%d-%Y %H:%M:%S') END"
    )


def _to_int(x: str) -> str:
    return f"try_cast(trunc({x}) AS INTEGER)"


def _title(x: str) -> str:
    ch = f"substr({x}, i, 1)"
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({x}) + 1), "
        f"lambda i: CASE WHEN i = 1 OR substr({x}, i - 1, 1) = ' ' "
        f"THEN (CASE WHEN {ch} = 'ß' THEN 'ß' ELSE upper({ch}) END) ELSE lower({ch}) END), '') END"
    )


def _days(x: str) -> str:
    return f"CAST(date_diff('day', CAST({x} AS DATE), DATE '2026-01-21') AS INTEGER)"


def _draw(key: str, purpose: str) -> str:
    return f"(('0x' || substr(md5('42:{purpose}:' || {key}), 1, 8))::UBIGINT / 4294967296.0)"


def _utc(x: str) -> str:
    return f"({x} AT TIME ZONE 'UTC')"


SILVER_USERS_SQL = f"""
SELECT id AS user_id, sha1(email) AS email,
       {_parse('creation_date')} AS creation_date,
       {_parse('last_activity_date')} AS last_activity_date,
       {_title('firstname')} AS firstname, {_title('lastname')} AS lastname,
       address, canal, country,
       {_to_int('gender')} AS gender, {_to_int('age_group')} AS age_group,
       CAST(churn AS INTEGER) AS churn
FROM feed_users
"""

SILVER_ORDERS_SQL = f"""
SELECT {_to_int('amount')} AS amount, id AS order_id, user_id, {_to_int('item_count')} AS item_count,
       {_parse('transaction_date')} AS creation_date
FROM feed_orders
"""

SILVER_EVENTS_SQL = """
SELECT user_id, session_id, event_id, "date", platform, action, url FROM feed_events
"""

_FIRST_PLATFORM = (
    f"first(platform ORDER BY {_parse('date')} ASC NULLS LAST, event_id ASC NULLS LAST, platform ASC NULLS LAST)"
)

ORDER_STATS_SQL = f"""
SELECT user_id, count(*) AS order_count, CAST(sum(amount) AS BIGINT) AS total_amount,
       CAST(sum(item_count) AS BIGINT) AS total_item, max(creation_date) AS last_transaction
FROM ({SILVER_ORDERS_SQL}) o GROUP BY user_id
"""

EVENT_STATS_SQL = f"""
SELECT {_FIRST_PLATFORM} AS platform, user_id, count(*) AS event_count,
       count(DISTINCT session_id) AS session_count, max({_parse('date')}) AS last_event
FROM ({SILVER_EVENTS_SQL}) e GROUP BY user_id
"""

DISTINCT_SESSIONS_SQL = """
SELECT user_id, count(DISTINCT session_id) AS session_count FROM feed_events GROUP BY user_id
"""

FIRST_PLATFORM_SQL = f"""
SELECT user_id, {_FIRST_PLATFORM} AS platform FROM feed_events GROUP BY user_id
"""

JOIN_USER_STATS_SQL = f"""
SELECT u.user_id, u.email, u.creation_date, u.last_activity_date, u.firstname, u.lastname, u.address,
       u.canal, u.country, u.gender, u.age_group, u.churn,
       o.order_count, o.total_amount, o.total_item, o.last_transaction,
       e.platform, e.event_count, e.session_count, e.last_event
FROM ({SILVER_USERS_SQL}) u
JOIN ({ORDER_STATS_SQL}) o ON o.user_id = u.user_id
JOIN ({EVENT_STATS_SQL}) e ON e.user_id = u.user_id
"""

CHURN_FEATURES_SQL = f"""
SELECT *, {_days('creation_date')} AS days_since_creation,
       {_days('last_activity_date')} AS days_since_last_activity,
       {_days('last_event')} AS days_last_event
FROM ({JOIN_USER_STATS_SQL}) j
"""

RECENCY_FEATURES_SQL = f"""
SELECT user_id, days_since_creation, days_since_last_activity, days_last_event FROM ({CHURN_FEATURES_SQL}) g
"""

BRONZE_ROW_COUNTS_SQL = """
SELECT 'users' AS table_name, count(*) AS row_count FROM feed_users
UNION ALL SELECT 'orders', count(*) FROM feed_orders
UNION ALL SELECT 'events', count(*) FROM feed_events
"""

LANDING_PARTITION_COUNTS_SQL = """
SELECT 'users' AS feed, year, month, day, hour, minute, count(*) AS row_count FROM feed_users GROUP BY ALL
UNION ALL SELECT 'orders', year, month, day, hour, minute, count(*) FROM feed_orders GROUP BY ALL
UNION ALL SELECT 'events', year, month, day, hour, minute, count(*) FROM feed_events GROUP BY ALL
"""

SCAN_LANDING_PARTITIONS_SQL = """
SELECT user_id, event_id, year, month, day, hour, minute FROM feed_events
"""

ORDER_ROLLUP_SQL = """
SELECT user_id, sum(item_count) AS item_sum, count(*) AS order_count FROM feed_orders GROUP BY user_id
"""

EVENT_ROLLUP_SQL = f"""
SELECT user_id, {_FIRST_PLATFORM} AS platform, count(*) AS action_count FROM feed_events GROUP BY user_id
"""

JOIN_ACTIVITY_SQL = f"""
SELECT o.user_id, o.item_sum, o.order_count, e.platform, e.action_count
FROM ({ORDER_ROLLUP_SQL}) o JOIN ({EVENT_ROLLUP_SQL}) e ON o.user_id = e.user_id
"""

_CUSTOMER_COLUMNS = (
    "id, firstname, lastname, email, address, canal, country, creation_date, last_activity_date, gender, age_group"
)

JOIN_PROFILE_SQL = f"""
SELECT a.user_id, a.item_sum, a.order_count, a.platform, a.action_count,
       c.id, c.firstname, c.lastname, c.email, c.address, c.canal, c.country, c.creation_date,
       c.last_activity_date, c.gender, c.age_group
FROM ({JOIN_ACTIVITY_SQL}) a JOIN (SELECT {_CUSTOMER_COLUMNS} FROM feed_users) c ON a.user_id = c.id
"""

_ANY_RULE = " OR ".join(
    f"coalesce({rule}, false)"
    for rule in [
        "order_count >= 5 AND platform = 'ios'",
        "order_count = 3 AND gender = 0",
        "order_count = 2 AND gender = 1 AND age_group <= 3",
        "item_sum <= 1 AND platform = 'android'",
        "item_sum >= 10 AND platform = 'ios'",
        "action_count >= 4",
        "country = 'USA'",
        f"{_days(_parse('creation_date'))} >= 90",
        "age_group >= 7 AND gender = 0",
        "age_group <= 2 AND gender = 1",
    ]
)

CHURN_RISK_SQL = f"""
SELECT id, CAST(CASE WHEN {_ANY_RULE} THEN 85 ELSE 25 END AS INTEGER) AS risk FROM ({JOIN_PROFILE_SQL}) p
"""

LABEL_USERS_SQL = f"""
SELECT {_CUSTOMER_COLUMNS},
       (100 * {_draw('id', 'churn')}) < (CASE WHEN {_ANY_RULE} THEN 85 ELSE 25 END) AS churn,
       TIMESTAMPTZ '2026-01-21 00:00:00+00' AS insert_timestamp,
       2026 AS year, 1 AS month, 21 AS day, 0 AS hour, 0 AS minute
FROM ({JOIN_PROFILE_SQL}) p
"""

SAMPLE_LABEL_SQL = f"""
SELECT id, (100 * {_draw('id', 'label')}) < 30 AS label FROM feed_users
"""

STAMP_BATCH_SQL = """
SELECT user_id, id, TIMESTAMPTZ '2026-03-01 07:05:09.123456+00' AS insert_timestamp,
       2026 AS year, 3 AS month, 1 AS day, 7 AS hour, 5 AS minute
FROM feed_orders
"""

UNION_BATCHES_SQL = """
SELECT 'users' AS source, id AS user_id, insert_timestamp FROM feed_users
UNION ALL SELECT 'orders', user_id, insert_timestamp FROM feed_orders
UNION ALL SELECT 'events', user_id, insert_timestamp FROM feed_events
"""

SCALE_ROUND_SQL = """
SELECT amount, CAST(round(amount * 0.5 + 0.25) AS DOUBLE) AS scaled FROM feed_orders
"""

_WRITE_TIMES = """
SELECT insert_timestamp FROM feed_users UNION SELECT insert_timestamp FROM feed_orders
UNION SELECT insert_timestamp FROM feed_events
"""

FORMAT_FEED_TIMESTAMP_SQL = f"""
SELECT insert_timestamp, strftime({_utc('insert_timestamp')}, '%m-%d-%Y %H:%M:%S') AS text FROM ({_WRITE_TIMES}) t
"""

CALENDAR_PARTS_SQL = f"""
SELECT insert_timestamp,
       CAST(year({_utc('insert_timestamp')}) AS INTEGER) AS year,
       CAST(month({_utc('insert_timestamp')}) AS INTEGER) AS month,
       CAST(day({_utc('insert_timestamp')}) AS INTEGER) AS day,
       CAST(hour({_utc('insert_timestamp')}) AS INTEGER) AS hour,
       CAST(minute({_utc('insert_timestamp')}) AS INTEGER) AS minute
FROM ({_WRITE_TIMES}) t
"""

MASK_URL_HOST_SQL = """
SELECT url, regexp_replace(url, 'https?://[^/]*/', 'https://shop.example.com/', 'g') AS masked FROM feed_events
"""

HASH_EMAIL_SQL = """
SELECT email, sha1(email) AS email_sha1 FROM feed_users
"""

TITLE_CASE_NAMES_SQL = f"""
SELECT firstname, lastname, {_title('firstname')} AS firstname_title, {_title('lastname')} AS lastname_title
FROM feed_users
"""

PARSE_FEED_DATES_SQL = f"""
SELECT date_text, {_parse('date_text')} AS parsed FROM (
  SELECT creation_date AS date_text FROM feed_users UNION SELECT last_activity_date FROM feed_users
  UNION SELECT transaction_date FROM feed_orders UNION SELECT "date" FROM feed_events) d
"""

TRUNCATE_TO_INT_SQL = f"""
SELECT amount, {_to_int('amount')} AS amount_int FROM (SELECT DISTINCT amount FROM feed_orders) a
"""

FLAG_TO_INT_SQL = """
SELECT churn, CAST(churn AS INTEGER) AS churn_int FROM (SELECT DISTINCT churn FROM feed_users) c
"""

CHECK_USER_ID_UNIQUE_SQL = f"""
SELECT user_id, count(*) AS n FROM ({SILVER_USERS_SQL}) u WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(*) > 1
"""

CHECK_USER_ID_NOT_NULL_SQL = f"""
SELECT * FROM ({SILVER_USERS_SQL}) u WHERE user_id IS NULL
"""

CHECK_CHURN_VALUES_SQL = f"""
SELECT churn, count(*) AS n FROM ({SILVER_USERS_SQL}) u WHERE churn IS NOT NULL AND churn NOT IN (1, 0)
GROUP BY churn
"""

CHECK_ORDER_ID_UNIQUE_SQL = f"""
SELECT order_id, count(*) AS n FROM ({SILVER_ORDERS_SQL}) o WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1
"""

CHECK_ORDER_USER_EXISTS_SQL = f"""
SELECT * FROM ({SILVER_ORDERS_SQL}) o
WHERE o.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM feed_users u WHERE u.id = o.user_id)
"""

QUARANTINE_NEGATIVE_TOTALS_SQL = f"""
SELECT user_id, CAST(sum(amount) AS BIGINT) AS total_amount FROM ({SILVER_ORDERS_SQL}) o
GROUP BY user_id HAVING sum(amount) < 0
"""

DATA_QUALITY_TESTS_SQL = f"""
WITH counts AS (
  SELECT 'unique_users_user_id' AS check_name, (SELECT count(*) FROM ({CHECK_USER_ID_UNIQUE_SQL})) AS failures
  UNION ALL SELECT 'not_null_users_user_id', (SELECT count(*) FROM ({CHECK_USER_ID_NOT_NULL_SQL}))
  UNION ALL SELECT 'accepted_values_users_churn', (SELECT count(*) FROM ({CHECK_CHURN_VALUES_SQL}))
  UNION ALL SELECT 'unique_orders_order_id', (SELECT count(*) FROM ({CHECK_ORDER_ID_UNIQUE_SQL}))
  UNION ALL SELECT 'relationships_orders_user_id', (SELECT count(*) FROM ({CHECK_ORDER_USER_EXISTS_SQL}))
  UNION ALL SELECT 'assert_orders_amount_must_be_above_zero', (SELECT count(*) FROM ({QUARANTINE_NEGATIVE_TOTALS_SQL}))
)
SELECT check_name, failures, failures = 0 AS passed FROM counts
"""

_PRODUCTION = """
SELECT feature, weight FROM churn_model
WHERE model_name = 'customer_churn' AND stage = 'Production'
  AND version = (SELECT max(version) FROM churn_model WHERE model_name = 'customer_churn' AND stage = 'Production')
"""

_NUMERIC_INPUTS = [
    "age_group", "gender", "order_count", "total_amount", "total_item", "event_count",
    "session_count", "days_since_creation", "days_since_last_activity", "days_last_event",
]

_Z = " + ".join(
    ["coalesce((SELECT sum(weight) FROM m WHERE feature = 'intercept'), 0)"]
    + [f"coalesce((SELECT sum(weight) FROM m WHERE feature = '{c}'), 0) * coalesce(CAST(g.{c} AS DOUBLE), 0)" for c in _NUMERIC_INPUTS]
    + [f"coalesce((SELECT sum(weight) FROM m WHERE feature = '{c}=' || g.{c}), 0)" for c in ("canal", "country", "platform")]
)

SCORE_CHURN_PREDICTIONS_SQL = f"""
WITH m AS ({_PRODUCTION}), g AS ({CHURN_FEATURES_SQL})
SELECT 1 / (1 + exp(-({_Z}))) AS churn_prediction, g.* FROM g
"""

PREDICT_CHURN_SQL_SQL = f"""
WITH m AS ({_PRODUCTION}), g AS ({CHURN_FEATURES_SQL})
SELECT g.user_id, 1 / (1 + exp(-({_Z}))) AS churn_prediction FROM g
"""

BASELINE_CHURN_SCORE_SQL = f"""
WITH g AS ({CHURN_FEATURES_SQL})
SELECT CASE WHEN {_draw('g.user_id', 'baseline')} < 0.5 THEN 1.0 ELSE 0.0 END AS churn_prediction, g.* FROM g
"""

INGESTED_USERS_SQL = "SELECT * FROM feed_users"
INGESTED_ORDERS_SQL = "SELECT * FROM feed_orders"
INGESTED_EVENTS_SQL = "SELECT * FROM feed_events"

CHURN_DASHBOARD_SQL = f"""
WITH p AS ({SCORE_CHURN_PREDICTIONS_SQL}),
u AS (SELECT country, canal, platform, user_id, max(churn_prediction) AS score, max(total_amount) AS amount FROM p GROUP BY ALL)
SELECT country, canal, platform, count(*) AS customers, avg(score) AS avg_prediction,
       count(*) FILTER (score >= 0.5) AS predicted_churners,
       CAST(coalesce(sum(amount) FILTER (score >= 0.5), 0) AS BIGINT) AS amount_at_risk
FROM u GROUP BY country, canal, platform
"""

CHURN_EMAIL_CAMPAIGN_SQL = f"""
WITH p AS (SELECT user_id, max(churn_prediction) AS score FROM ({SCORE_CHURN_PREDICTIONS_SQL}) GROUP BY user_id),
a AS (SELECT DISTINCT id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email FROM feed_users)
SELECT email, max(score) AS churn_prediction, count(DISTINCT user_id) AS customers
FROM a JOIN p ON a.id = p.user_id WHERE score >= 0.5 AND email <> '' GROUP BY email
"""

CHURN_BY_SHOP_SECTION_SQL = f"""
WITH p AS (SELECT user_id, max(churn_prediction) AS score FROM ({SCORE_CHURN_PREDICTIONS_SQL}) GROUP BY user_id),
v AS (SELECT DISTINCT user_id, regexp_extract(split_part(split_part(url, '?', 1), '#', 1), '^([^/]*/){{3}}([^/]+)', 2) AS section FROM feed_events)
SELECT section, count(*) AS visitors, avg(score) AS avg_prediction, count(*) FILTER (score >= 0.5) AS predicted_churners
FROM v JOIN p USING (user_id) WHERE section <> '' GROUP BY section
"""


def _newest_first(*columns: str) -> str:
    return ", ".join(f'"{c}" DESC NULLS LAST' for c in ("insert_timestamp", *columns))


_WRITE_TIME = ("insert_timestamp", "year", "month", "day", "hour", "minute")
_USER_ORDER = _newest_first(
    "id", "firstname", "lastname", "email", "address", "canal", "country", "creation_date", "last_activity_date",
    "gender", "age_group", "churn", *_WRITE_TIME,
)
_ORDER_ORDER = _newest_first("user_id", "id", "transaction_date", "item_count", "amount", *_WRITE_TIME, "coupon_code")

# The rows that pass all data checks take the place of the feeds in the scoring statement.
QUARANTINE_AND_SCORE_SQL = f"""
WITH kept_users AS (
    SELECT * FROM main.feed_users WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_USER_ORDER}) = 1
), unique_orders AS (
    SELECT * FROM main.feed_orders QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY {_ORDER_ORDER}) = 1
), known_orders AS (
    SELECT * FROM unique_orders WHERE user_id IS NULL OR user_id IN (SELECT id FROM kept_users)
), kept_orders AS (
    SELECT * FROM known_orders QUALIFY coalesce(sum({_to_int('amount')}) OVER (PARTITION BY user_id), 0) >= 0
), p AS ({SCORE_CHURN_PREDICTIONS_SQL.replace('feed_users', 'kept_users').replace('feed_orders', 'kept_orders')})
SELECT * FROM p
"""

_ATTRIBUTES = "email, creation_date, firstname, lastname, address, canal, country, gender, age_group, churn"

USER_PROFILE_HISTORY_SQL = f"""
WITH landed AS (
    SELECT * FROM feed_users WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, insert_timestamp ORDER BY {_USER_ORDER}) = 1
), cleaned AS ({SILVER_USERS_SQL.replace("FROM feed_users", ", insert_timestamp FROM landed")}),
starts AS (
    SELECT * FROM cleaned WINDOW w AS (PARTITION BY user_id ORDER BY insert_timestamp)
    QUALIFY row_number() OVER w = 1 OR row({_ATTRIBUTES}) IS DISTINCT FROM lag(row({_ATTRIBUTES})) OVER w
)
SELECT user_id, {_ATTRIBUTES}, insert_timestamp AS valid_from,
       lead(insert_timestamp) OVER (PARTITION BY user_id ORDER BY insert_timestamp) AS valid_to
FROM starts
"""
