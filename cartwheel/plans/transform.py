"""Staging views, the four marts and the per-user aggregates behind them.

The ``*_SQL`` constants state each result in plain SQL over the raw tables (as
registered views named after them); the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import marts
from cartwheel.plans.common import (ANALYTICS_DB, REPORTING_TIME, fact_rows, staged_events, staged_products,
                                    staged_users)
from cartwheel.sources.catalog import publish_table, publish_view

STAGE_USERS_SQL = """
SELECT user_id, age, gender, country, CAST(registration_date AS TIMESTAMP) AS registration_timestamp,
       premium AS is_premium
FROM app_users
"""

STAGE_PRODUCTS_SQL = """
SELECT product_id, brand AS product_brand, category,
       CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price,
       CAST(CAST(rating AS VARCHAR) AS DECIMAL(2,1)) AS rating, stock, created_at
FROM products
"""

STAGE_EVENTS_SQL = """
SELECT event_id, user_id, product_id, event_type, "timestamp" AS event_timestamp, session_id, device
FROM user_events
"""

FACT_EVENTS_SQL = """
SELECT e.event_id AS event_key, e.user_id, e.product_id, p.brand AS product_brand, p.category,
       e.event_type, e."timestamp" AS event_timestamp
FROM user_events e LEFT JOIN products p ON e.product_id = p.product_id
"""

USER_PRODUCT_INTERACTIONS_SQL = f"""
SELECT user_id, product_id, product_brand, category, event_type, event_timestamp
FROM ({FACT_EVENTS_SQL}) f
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, min("timestamp") AS first_active_timestamp, max("timestamp") AS last_active_timestamp,
       count(*) AS total_lifetime_interactions
FROM user_events GROUP BY user_id
"""

DIM_USERS_SQL = """
SELECT u.user_id, u.country, CAST(u.registration_date AS TIMESTAMP) AS registration_timestamp,
       coalesce(a.n, 0) AS total_lifetime_interactions,
       a.first_ts AS first_active_timestamp, a.last_ts AS last_active_timestamp
FROM app_users u
LEFT JOIN (SELECT user_id, count(*) AS n, min("timestamp") AS first_ts, max("timestamp") AS last_ts
           FROM user_events WHERE user_id IS NOT NULL GROUP BY user_id) a
  ON u.user_id = a.user_id
"""

def recent_event_counts_sql(fact_sql: str, since: str) -> str:
    """Per-user 7-day counts over the fact rows of ``fact_sql`` from ``since`` on."""
    return f"""
SELECT user_id,
       count(*) FILTER (WHERE event_timestamp >= TIMESTAMP '{since}') AS count_interactions_last_7_days,
       count(*) FILTER (WHERE event_timestamp >= TIMESTAMP '{since}' AND event_type = 'click')
         AS count_clicks_last_7_days,
       count(*) FILTER (WHERE event_timestamp >= TIMESTAMP '{since}' AND event_type = 'purchase')
         AS count_purchases_last_7_days
FROM ({fact_sql}) f GROUP BY user_id
"""


def favorite_category_sql(fact_sql: str) -> str:
    """Each user's most frequent non-null category, ties to the smallest."""
    return f"""
WITH per_cat AS (
  SELECT user_id, category, count(*) AS n FROM ({fact_sql}) f
  WHERE user_id IS NOT NULL AND category IS NOT NULL GROUP BY user_id, category),
ranked AS (
  SELECT user_id, category, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category) AS rn
  FROM per_cat)
SELECT u.user_id, r.category AS favorite_category_last_7_days
FROM (SELECT DISTINCT user_id FROM ({fact_sql}) f WHERE user_id IS NOT NULL) u
LEFT JOIN ranked r ON r.user_id = u.user_id AND r.rn = 1
"""


def daily_activity_spans_sql(fact_sql: str) -> str:
    return f"""
SELECT user_id, CAST(event_timestamp AS DATE) AS event_date, min(event_timestamp) AS min_ts,
       max(event_timestamp) AS max_ts
FROM ({fact_sql}) f GROUP BY user_id, CAST(event_timestamp AS DATE)
"""


def avg_daily_session_minutes_sql(fact_sql: str) -> str:
    return f"""
WITH spans AS (
  SELECT user_id, least(coalesce(date_diff('microsecond', min_ts, max_ts), 7200000000), 7200000000) AS s
  FROM ({daily_activity_spans_sql(fact_sql)}) d)
SELECT user_id,
       CAST(CAST((2 * sum(s) + 600000 * count(*)) // (1200000 * count(*)) AS DECIMAL(20,0)) / 100
            AS DECIMAL(10,2)) AS avg_daily_session_duration_minutes
FROM spans GROUP BY user_id
"""


def user_features_mart_sql(fact_sql: str, as_of: str, since: str) -> str:
    """The feature mart over the fact rows of ``fact_sql``, stamped ``as_of``."""
    return f"""
WITH recent AS ({recent_event_counts_sql(fact_sql, since)}),
fav AS ({favorite_category_sql(fact_sql)}),
sess AS ({avg_daily_session_minutes_sql(fact_sql)}),
dim AS ({DIM_USERS_SQL})
SELECT d.user_id, d.country,
       coalesce(r.count_interactions_last_7_days, 0) AS count_interactions_last_7_days,
       coalesce(r.count_clicks_last_7_days, 0) AS count_clicks_last_7_days,
       coalesce(r.count_purchases_last_7_days, 0) AS count_purchases_last_7_days,
       f.favorite_category_last_7_days,
       coalesce(s.avg_daily_session_duration_minutes, CAST(0 AS DECIMAL(10,2))) AS avg_daily_session_duration_minutes,
       TIMESTAMP '{as_of}' AS event_timestamp
FROM dim d
LEFT JOIN recent r ON r.user_id = d.user_id
LEFT JOIN fav f ON f.user_id = d.user_id
LEFT JOIN sess s ON s.user_id = d.user_id
"""


RECENT_EVENT_COUNTS_SQL = recent_event_counts_sql(FACT_EVENTS_SQL, "2024-01-24 00:00:00")
FAVORITE_CATEGORY_SQL = favorite_category_sql(FACT_EVENTS_SQL)
RECENT_FAVORITE_CATEGORY_SQL = f"""
SELECT a.user_id, r.favorite_category_last_7_days AS recent_favorite_category, a.favorite_category_last_7_days
FROM ({FAVORITE_CATEGORY_SQL}) a LEFT JOIN ({favorite_category_sql(
    f"SELECT * FROM ({FACT_EVENTS_SQL}) x WHERE event_timestamp >= TIMESTAMP '2024-01-24 00:00:00'")}) r ON r.user_id = a.user_id
"""
DAILY_ACTIVITY_SPANS_SQL = daily_activity_spans_sql(FACT_EVENTS_SQL)
AVG_DAILY_SESSION_MINUTES_SQL = avg_daily_session_minutes_sql(FACT_EVENTS_SQL)
USER_FEATURES_MART_SQL = user_features_mart_sql(FACT_EVENTS_SQL, "2024-01-31 00:00:00", "2024-01-24 00:00:00")


# --- staging views -------------------------------------------------------------------

def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed users published as the ``stg_users`` view."""
    return publish_view(staged_users(spark, data_dir), "stg_users")


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue published as the ``stg_products`` view."""
    return publish_view(staged_products(spark, data_dir), "stg_products")


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events published as the ``stg_events`` view."""
    return publish_view(staged_events(spark, data_dir), "stg_events")


# --- marts ---------------------------------------------------------------------------

def build_fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``analytics.fact_events``: events enriched with product brand and category."""
    return publish_table(fact_rows(spark, data_dir), ANALYTICS_DB, "fact_events")


def build_user_product_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``analytics.user_product_interactions``: the fact rows without the event key."""
    return publish_table(marts.user_product_interactions(fact_rows(spark, data_dir)),
                         ANALYTICS_DB, "user_product_interactions")


def build_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``analytics.dim_users``: every user row with lifetime activity."""
    dim = marts.dim_users(staged_users(spark, data_dir), staged_events(spark, data_dir))
    return publish_table(dim, ANALYTICS_DB, "dim_users")


def user_features_mart_rows(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORTING_TIME) -> DataFrame:
    """The feature mart as a lazy plan over the raw tables."""
    dim = marts.dim_users(staged_users(spark, data_dir), staged_events(spark, data_dir))
    return marts.user_features_mart(dim, fact_rows(spark, data_dir), as_of)


def build_user_features_mart(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORTING_TIME) -> DataFrame:
    """Store ``analytics.mart_user_features`` stamped with ``as_of``."""
    return publish_table(user_features_mart_rows(spark, data_dir, as_of), ANALYTICS_DB, "mart_user_features")


# --- per-user aggregates ---------------------------------------------------------------

def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last event time and event count per user over the whole log."""
    return marts.user_activity(staged_events(spark, data_dir))


def _rollup(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    return marts.activity_rollup(fact_rows(spark, data_dir), as_of)


def recent_event_counts(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORTING_TIME) -> DataFrame:
    """Per user, all, click and purchase events from seven days before ``as_of`` onward."""
    return marts.recent_counts(_rollup(spark, data_dir, as_of))


def favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most frequent product category over all history."""
    rollup = _rollup(spark, data_dir, REPORTING_TIME).filter(F.col("user_id").isNotNull())
    return marts.favorite_category(rollup)


def recent_favorite_category(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORTING_TIME) -> DataFrame:
    """Each user's most frequent product category in the seven days before ``as_of`` and later,
    beside the one over all history."""
    return marts.recent_favorite_category(fact_rows(spark, data_dir), as_of)


def daily_activity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last event time per user and calendar day."""
    return marts.daily_sessions(_rollup(spark, data_dir, REPORTING_TIME))


def avg_daily_session_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the capped mean daily session span in minutes."""
    return marts.avg_session_duration(marts.daily_sessions(_rollup(spark, data_dir, REPORTING_TIME)))
