"""Data-quality jobs: quarantine of bad rows and the merge of replayed and corrected events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import quality as Q
from cartwheel.plans.common import REPORTING_TIME, raw
from cartwheel.sources.catalog import publish_split

QUALITY_DB = "quality"

_EVENT_TYPES = ", ".join(f"'{v}'" for v in Q.EVENT_TYPES)
_COUNTRIES = ", ".join(f"'{v}'" for v in Q.COUNTRIES)
_CATEGORIES = ", ".join(f"'{v}'" for v in Q.CATEGORIES)

QUARANTINE_BAD_EVENTS_SQL = f"""
SELECT event_id, CASE
  WHEN user_id IS NULL THEN 'null_user_id'
  WHEN product_id IS NULL THEN 'null_product_id'
  WHEN "timestamp" IS NULL THEN 'null_timestamp'
  WHEN event_type IS NULL OR event_type NOT IN ({_EVENT_TYPES}) THEN 'bad_event_type'
  WHEN NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = e.user_id) THEN 'unknown_user'
  WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = e.product_id) THEN 'unknown_product'
  WHEN "timestamp" > TIMESTAMP '2024-01-31 00:00:00' THEN 'future_timestamp'
END AS reason
FROM user_events e
WHERE reason IS NOT NULL
"""

QUARANTINE_BAD_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM app_users),
c AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM d),
r AS (SELECT user_id, CASE
  WHEN n > 1 THEN 'conflicting_user_id'
  WHEN age IS NULL OR age < 18 OR age > 70 THEN 'bad_age'
  WHEN gender IS NULL OR gender NOT IN ('M', 'F') THEN 'bad_gender'
  WHEN country IS NULL OR country NOT IN ({_COUNTRIES}) THEN 'bad_country'
  WHEN registration_date IS NULL THEN 'null_registration_date'
END AS reason FROM c)
SELECT user_id, reason FROM r WHERE reason IS NOT NULL
"""

QUARANTINE_BAD_PRODUCTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM products),
c AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM d),
r AS (SELECT product_id, CASE
  WHEN n > 1 THEN 'conflicting_product_id'
  WHEN category IS NULL OR category NOT IN ({_CATEGORIES}) THEN 'bad_category'
  WHEN price IS NULL OR price <= 0 THEN 'bad_price'
  WHEN rating IS NOT NULL AND (rating < 1.0 OR rating > 5.0) THEN 'bad_rating'
  WHEN stock IS NOT NULL AND stock < 0 THEN 'bad_stock'
END AS reason FROM c)
SELECT product_id, reason FROM r WHERE reason IS NOT NULL
"""


def _split(tagged: DataFrame, clean_name: str, quarantine_name: str) -> dict[str, DataFrame]:
    return publish_split(Q.with_outcome(tagged), QUALITY_DB, "outcome",
                         {"clean": clean_name, "quarantined": quarantine_name}, without={"clean": ["reason"]})


def quarantine_bad_events(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORTING_TIME) -> DataFrame:
    """Write ``quality.clean_events`` and ``quality.quarantined_events``; return ``(event_id, reason)``."""
    tagged = Q.tag_events(raw(spark, data_dir, "user_events"), raw(spark, data_dir, "app_users"),
                          raw(spark, data_dir, "products"), as_of)
    tables = _split(tagged, "clean_events", "quarantined_events")
    return tables["quarantined"].select("event_id", "reason")


def quarantine_bad_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``quality.clean_users`` and ``quality.quarantined_users``; return ``(user_id, reason)``."""
    tables = _split(Q.tag_users(raw(spark, data_dir, "app_users")), "clean_users", "quarantined_users")
    return tables["quarantined"].select("user_id", "reason")


def quarantine_bad_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``quality.clean_products`` and ``quality.quarantined_products``; return ``(product_id, reason)``."""
    tables = _split(Q.tag_products(raw(spark, data_dir, "products")), "clean_products", "quarantined_products")
    return tables["quarantined"].select("product_id", "reason")
