"""Behaviour, catalogue, order, marketing and recommendation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import orders as O
from cartwheel.operators import reports as R
from cartwheel.operators.numbering import sequence_numbers
from cartwheel.plans.common import fact_rows, raw, staged_events, staged_users
from cartwheel.plans.transform import FACT_EVENTS_SQL

POPULAR_PRODUCTS_SQL = f"""
WITH per AS (
  SELECT product_id, min(category) AS category, count(DISTINCT user_id) AS n_users, count(*) AS n_events
  FROM ({FACT_EVENTS_SQL}) f WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id)
SELECT CAST(rn AS INTEGER) AS rank, product_id, category, n_users, n_events FROM (
  SELECT *, row_number() OVER (ORDER BY n_users DESC, n_events DESC, product_id) AS rn FROM per) t
WHERE rn <= 20
"""

COUNTRY_CATEGORY_SHARE_SQL = f"""
WITH c AS (
  SELECT u.country, f.category, count(*) AS n_events
  FROM ({FACT_EVENTS_SQL}) f JOIN app_users u ON u.user_id = f.user_id
  WHERE u.country IS NOT NULL AND f.category IS NOT NULL GROUP BY u.country, f.category)
SELECT country, category, n_events, n_events / sum(n_events) OVER (PARTITION BY country) AS share FROM c
"""

COUNTRY_CATEGORY_CONVERSION_SQL = f"""
SELECT u.country, f.category,
       count(*) FILTER (WHERE f.event_type = 'view') AS views,
       count(*) FILTER (WHERE f.event_type = 'purchase') AS purchases,
       CASE WHEN count(*) FILTER (WHERE f.event_type = 'view') > 0
            THEN count(*) FILTER (WHERE f.event_type = 'purchase') / count(*) FILTER (WHERE f.event_type = 'view')
       END AS purchase_rate
FROM ({FACT_EVENTS_SQL}) f JOIN app_users u ON u.user_id = f.user_id
WHERE u.country IS NOT NULL AND f.category IS NOT NULL
GROUP BY u.country, f.category
"""

EVENT_FUNNEL_BY_CATEGORY_SQL = f"""
SELECT category,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') > 0
            THEN count(*) FILTER (WHERE event_type = 'purchase') / count(*) FILTER (WHERE event_type = 'view')
       END AS purchase_rate
FROM ({FACT_EVENTS_SQL}) f GROUP BY category
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST("timestamp" AS DATE) AS event_date, count(DISTINCT user_id) AS active_users, count(*) AS n_events
FROM user_events WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

ORDER_REVENUE_BY_CATEGORY_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
pc AS (SELECT product_id, min(category) AS category FROM products GROUP BY product_id)
SELECT pc.category, count(*) AS n_orders, sum(o.quantity) AS units,
       sum(CASE WHEN o.quantity IS NOT NULL AND o.price IS NOT NULL THEN o.quantity * o.price END) AS revenue
FROM o LEFT JOIN pc ON pc.product_id = o.product_id GROUP BY pc.category
"""

RECONCILE_ORDERS_WITH_PURCHASES_SQL = """
WITH p AS (SELECT user_id, count(DISTINCT event_id) AS n FROM user_events
           WHERE user_id IS NOT NULL AND event_type = 'purchase' GROUP BY user_id),
o AS (SELECT user_id, count(DISTINCT order_id) AS n FROM purchase_orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(p.user_id, o.user_id) AS user_id, coalesce(p.n, 0) AS purchase_events, coalesce(o.n, 0) AS orders,
       coalesce(o.n, 0) - coalesce(p.n, 0) AS difference
FROM p FULL OUTER JOIN o ON p.user_id = o.user_id
WHERE coalesce(o.n, 0) - coalesce(p.n, 0) <> 0
"""

MARKETING_OFFER_SUMMARY_SQL = """
SELECT campaign, channel, count(*) AS n_rows, avg(discount) AS avg_discount,
       count(*) FILTER (WHERE discount IS NULL) AS null_discounts
FROM marketing_offers GROUP BY campaign, channel
"""

DISTINCT_MARKETING_OFFERS_SQL = """
SELECT campaign, channel, discount, count(*) AS occurrences FROM marketing_offers GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST("timestamp" AS DATE) AS event_date, count(*) AS n_events,
       count(*) FILTER (WHERE date_diff('microsecond', "timestamp", received_at) > 3600000000) AS n_late,
       CAST(floor(max(date_diff('microsecond', "timestamp", received_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM user_events WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

ORPHAN_REFERENCE_REPORT_SQL = """
SELECT 'events_null_user' AS check_name, count(*) AS n_rows FROM user_events WHERE user_id IS NULL
UNION ALL SELECT 'events_unknown_user', count(*) FROM user_events e
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = e.user_id)
UNION ALL SELECT 'events_null_product', count(*) FROM user_events WHERE product_id IS NULL
UNION ALL SELECT 'events_unknown_product', count(*) FROM user_events e
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = e.product_id)
UNION ALL SELECT 'orders_unknown_user', count(*) FROM purchase_orders o
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = o.user_id)
UNION ALL SELECT 'orders_unknown_product', count(*) FROM purchase_orders o
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
UNION ALL SELECT 'recs_unknown_product', count(*) FROM served_recs r
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
"""


def _duplicates_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT {key}) AS n_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING count(*) > 1) r) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS exact_repeats
FROM {table}"""


# Keyed raw tables and their keys, checked by the duplicate-key report.
KEYED_TABLES = (("app_users", "user_id"), ("products", "product_id"), ("user_events", "event_id"),
                ("purchase_orders", "order_id"), ("rec_requests", "request_id"))

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(_duplicates_sql(t, k) for t, k in KEYED_TABLES)

RECOMMENDATION_COVERAGE_SQL = """
SELECT r.run_id, count(DISTINCT r.user_id) AS n_users,
       count(DISTINCT CASE WHEN p.product_id IS NOT NULL THEN r.product_id END) AS n_products,
       count(DISTINCT CASE WHEN p.product_id IS NOT NULL THEN r.product_id END)
         / (SELECT count(DISTINCT product_id) FROM products) AS coverage
FROM served_recs r LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON p.product_id = r.product_id
GROUP BY r.run_id
"""

RECOMMENDATION_JSON_PAYLOADS_SQL = """
SELECT user_id, computed_at,
       '[' || string_agg('{"product_id":' || coalesce(CAST(product_id AS VARCHAR), 'null') || ',"score":'
                         || coalesce(CAST(score AS VARCHAR), 'null') || '}', ',' ORDER BY rank, product_id) || ']'
         AS payload
FROM served_recs GROUP BY user_id, computed_at
"""

PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY product_id) AS INTEGER) AS position,
       product_id
FROM products
"""

PURCHASE_EVENTS_SQL = """
SELECT * FROM user_events WHERE event_type = 'purchase'
"""

NUMBER_PURCHASE_ORDERS_SQL = """
SELECT event_id, row_number() OVER (ORDER BY event_id) AS order_id FROM user_events WHERE event_type = 'purchase'
"""


DERIVE_ORDERS_FROM_PURCHASES_SQL = """
WITH p AS (
  SELECT e.event_id, e.user_id, e.product_id, e."timestamp" AS purchase_date, pr.price
  FROM user_events e JOIN products pr ON pr.product_id = e.product_id WHERE e.event_type = 'purchase'),
q AS (
  SELECT *, CAST(floor(CAST('0x' || substr(md5('42:' || event_id || ':' || product_id || ':quantity'), 1, 8)
                            AS UBIGINT) / 4294967296.0 * 3) + 1 AS INTEGER) AS quantity
  FROM p)
SELECT row_number() OVER (ORDER BY event_id, user_id NULLS FIRST, product_id NULLS FIRST,
                          purchase_date NULLS FIRST, price NULLS FIRST, quantity NULLS FIRST) AS order_id,
       user_id, product_id, quantity, price, purchase_date
FROM q
"""


def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products reached by the most distinct users."""
    return R.popular_products(fact_rows(spark, data_dir), 20)


def country_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each country's events over product categories."""
    return R.country_category_share(fact_rows(spark, data_dir), staged_users(spark, data_dir))


def country_category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per view for each country and category."""
    return R.country_category_conversion(fact_rows(spark, data_dir), staged_users(spark, data_dir))


def event_funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """View, click, cart and purchase counts per category with purchases per view."""
    return R.event_funnel_by_category(fact_rows(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and events per calendar day."""
    return R.daily_active_users(staged_events(spark, data_dir))


def order_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per product category."""
    return R.order_revenue_by_category(raw(spark, data_dir, "purchase_orders"), raw(spark, data_dir, "products"))


def reconcile_orders_with_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose recorded orders disagree with their purchase events."""
    return R.reconcile_orders_with_purchases(raw(spark, data_dir, "user_events"),
                                             raw(spark, data_dir, "purchase_orders"))


def marketing_offer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and average discount per campaign and channel."""
    return R.marketing_offer_summary(raw(spark, data_dir, "marketing_offers"))


def distinct_marketing_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct marketing rows with occurrence counts."""
    return R.distinct_marketing_offers(raw(spark, data_dir, "marketing_offers"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals and the worst delay per event day."""
    return R.late_arrival_report(raw(spark, data_dir, "user_events"))


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and dangling user and product references per table."""
    return R.orphan_reference_report(
        raw(spark, data_dir, "user_events"), raw(spark, data_dir, "purchase_orders"),
        raw(spark, data_dir, "served_recs"), raw(spark, data_dir, "app_users"), raw(spark, data_dir, "products"))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys and exact repeated rows of each keyed raw table."""
    parts = [R.key_duplicates(raw(spark, data_dir, t), t, k) for t, k in KEYED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users served and catalogue share per model run of the stored recommendations."""
    return R.recommendation_coverage(raw(spark, data_dir, "served_recs"), raw(spark, data_dir, "products"))


def recommendation_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored recommendation list as one rank-ordered JSON array."""
    return R.recommendation_payloads(raw(spark, data_dir, "served_recs"))


def products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue product ids per category with gap-free positions in id order."""
    products = raw(spark, data_dir, "products")
    numbered = sequence_numbers(products, "product_id", "position", partition_cols=["category"], start=1,
                                tiebreak_cols=[c for c in products.columns if c not in ("product_id", "category")])
    return numbered.select("category", F.col("position").cast("int").alias("position"), "product_id")


def purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase events of the raw event log."""
    return O.purchase_events(raw(spark, data_dir, "user_events"))


def number_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free order numbers for purchase events in event id order."""
    return O.number_orders(O.purchase_events(raw(spark, data_dir, "user_events")))


def derive_orders_from_purchases(spark: SparkSession, data_dir: str, seed: int = O.ORDER_SEED) -> DataFrame:
    """An orders table derived from purchase events and catalogue prices."""
    return O.orders_from_purchases(raw(spark, data_dir, "user_events"), raw(spark, data_dir, "products"), seed)
