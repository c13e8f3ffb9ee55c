"""Ingest, export and inspection jobs, the full transform run and the event upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import interactions as I
from cartwheel.operators import marts
from cartwheel.operators.merge import merge_latest
from cartwheel.plans.common import ANALYTICS_DB, REPORTING_TIME, raw, staged_events, staged_products, staged_users
from cartwheel.plans import transform as T
from cartwheel.plans.interactions import ENCODE_PRODUCT_IDS_SQL, ENCODE_USER_IDS_SQL, strengths
from cartwheel.plans.transform import build_user_features_mart
from cartwheel.session import lake_root, materialize, new_run_id
from cartwheel.sources.catalog import publish_table, publish_view, table_exists
from cartwheel.sources.files import csv_scan, csv_sink, json_lines_scan, json_lines_sink
from cartwheel.sources.ingest import ingest_raw
from cartwheel.sources.keyed import create_keyed, update_keyed
from cartwheel.sources.tables import schema_of

CLEAN_DB = "clean"
PREVIEW_ROWS = 5


UPSERT_USER_EVENTS_SQL = """
SELECT event_id, user_id, product_id, event_type, "timestamp", session_id, device, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC NULLS LAST, user_id DESC NULLS LAST,
         product_id DESC NULLS LAST, event_type DESC NULLS LAST, "timestamp" DESC NULLS LAST,
         session_id DESC NULLS LAST, device DESC NULLS LAST) AS rn
  FROM user_events) x
WHERE rn = 1
"""

LOAD_RAW_TABLES_SQL = """
SELECT 'app_users' AS table_name, 'loaded' AS status, count(*) AS row_count FROM app_users
UNION ALL SELECT 'products', 'loaded', count(*) FROM products
UNION ALL SELECT 'user_events', 'loaded', count(*) FROM user_events
UNION ALL SELECT 'purchase_orders', 'loaded', count(*) FROM purchase_orders
UNION ALL SELECT 'marketing_offers', 'loaded', count(*) FROM marketing_offers
"""

CSV_ROUND_TRIP_EVENTS_SQL = "SELECT * FROM user_events"

WRITE_ID_DICTIONARIES_SQL = f"""
SELECT 'user' AS kind, user_id AS id, user_code AS code FROM ({ENCODE_USER_IDS_SQL}) u
UNION ALL
SELECT 'product', product_id, product_code FROM ({ENCODE_PRODUCT_IDS_SQL}) p
"""

RUN_TRANSFORM_MODELS_SQL = f"""
SELECT 'stg_users' AS model, 'view' AS kind, count(*) AS row_count FROM ({T.STAGE_USERS_SQL}) x
UNION ALL SELECT 'stg_products', 'view', count(*) FROM ({T.STAGE_PRODUCTS_SQL}) x
UNION ALL SELECT 'stg_events', 'view', count(*) FROM ({T.STAGE_EVENTS_SQL}) x
UNION ALL SELECT 'fact_events', 'table', count(*) FROM ({T.FACT_EVENTS_SQL}) x
UNION ALL SELECT 'user_product_interactions', 'table', count(*) FROM ({T.USER_PRODUCT_INTERACTIONS_SQL}) x
UNION ALL SELECT 'dim_users', 'table', count(*) FROM ({T.DIM_USERS_SQL}) x
UNION ALL SELECT 'mart_user_features', 'table', count(*) FROM ({T.USER_FEATURES_MART_SQL}) x
"""


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five raw files of ``data_dir`` into the ``raw`` database and report row counts."""
    return ingest_raw(spark, data_dir)


def csv_round_trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw events as a CSV folder with a header and read them back with the declared schema."""
    path = f"{lake_root(spark)}/exports/user_events_csv/{new_run_id()}"
    csv_sink(raw(spark, data_dir, "user_events"), path)
    return csv_scan(spark, path, schema_of("user_events"))


def write_id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both id dictionaries as JSON lines ``{"id": .., "code": ..}`` and read them back."""
    s = materialize(strengths(spark, data_dir))
    root = f"{lake_root(spark)}/exports/dictionaries/{new_run_id()}"
    parts = []
    for kind, dictionary, id_col, code_col in (("user", I.user_dictionary(s), "user_id", "user_code"),
                                               ("product", I.product_dictionary(s), "product_id", "product_code")):
        path = f"{root}/{kind}_dictionary"
        json_lines_sink(dictionary.select(F.col(id_col).alias("id"), F.col(code_col).alias("code")), path)
        parts.append(json_lines_scan(spark, path, "id bigint, code int").select(F.lit(kind).alias("kind"), "id",
                                                                                "code"))
    return parts[0].unionByName(parts[1])


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` rows of ``df``, for inspection."""
    return df.limit(n)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the stored feature mart."""
    return preview(build_user_features_mart(spark, data_dir))


def _publish_counted(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    observed = Observation(f"model_{name}")
    table = publish_table(df.observe(observed, F.count(F.lit(1)).alias("rows")), ANALYTICS_DB, name)
    return table, int(observed.get["rows"])


def run_transform_models(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORTING_TIME) -> DataFrame:
    """Rebuild the three staging views and the four marts in dependency order; report row counts.

    Each mart is written as a new version and swapped in only when complete, so a stop
    or failure at any point leaves the previous version readable and a rerun replaces
    every table in full.  Later marts read the stored earlier ones.
    """
    views = {"stg_users": staged_users(spark, data_dir), "stg_products": staged_products(spark, data_dir),
             "stg_events": staged_events(spark, data_dir)}
    for name, df in views.items():
        publish_view(df, name)
    # The views are counted while the marts read them, so counting costs no extra scan.
    seen = {name: Observation(f"view_{name}") for name in views}
    observed = {name: spark.table(name).observe(seen[name], F.count(F.lit(1)).alias("rows")) for name in views}
    fact, n_fact = _publish_counted(marts.fact_events(observed["stg_events"], observed["stg_products"]),
                                    "fact_events")
    _, n_upi = _publish_counted(marts.user_product_interactions(fact), "user_product_interactions")
    dim, n_dim = _publish_counted(marts.dim_users(observed["stg_users"], spark.table("stg_events")), "dim_users")
    _, n_mart = _publish_counted(marts.user_features_mart(dim, fact, as_of), "mart_user_features")
    report = [(name, "view", int(seen[name].get["rows"])) for name in views]
    report += [("fact_events", "table", n_fact), ("user_product_interactions", "table", n_upi),
               ("dim_users", "table", n_dim), ("mart_user_features", "table", n_mart)]
    return spark.createDataFrame(report, "model string, kind string, row_count bigint")


def merge_into(target_name: str, updates: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Merge ``updates`` into the stored table ``clean.<target_name>`` (latest version per key wins).

    Only the buckets of the updated keys are rewritten.
    """
    spark = updates.sparkSession
    if not table_exists(spark, f"{CLEAN_DB}.{target_name}"):
        create_keyed(spark, CLEAN_DB, target_name, updates.schema, key)
    return update_keyed(updates, CLEAN_DB, target_name, lambda stored, new: merge_latest(stored, new, key, order_cols))


def upsert_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw events into an empty ``clean.user_events`` keyed by event_id, latest arrival winning."""
    events = raw(spark, data_dir, "user_events")
    create_keyed(spark, CLEAN_DB, "user_events", events.schema, "event_id")
    return merge_into("user_events", events, "event_id", ["received_at"])
