"""Declared schemas of the raw tables and the reader that conforms a table to them.

The raw tables arrive loosely typed and unconstrained: every column is nullable and
no key is enforced.  Reading applies the declared column order and types; Parquet
column pruning and filter pushdown still reach the scan because the conforming
projection is a plain ``select`` of casts Catalyst folds away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schemas, as DDL, of every table the jobs read.
RAW_SCHEMAS_DDL = {
    "app_users": "user_id BIGINT, user_name STRING, age INT, gender STRING, country STRING, "
                 "registration_date DATE, premium BOOLEAN",
    "products": "product_id BIGINT, category STRING, brand STRING, price DOUBLE, rating DOUBLE, "
                "stock INT, created_at DATE",
    "user_events": "event_id BIGINT, user_id BIGINT, product_id BIGINT, event_type STRING, "
                   "timestamp TIMESTAMP_NTZ, session_id STRING, device STRING, received_at TIMESTAMP_NTZ",
    "purchase_orders": "order_id BIGINT, user_id BIGINT, product_id BIGINT, quantity INT, price DOUBLE, "
                       "purchase_date TIMESTAMP_NTZ",
    "marketing_offers": "campaign STRING, channel STRING, discount DOUBLE",
    "training_runs": "run_id STRING, experiment STRING, status STRING, start_time TIMESTAMP_NTZ, "
                     "end_time TIMESTAMP_NTZ, factors INT, regularization DOUBLE, iterations INT, "
                     "recall_at_10 DOUBLE, artifact_uri STRING",
    "rec_requests": "request_id BIGINT, user_id BIGINT, requested_at TIMESTAMP_NTZ",
    "served_recs": "user_id BIGINT, run_id STRING, rank INT, product_id BIGINT, score DOUBLE, "
                   "computed_at TIMESTAMP_NTZ",
    "feature_snapshots": "user_id BIGINT, event_timestamp TIMESTAMP_NTZ, country STRING, "
                         "count_interactions_last_7_days BIGINT, count_clicks_last_7_days BIGINT, "
                         "count_purchases_last_7_days BIGINT, favorite_category_last_7_days STRING, "
                         "avg_daily_session_duration_minutes DOUBLE",
}

# The five files the ingest job loads, in load order.
RAW_SOURCE_TABLES = ("app_users", "products", "user_events", "purchase_orders", "marketing_offers")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS_DDL[name])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order with declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<data_dir>/<name>.parquet``) with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    if name in RAW_SCHEMAS_DDL:
        return conform(df, schema_of(name))
    return df
