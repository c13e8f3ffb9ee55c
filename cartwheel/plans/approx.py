"""Approximate reach, activity, session-length quantiles and heavy-hitter products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import approx as AP
from cartwheel.plans.common import raw
from cartwheel.plans.transform import user_features_mart_rows


def approx_distinct_users_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per product."""
    events = raw(spark, data_dir, "user_events").where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return AP.approx_distinct(events, "product_id", "user_id", AP.DISTINCT_LG_K)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per calendar day."""
    events = raw(spark, data_dir, "user_events").where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return AP.approx_distinct(events, F.to_date("timestamp").alias("event_date"), "user_id", AP.DAILY_LG_K)


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of average daily session minutes per country."""
    mart = user_features_mart_rows(spark, data_dir)
    return AP.approx_quantiles(mart, "country", "avg_daily_session_duration_minutes")


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least 1% of all events, from a frequent-items sketch."""
    return AP.heavy_hitters(raw(spark, data_dir, "user_events"), "product_id", support=0.01)
