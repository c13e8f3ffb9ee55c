"""Typed staging views over the raw tables.

Staging renames and casts; it never filters, trims, case-folds or deduplicates, so
every raw row reaches the marts and data-quality problems stay visible downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stg_users(raw_users: DataFrame) -> DataFrame:
    """Users with ``registration_timestamp`` (midnight of the registration date) and ``is_premium``."""
    return raw_users.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("age").cast("int").alias("age"),
        F.col("gender").cast("string").alias("gender"),
        F.col("country").cast("string").alias("country"),
        F.col("registration_date").cast("timestamp_ntz").alias("registration_timestamp"),
        F.col("premium").cast("boolean").alias("is_premium"),
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """The catalogue with ``product_brand`` and fixed-point price and rating.

    Casting a double to a decimal rounds half away from zero from the value's shortest
    decimal form (10.005 -> 10.01), which is what a text-based numeric cast does.
    A value that does not fit the declared precision raises, as a malformed value should.
    """
    return raw_products.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("brand").cast("string").alias("product_brand"),
        F.col("category").cast("string").alias("category"),
        F.col("price").cast("decimal(10,2)").alias("price"),
        F.col("rating").cast("decimal(2,1)").alias("rating"),
        F.col("stock").cast("int").alias("stock"),
        F.col("created_at").cast("date").alias("created_at"),
    )


def stg_events(raw_events: DataFrame) -> DataFrame:
    """Events with ``timestamp`` renamed to ``event_timestamp``; the arrival time is dropped."""
    return raw_events.select(
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("event_type").cast("string").alias("event_type"),
        F.col("timestamp").cast("timestamp_ntz").alias("event_timestamp"),
        F.col("session_id").cast("string").alias("session_id"),
        F.col("device").cast("string").alias("device"),
    )
