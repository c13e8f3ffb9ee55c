"""Defaults and loaders shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import marts, staging
from cartwheel.sources.tables import read_table

# The reporting time of the event log: events run up to the end of 2024-01-30.
REPORTING_TIME = dt.datetime(2024, 1, 31, 0, 0, 0)
ANALYTICS_DB = "analytics"
RAW_DB = "raw"


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_events(raw(spark, data_dir, "user_events"))


def staged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_products(raw(spark, data_dir, "products"))


def staged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_users(raw(spark, data_dir, "app_users"))


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event fact rows as a lazy plan over the raw tables."""
    return marts.fact_events(staged_events(spark, data_dir), staged_products(spark, data_dir))
