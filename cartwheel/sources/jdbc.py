"""Relational databases over JDBC: replacing a table and reading a query's result in parallel.

Writes drop and recreate the table (``mode('overwrite')``); reads push the query down
and split it into ``num_partitions`` range reads over a numeric column, so no single
connection carries the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Drop and recreate ``table`` with the rows of ``df``."""
    df.write.mode("overwrite").option("truncate", "false").jdbc(url, table, properties=properties or {})


def jdbc_scan(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 1,
              properties: dict | None = None) -> DataFrame:
    """Read the result of ``query``; with a partition column, as ``num_partitions`` parallel range reads."""
    table = f"({query}) q"
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=properties or {})
