"""Approximate aggregates for catalogue-wide and daily reach at scale.

* Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``), which stay exact
  in their compact list mode for small groups and switch to a fixed-size dense sketch
  for large ones, so many small groups cost little memory.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary).
* Heavy hitters use Spark's frequent-items sketch: each task keeps a bounded number of counters,
  so no full count per key is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_LG_K = 12
DAILY_LG_K = 14
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, group_col, value_col: str, lg_k: int = DISTINCT_LG_K,
                    alias: str = "approx_users") -> DataFrame:
    """Estimated number of distinct ``value_col`` per group."""
    return df.groupBy(group_col).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value_col, lg_k)).cast("bigint").alias(alias))


def approx_quantiles(df: DataFrame, group_col: str, value_col: str, quantiles=(0.5, 0.9, 0.99),
                     names=("p50", "p90", "p99"), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``value_col`` per group (each result is one of the group's values)."""
    q = F.percentile_approx(F.col(value_col).cast("double"), list(quantiles), accuracy)
    agg = df.groupBy(group_col).agg(q.alias("_q"))
    return agg.select(group_col, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01, k: int = 10000,
                  alias: str = "approx_events") -> DataFrame:
    """Keys occurring in at least ``support`` of the non-null rows, with estimated counts.

    One pass counts the rows and keeps ``k`` counters, whose error is a few times ``1 / k`` of
    the rows.  Keys are reported when their estimate reaches ``0.75 * support`` of the rows:
    every key with a true share of at least ``support`` is returned and no key below
    ``support / 2`` is, as long as that error is below ``support / 4``.
    """
    found = df.agg(F.expr(f"approx_top_k(`{col}`, {math.ceil(2 / support)}, {k})").alias("top"), F.count(col).alias("rows"))
    return found.select("rows", F.inline("top")).filter(F.col("item").isNotNull() & (F.col("count") >= 0.75 * support * F.col("rows"))).select(
        F.col("item").alias(col), F.col("count").alias(alias))
