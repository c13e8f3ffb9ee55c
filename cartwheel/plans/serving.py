"""Serving-side jobs: picking the run to serve and the cold-start fallbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import serving as S
from cartwheel.operators.interactions import valid_interactions
from cartwheel.plans.common import raw, staged_events
from cartwheel.plans.interactions import ENCODE_USER_IDS_SQL, INTERACTION_STRENGTH_SQL, strengths
from cartwheel.session import materialize

SELECT_SERVING_RUN_SQL = """
SELECT run_id, start_time, factors, regularization, iterations, artifact_uri FROM training_runs
WHERE experiment = 'reco-als' AND status = 'FINISHED' AND start_time IS NOT NULL
ORDER BY start_time DESC, run_id LIMIT 1
"""

COLD_START_SENTINEL_SQL = f"""
SELECT DISTINCT r.user_id, CAST(1 AS INTEGER) AS rank, CAST(9999 AS BIGINT) AS product_id, 0.0::DOUBLE AS score,
       'Cold-start fallback' AS note
FROM rec_requests r
WHERE r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT user_id FROM ({ENCODE_USER_IDS_SQL}) d)
"""

COLD_START_POPULAR_SQL = f"""
WITH top AS (
  SELECT product_id, sum(interaction_strength) AS total,
         row_number() OVER (ORDER BY sum(interaction_strength) DESC, product_id) AS rn
  FROM ({INTERACTION_STRENGTH_SQL}) s GROUP BY product_id QUALIFY rn <= 10),
unknown AS (
  SELECT DISTINCT user_id FROM rec_requests
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM ({ENCODE_USER_IDS_SQL}) d))
SELECT u.user_id, CAST(t.rn AS INTEGER) AS rank, t.product_id, CAST(t.total AS DOUBLE) AS score,
       'Cold-start fallback' AS note
FROM unknown u, top t
"""


def select_serving_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finished run of the main experiment that started last; raises when there is none."""
    return S.latest_finished_run(raw(spark, data_dir, "training_runs"))


def cold_start_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """A single sentinel row for each requested user without a user code."""
    known = valid_interactions(staged_events(spark, data_dir))
    return S.sentinel_fallback(S.unknown_users(raw(spark, data_dir, "rec_requests"), known))


def cold_start_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most popular products for each requested user without a user code."""
    s = materialize(strengths(spark, data_dir))
    unknown = S.unknown_users(raw(spark, data_dir, "rec_requests"), s)
    return S.popular_fallback(unknown, s, 10)
