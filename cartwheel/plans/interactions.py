"""Interaction strengths, id dictionaries, the matrix, its split and per-user product lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import interactions as I
from cartwheel.operators.ranking import exclude_seen, rows_of_users, top_n
from cartwheel.plans.common import fact_rows, raw, staged_events, staged_products
from cartwheel.plans.transform import FACT_EVENTS_SQL
from cartwheel.session import materialize

VALID_INTERACTIONS_SQL = f"""
SELECT * FROM ({FACT_EVENTS_SQL}) f WHERE user_id IS NOT NULL AND product_id IS NOT NULL
"""

INTERACTION_STRENGTH_SQL = f"""
SELECT user_id, product_id, count(*) AS interaction_strength
FROM ({FACT_EVENTS_SQL}) f WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_id, product_id
"""

INTERACTION_STATS_SQL = f"""
SELECT count(*) AS n_pairs, count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products
FROM ({INTERACTION_STRENGTH_SQL}) s
"""

ENCODE_USER_IDS_SQL = f"""
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_code
FROM (SELECT DISTINCT user_id FROM ({INTERACTION_STRENGTH_SQL}) s) u
"""

ENCODE_PRODUCT_IDS_SQL = f"""
SELECT product_id, CAST(row_number() OVER (ORDER BY product_id) - 1 AS INTEGER) AS product_code
FROM (SELECT DISTINCT product_id FROM ({INTERACTION_STRENGTH_SQL}) s) p
"""

INTERACTION_MATRIX_SQL = f"""
SELECT u.user_code, p.product_code, CAST(s.interaction_strength AS DOUBLE) AS strength
FROM ({INTERACTION_STRENGTH_SQL}) s
JOIN ({ENCODE_USER_IDS_SQL}) u ON u.user_id = s.user_id
JOIN ({ENCODE_PRODUCT_IDS_SQL}) p ON p.product_id = s.product_id
"""

SPLIT_TRAIN_TEST_CELLS_SQL = f"""
SELECT u.user_code, p.product_code, CAST(s.interaction_strength AS DOUBLE) AS strength,
       CAST('0x' || substr(md5('42:' || s.user_id || ':' || s.product_id), 1, 8) AS UBIGINT) / 4294967296.0 < 0.8
         AS in_train
FROM ({INTERACTION_STRENGTH_SQL}) s
JOIN ({ENCODE_USER_IDS_SQL}) u ON u.user_id = s.user_id
JOIN ({ENCODE_PRODUCT_IDS_SQL}) p ON p.product_id = s.product_id
"""

DECODE_PRODUCT_CODES_SQL = f"""
SELECT user_id, product_id, interaction_strength AS strength FROM ({INTERACTION_STRENGTH_SQL}) s
"""

TOP_PRODUCTS_PER_USER_SQL = f"""
SELECT user_id, CAST(rn AS INTEGER) AS rank, product_id, interaction_strength FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY interaction_strength DESC, product_id) AS rn
  FROM ({INTERACTION_STRENGTH_SQL}) s) t
WHERE rn <= 10
"""

EXCLUDE_SEEN_PRODUCTS_SQL = f"""
SELECT r.* FROM served_recs r
WHERE NOT EXISTS (SELECT 1 FROM ({INTERACTION_STRENGTH_SQL}) s
                  WHERE s.user_id = r.user_id AND s.product_id = r.product_id)
"""

USER_HISTORY_ROWS_SQL = f"""
SELECT s.* FROM ({INTERACTION_STRENGTH_SQL}) s
WHERE s.user_id IN (SELECT user_id FROM rec_requests WHERE user_id IS NOT NULL)
"""


def strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.interaction_strength(staged_events(spark, data_dir), staged_products(spark, data_dir))


def valid_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows naming both a user and a product: the input of model training."""
    return I.valid_interactions(fact_rows(spark, data_dir))


def interaction_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit-feedback strength per user and product."""
    return strengths(spark, data_dir)


def interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs, distinct users and distinct products of the interaction matrix."""
    return I.interaction_stats(strengths(spark, data_dir))


def encode_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense zero-based user codes in ascending id order."""
    return I.user_dictionary(strengths(spark, data_dir))


def encode_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense zero-based product codes in ascending id order."""
    return I.product_dictionary(strengths(spark, data_dir))


def matrix_cells(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cells with ids and codes, plus both dictionaries; the strengths behind them are stored once."""
    s = materialize(strengths(spark, data_dir))
    users, products = I.user_dictionary(s), I.product_dictionary(s)
    return I.interaction_cells(s, users, products), users, products


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse user-by-product matrix over dense codes."""
    cells, _, _ = matrix_cells(spark, data_dir)
    return cells.select("user_code", "product_code", "strength")


def split_train_test_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matrix cell assigned to training (80%) or test by a seeded draw on its ids."""
    cells, _, _ = matrix_cells(spark, data_dir)
    return I.with_split(cells).select("user_code", "product_code", "strength", "in_train")


def decode_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix codes turned back into ids through both dictionaries."""
    cells, users, products = matrix_cells(spark, data_dir)
    return I.decode_cells(cells.select("user_code", "product_code", "strength"), users, products)


def top_products_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten strongest products, ties to the smaller product id."""
    ranked = top_n(strengths(spark, data_dir), ["user_id"],
                   [F.col("interaction_strength").desc(), F.col("product_id").asc()], 10)
    return ranked.select("user_id", "rank", "product_id", "interaction_strength")


def exclude_seen_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored recommendations without products the user has interacted with."""
    return exclude_seen(raw(spark, data_dir, "served_recs"), strengths(spark, data_dir))


def user_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction rows of the users named in serving requests."""
    requests = raw(spark, data_dir, "rec_requests").where(F.col("user_id").isNotNull())
    return rows_of_users(strengths(spark, data_dir), requests)
