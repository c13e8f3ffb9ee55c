"""Implicit-feedback interactions: strengths, id dictionaries, the sparse matrix and its split.

The matrix is kept as rows ``(user_code, product_code, strength)``, the natural sparse
form on Spark; ALS builds its own blocks from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import seeded_uniform
from cartwheel.operators.numbering import dense_codes

TRAIN_SHARE = 0.8
SPLIT_SEED = 42


def valid_interactions(fact: DataFrame) -> DataFrame:
    """Fact rows naming both a user and a product (unknown ids are kept)."""
    return fact.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())


def interaction_strength(events: DataFrame, products: DataFrame) -> DataFrame:
    """Number of fact rows per ``(user_id, product_id)``; every event type weighs 1.

    Events are counted before they meet the catalogue.  A product that it lists several times
    has as many fact rows for each event, one that it doesn't list has one.
    """
    counts = valid_interactions(events).groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("_events"))
    listed = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("_listed"))
    strength = F.col("_events") * F.coalesce("_listed", F.lit(1).cast("bigint"))
    return counts.join(listed, "product_id", "left").select("user_id", "product_id", strength.alias("interaction_strength"))


def interaction_stats(strengths: DataFrame) -> DataFrame:
    """Number of pairs, distinct users and distinct products of the matrix (exact)."""
    return strengths.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("product_id").alias("n_products"),
    )


def user_dictionary(strengths: DataFrame, buckets: int | None = None) -> DataFrame:
    """``(user_id, user_code)`` over users with interactions, codes in ascending id order."""
    return dense_codes(strengths.select("user_id"), "user_id", "user_code", buckets)


def product_dictionary(strengths: DataFrame, buckets: int | None = None) -> DataFrame:
    """``(product_id, product_code)`` over products with interactions, codes in ascending id order."""
    return dense_codes(strengths.select("product_id"), "product_id", "product_code", buckets)


def interaction_cells(strengths: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Matrix cells with both ids and both codes: ``user_id, product_id, user_code, product_code, strength``."""
    return (strengths.join(users, "user_id").join(products, "product_id")
            .select("user_id", "product_id", "user_code", "product_code",
                    F.col("interaction_strength").cast("double").alias("strength")))


def with_split(cells: DataFrame, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``in_train``: a seeded draw on ``'<seed>:<user_id>:<product_id>'`` below ``train_share``.

    The draw depends only on the seed and the cell's ids, so the split is the same under
    any partitioning, row order or retry.
    """
    return cells.withColumn("in_train", seeded_uniform(seed, "user_id", "product_id") < F.lit(train_share))


def decode_cells(matrix: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Turn ``(user_code, product_code, strength)`` back into ids, dropping unmapped codes."""
    return (matrix.join(users, "user_code").join(products, "product_code")
            .select("user_id", "product_id", F.col("strength").cast("bigint").alias("strength")))
