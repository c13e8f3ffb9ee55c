"""Products bought by the same users, and how buyers compare with each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.numbering import counts_below
from cartwheel.session import materialize

PAIRED_PRODUCTS = 100
BLOCK_PRODUCTS = 1000
BLOCK_USERS = 4096


def _best_of_blocks(heavy: DataFrame, pairs: DataFrame, blocks: int, n: int) -> DataFrame:
    """The ``n`` best partners of each product in each block of products.

    A block is a matrix of products by products: the product of two sparse matrices of products by
    ``heavy`` users, plus the ``pairs`` counted already.
    """
    users_at_once = BLOCK_USERS

    def best(table: pa.Table) -> pa.Table:
        product, related, user, shared = (table.column(c).to_numpy() for c in ("product_id", "related_product_id", "user_id", "shared_buyers"))
        counted = ~np.isnan(shared)
        in_rows, in_columns = ~np.isnan(product), ~np.isnan(related)
        rows, row = np.unique(product[in_rows].astype(np.int64), return_inverse=True)
        columns, column = np.unique(related[in_columns].astype(np.int64), return_inverse=True)
        total = np.zeros((len(rows), len(columns)))
        total[row[counted[in_rows]], column[counted[in_columns]]] = shared[counted]
        row, column = row[~counted[in_rows]], column[~counted[in_columns]]
        users, at = np.unique(np.concatenate([user[in_rows & ~counted], user[in_columns & ~counted]]), return_inverse=True)
        of_row, of_column = at[:len(row)], at[len(row):]
        for first in range(0, len(users), users_at_once):
            sides = []
            for size, place, who in ((len(rows), row, of_row), (len(columns), column, of_column)):
                now = (who >= first) & (who < first + users_at_once)
                bought = np.zeros((size, users_at_once), np.float32)
                bought[place[now], who[now] - first] = 1
                sides.append(bought)
            total += sides[0] @ sides[1].T
        total[rows[:, None] == columns] = 0
        order = np.argsort(-total, axis=1, kind="stable")[:, :n]  # columns are in order of ids, so ties go to the smaller
        most = np.take_along_axis(total, order, axis=1)
        at, k = np.nonzero(most)
        return pa.table({"product_id": rows[at], "related_product_id": columns[order[at, k]], "shared_buyers": most[at, k].astype(np.int64)})

    block = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    nothing = lambda c: F.lit(None).cast("double").alias(c)
    number = lambda c, name: F.col(c).cast("double").alias(name)
    rows = heavy.select(block("product_id").alias("i"), every.alias("j"), number("product_id", "product_id"), nothing("related_product_id"), "user_id", nothing("shared_buyers"))
    columns = heavy.select(block("product_id").alias("j"), every.alias("i"), nothing("product_id"), number("product_id", "related_product_id"), "user_id", nothing("shared_buyers"))
    cells = pairs.select(block("product_id").alias("i"), block("related_product_id").alias("j"), number("product_id", "product_id"),
                         number("related_product_id", "related_product_id"), F.lit(0).cast("bigint").alias("user_id"), number("shared_buyers", "shared_buyers"))
    return rows.unionByName(columns).unionByName(cells).groupBy("i", "j").applyInArrow(best, pairs.select("product_id", "related_product_id", "shared_buyers").schema)


def frequently_bought_together(orders: DataFrame, n: int = 10, paired_products: int = PAIRED_PRODUCTS, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Per product the ``n`` others that most of its buyers also bought, ties to the smaller id.

    Users with up to ``paired_products`` products are joined to themselves, which gives a bounded
    number of pairs a row.  The products of the others are compared in blocks, from which only the
    best partners return, so someone who bought the whole catalogue doesn't fill a table with pairs.
    """
    bought = materialize(orders.select("user_id", "product_id").dropna().distinct())
    rows = bought.join(bought.groupBy("user_id").agg(F.count("*").alias("products")), "user_id")
    light = rows.where(F.col("products") <= paired_products).select("user_id", "product_id")
    once = (light.join(light.withColumnRenamed("product_id", "related_product_id"), "user_id").where("product_id < related_product_id")
            .groupBy("product_id", "related_product_id").agg(F.count("*").alias("shared_buyers")))
    pairs = once.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        F.when(F.col("side") == 0, F.col("product_id")).otherwise(F.col("related_product_id")).alias("product_id"),
        F.when(F.col("side") == 0, F.col("related_product_id")).otherwise(F.col("product_id")).alias("related_product_id"), "shared_buyers")
    heavy = rows.where(F.col("products") > paired_products).select("user_id", "product_id")
    in_blocks = materialize(heavy.select("product_id").distinct())
    if products := in_blocks.count():
        known = lambda name, flag: in_blocks.select(F.col("product_id").alias(name), F.lit(True).alias(flag))
        pairs = materialize(pairs.join(known("product_id", "_a"), "product_id", "left").join(known("related_product_id", "_b"), "related_product_id", "left")
                            .select("product_id", "related_product_id", "shared_buyers", (F.col("_a") & F.col("_b")).isNotNull().alias("inside")))
        inside, outside = (pairs.where(c).drop("inside") for c in ("inside", "not inside"))
        pairs = outside.unionByName(_best_of_blocks(heavy, inside, -(-products // block_products), n))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("shared_buyers"), "related_product_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= n).select("product_id", "rank", "related_product_id", "shared_buyers")


def customer_value_scores(orders: DataFrame, grades: int = 5) -> DataFrame:
    """Recency, number and value of each buyer's orders, each also as a score from 1 to ``grades``.

    A score tells which part of all buyers has strictly lower values, so equal values score alike.
    Repeated order rows count once.  A price that doesn't fit ``DECIMAL(10,2)`` counts as missing.
    """
    price = F.expr("try_cast(price AS DECIMAL(10,2))")
    worth = (F.col("quantity") * price).cast("decimal(38,2)")
    buyers = materialize(orders.distinct().where("user_id is not null").groupBy("user_id").agg(
        F.max("purchase_date").alias("last_purchase"), F.count("*").alias("n_orders"),
        F.coalesce(F.sum(worth), F.lit(0)).cast("decimal(38,2)").alias("revenue")))
    users = buyers.count()
    scored = buyers
    for column, score in (("last_purchase", "recency_score"), ("n_orders", "frequency_score"), ("revenue", "value_score")):
        below = counts_below(buyers, column, "_below").withColumnRenamed(column, "_value")
        grade = (F.lit(1) + F.floor(F.lit(grades) * F.col("_below") / F.lit(max(users, 1)))).cast("int")
        scored = scored.join(below, F.col(column).eqNullSafe(F.col("_value"))).withColumn(score, grade).drop("_below", "_value")
    return scored.select("user_id", "last_purchase", "n_orders", "revenue", "recency_score", "frequency_score", "value_score")
