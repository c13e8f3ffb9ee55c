"""Hold-out evaluation and unseen top-10 lists from the stand-in and popularity recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import seeded_uniform
from cartwheel.operators import metrics as M
from cartwheel.operators import recommend as RC
from cartwheel.operators.interactions import SPLIT_SEED, TRAIN_SHARE
from cartwheel.plans.common import staged_products
from cartwheel.plans.interactions import INTERACTION_STRENGTH_SQL, strengths
from cartwheel.session import materialize

_STRENGTH_CELLS = f"""
SELECT user_id, product_id, interaction_strength AS strength,
       CAST('0x' || substr(md5('42:' || user_id || ':' || product_id), 1, 8) AS UBIGINT) / 4294967296.0 < 0.8
         AS in_train
FROM ({INTERACTION_STRENGTH_SQL}) s
"""


def _affinity_sql(cells: str) -> str:
    """Brute-force stand-in scores of every (user, unseen candidate) pair over ``cells``."""
    return f"""
WITH c AS ({cells}),
cand AS (SELECT DISTINCT product_id FROM c),
pr AS (SELECT product_id, category,
              coalesce(CAST(CAST(CAST(rating AS VARCHAR) AS DECIMAL(2,1)) AS DOUBLE), 0) AS rating FROM products),
pc AS (SELECT DISTINCT product_id, category FROM products WHERE category IS NOT NULL),
aff AS (SELECT c.user_id, pc.category, sum(c.strength) AS a FROM c JOIN pc USING (product_id) GROUP BY 1, 2),
users AS (SELECT DISTINCT user_id FROM c),
scores AS (
  SELECT u.user_id, k.product_id, max(coalesce(aff.a * pr.rating, 0.0)) AS score
  FROM users u CROSS JOIN cand k
  LEFT JOIN pr ON pr.product_id = k.product_id
  LEFT JOIN aff ON aff.user_id = u.user_id AND aff.category = pr.category
  WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.user_id = u.user_id AND c.product_id = k.product_id)
  GROUP BY 1, 2)
SELECT user_id, CAST(rn AS INTEGER) AS rank, product_id, CAST(score AS DOUBLE) AS score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rn FROM scores) x
WHERE rn <= 10
"""


def _popularity_sql(cells: str) -> str:
    return f"""
WITH c AS ({cells}),
tot AS (SELECT product_id, sum(strength) AS total FROM c GROUP BY product_id),
users AS (SELECT DISTINCT user_id FROM c),
scores AS (
  SELECT u.user_id, t.product_id, t.total FROM users u CROSS JOIN tot t
  WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.user_id = u.user_id AND c.product_id = t.product_id))
SELECT user_id, CAST(rn AS INTEGER) AS rank, product_id, CAST(total AS DOUBLE) AS score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total DESC, product_id) AS rn FROM scores) x
WHERE rn <= 10
"""


def _metrics_sql(recs: str, test: str, k: int = 10) -> str:
    idcg = ", ".join(repr(v) for v in M.ideal_dcg(k))
    return f"""
WITH r AS ({recs}), t AS (SELECT DISTINCT user_id, product_id FROM ({test}) x),
tu AS (SELECT user_id, count(*) AS t FROM t GROUP BY user_id),
h AS (SELECT r.user_id, r.rank, CASE WHEN t.product_id IS NULL THEN 0 ELSE 1 END AS hit
      FROM r LEFT JOIN t ON t.user_id = r.user_id AND t.product_id = r.product_id WHERE r.rank <= {k}),
hc AS (SELECT *, sum(hit) OVER (PARTITION BY user_id ORDER BY rank ROWS UNBOUNDED PRECEDING) AS cum FROM h),
pu AS (SELECT user_id, sum(hit) AS h, sum(CASE WHEN hit = 1 THEN cum / rank END) AS ap,
              sum(CASE WHEN hit = 1 THEN 1.0 / log2(rank + 1) END) AS dcg FROM hc GROUP BY user_id),
e AS (SELECT tu.t, coalesce(pu.h, 0) AS h, coalesce(pu.ap, 0) AS ap, coalesce(pu.dcg, 0) AS dcg,
             least(tu.t, {k}) AS cap, ([{idcg}])[least(tu.t, {k})] AS idcg
      FROM tu LEFT JOIN pu ON pu.user_id = tu.user_id)
SELECT count(*) AS n_users, sum(h) / sum(cap) AS precision_capped, avg(h / {k}.0) AS precision,
       avg(h / t) AS recall, avg(ap / cap) AS map, avg(dcg / idcg) AS ndcg
FROM e
"""


_TRAIN = f"SELECT user_id, product_id, strength FROM ({_STRENGTH_CELLS}) z WHERE in_train"
_TEST = f"SELECT user_id, product_id FROM ({_STRENGTH_CELLS}) z WHERE NOT in_train"

RECOMMEND_UNSEEN_TOP10_SQL = _affinity_sql(
    f"SELECT user_id, product_id, interaction_strength AS strength FROM ({INTERACTION_STRENGTH_SQL}) s")
RANKING_METRICS_AT_10_SQL = _metrics_sql(_affinity_sql(_TRAIN), _TEST)
POPULARITY_BASELINE_METRICS_SQL = _metrics_sql(_popularity_sql(_TRAIN), _TEST)
POPULARITY_AUC_AT_10_SQL = f"""
WITH r AS ({_popularity_sql(_TRAIN)}), t AS ({_TEST}), p AS (SELECT DISTINCT product_id FROM ({_STRENGTH_CELLS}) z),
pairs AS (
  SELECT t.user_id, coalesce(a.rank, 11) AS hit, coalesce(b.rank, 11) AS miss
  FROM t CROSS JOIN p
  LEFT JOIN t AS own ON own.user_id = t.user_id AND own.product_id = p.product_id
  LEFT JOIN r AS a ON a.user_id = t.user_id AND a.product_id = t.product_id
  LEFT JOIN r AS b ON b.user_id = t.user_id AND b.product_id = p.product_id
  WHERE own.product_id IS NULL),
u AS (SELECT user_id, avg(CASE WHEN hit < miss THEN 1.0 WHEN hit > miss THEN 0.0 ELSE 0.5 END) AS auc FROM pairs GROUP BY user_id)
SELECT count(*) AS n_users, avg(auc) AS auc FROM u
"""


def split_cells(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED,
                train_share: float = TRAIN_SHARE) -> DataFrame:
    """Interaction cells ``(user_id, product_id, strength, in_train)`` split by a seeded draw on their ids."""
    s = strengths(spark, data_dir).select(
        "user_id", "product_id", F.col("interaction_strength").alias("strength"))
    # Read by several actions of the evaluation: computed once.
    return materialize(s.withColumn("in_train", seeded_uniform(seed, "user_id", "product_id") < F.lit(train_share)))


def _stage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_products(spark, data_dir).select("product_id", "category", "rating")


def recommend_unseen_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen products per user by category affinity times rating."""
    cells = materialize(strengths(spark, data_dir).select(
        "user_id", "product_id", F.col("interaction_strength").alias("strength")))
    return RC.category_affinity_top_n(cells, _stage_rows(spark, data_dir), 10)


def ranking_metrics_at_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out quality at 10 of the category-affinity recommender trained on the training cells."""
    cells = split_cells(spark, data_dir)
    train = cells.filter("in_train").drop("in_train")
    test = cells.filter(~F.col("in_train")).select("user_id", "product_id")
    # Only users with test cells count in the metrics, so only they need recommendations.
    recs = RC.category_affinity_top_n(train, _stage_rows(spark, data_dir), 10, for_users=test)
    return M.ranking_metrics(recs, test, 10)


def popularity_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out quality at 10 of the most-popular baseline."""
    cells = split_cells(spark, data_dir)
    train = cells.filter("in_train").drop("in_train")
    test = cells.filter(~F.col("in_train")).select("user_id", "product_id")
    return M.ranking_metrics(RC.popularity_top_n(train, 10, for_users=test), test, 10)


def popularity_auc_at_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out AUC at 10 of the most-popular baseline."""
    cells = split_cells(spark, data_dir)
    test = cells.filter(~F.col("in_train")).select("user_id", "product_id")
    recs = RC.popularity_top_n(cells.filter("in_train").drop("in_train"), 10, for_users=test)
    return M.ranking_auc(recs, test, cells.select("product_id").distinct().count(), 10)
