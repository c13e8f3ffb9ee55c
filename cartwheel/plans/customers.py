"""Jobs on buyers: what they buy together, what they are worth, and how recommendations turn out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import baskets
from cartwheel.operators.serving import recommendation_outcomes as outcomes
from cartwheel.plans.common import raw

FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, product_id FROM purchase_orders WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
c AS (SELECT x.product_id, y.product_id AS related_product_id, count(*) AS shared_buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER w AS INT) AS rank, related_product_id, shared_buyers FROM c
WINDOW w AS (PARTITION BY product_id ORDER BY shared_buyers DESC, related_product_id) QUALIFY row_number() OVER w <= 10
"""

CUSTOMER_VALUE_SCORES_SQL = """
WITH b AS (SELECT user_id, max(purchase_date) AS last_purchase, count(*) AS n_orders,
                  CAST(coalesce(sum(quantity * TRY_CAST(price AS DECIMAL(10,2))), 0) AS DECIMAL(38,2)) AS revenue
           FROM (SELECT DISTINCT * FROM purchase_orders) o WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INT) AS value_score
FROM b
"""

RECOMMENDATION_OUTCOMES_SQL = """
WITH hits AS (
  SELECT DISTINCT e.user_id, e.product_id, e.event_type, max(s.computed_at) AS computed_at
  FROM (SELECT DISTINCT user_id, product_id, event_type, "timestamp" AS t FROM user_events WHERE event_type IN ('click', 'purchase')) e
  JOIN served_recs s ON s.user_id = e.user_id AND s.product_id = e.product_id AND s.computed_at < e.t
  GROUP BY e.user_id, e.product_id, e.event_type, e.t HAVING e.t <= max(s.computed_at) + INTERVAL 7 DAY)
SELECT run_id, rank, count(*) AS n_recommended, count(c.user_id) AS n_clicked, count(p.user_id) AS n_purchased,
       count(c.user_id) / count(*) AS click_rate, count(p.user_id) / count(*) AS purchase_rate
FROM served_recs s
LEFT JOIN hits c ON (c.user_id, c.product_id, c.computed_at) = (s.user_id, s.product_id, s.computed_at) AND c.event_type = 'click'
LEFT JOIN hits p ON (p.user_id, p.product_id, p.computed_at) = (s.user_id, s.product_id, s.computed_at) AND p.event_type = 'purchase'
GROUP BY run_id, rank
"""


def frequently_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten products most often bought by the same users, for product pages."""
    return baskets.frequently_bought_together(raw(spark, data_dir, "purchase_orders"))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers scored by recency, number and value of orders, to decide who gets which offer."""
    return baskets.customer_value_scores(raw(spark, data_dir, "purchase_orders"))


def recommendation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users click or buy what each model run recommended to them, by rank."""
    return outcomes(raw(spark, data_dir, "served_recs"), raw(spark, data_dir, "user_events"))
