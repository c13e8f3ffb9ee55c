"""Purchase events and the orders derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import seeded_uniform
from cartwheel.operators.numbering import sequence_numbers

ORDER_SEED = 42
MAX_QUANTITY = 3


def purchase_events(raw_events: DataFrame) -> DataFrame:
    """Rows whose event type is exactly 'purchase' (case and white space count)."""
    return raw_events.filter(F.col("event_type") == "purchase")


def number_orders(purchases: DataFrame) -> DataFrame:
    """``(event_id, order_id)`` with order ids 1, 2, 3, ... in event id order, without gaps."""
    numbered = sequence_numbers(purchases, "event_id", "order_id", start=1,
                                tiebreak_cols=[c for c in purchases.columns if c != "event_id"])
    return numbered.select("event_id", "order_id")


def orders_from_purchases(raw_events: DataFrame, raw_products: DataFrame, seed: int = ORDER_SEED) -> DataFrame:
    """One order per purchase event and matching catalogue row.

    The order carries the catalogue's unit price, the event's time and a quantity drawn
    uniformly from 1 to 3 by a seeded hash of the event, so reruns give the same orders.
    """
    purchases = purchase_events(raw_events).select(
        "event_id", "user_id", "product_id", F.col("timestamp").alias("purchase_date"))
    priced = purchases.join(raw_products.select("product_id", "price"), "product_id", "inner")
    draw = seeded_uniform(seed, "event_id", "product_id", field="quantity")
    with_qty = priced.withColumn("quantity", (F.floor(draw * MAX_QUANTITY) + 1).cast("int"))
    numbered = sequence_numbers(with_qty, "event_id", "order_id", start=1,
                                tiebreak_cols=["user_id", "product_id", "purchase_date", "price", "quantity"])
    return numbered.select("order_id", "user_id", "product_id", "quantity", "price", "purchase_date")
