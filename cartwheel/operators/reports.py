"""Behaviour and catalogue reports over the fact rows, orders, marketing and stored recommendations.

Each report is one aggregation plan.  Where a report needs dimension attributes
(a user's country, a product's category) the event rows are first reduced to the
grain of the dimension key, so the join moves pre-aggregated rows instead of raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import span_micros

LATE_AFTER_SECONDS = 3600


def popular_products(fact: DataFrame, n: int = 20) -> DataFrame:
    """Products reached by the most distinct users (then most events, then smallest id), ranked 1..n."""
    valid = fact.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    per_product = valid.groupBy("product_id").agg(
        F.min("category").alias("category"),
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_events"),
    )
    order = [F.col("n_users").desc(), F.col("n_events").desc(), F.col("product_id").asc()]
    # A global top-n: each task keeps its best n rows before a final merge of at most
    # tasks x n rows, so numbering the survivors in one window is bounded work.
    best = per_product.orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "product_id", "category", "n_users", "n_events")


def country_category_share(fact: DataFrame, stg_users: DataFrame) -> DataFrame:
    """Events per (country, category) and their share of the country's events.

    Fact rows are first counted per ``(user_id, category)``; every user row of that id
    then contributes the count, as a row-level join would.
    """
    per_user = (fact.filter(F.col("user_id").isNotNull() & F.col("category").isNotNull())
                .groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("n")))
    users = stg_users.filter(F.col("country").isNotNull()).select("user_id", "country")
    per_country = per_user.join(users, "user_id").groupBy("country", "category").agg(
        F.sum("n").cast("bigint").alias("n_events"))
    total = F.sum("n_events").over(Window.partitionBy("country"))
    return per_country.select("country", "category", "n_events",
                              (F.col("n_events") / total).cast("double").alias("share"))


def country_category_conversion(fact: DataFrame, stg_users: DataFrame) -> DataFrame:
    """Views, purchases and purchases per view for each (country, category).

    Event types match exactly; rows without a country or a category are left out.  Fact
    rows are counted per ``(user_id, category)`` first, and every user row of that id
    contributes the counts, as a row-level join would.
    """
    et = F.col("event_type")
    per_user = (fact.filter(F.col("user_id").isNotNull() & F.col("category").isNotNull())
                .groupBy("user_id", "category").agg(F.count_if(et == "view").alias("v"),
                                                    F.count_if(et == "purchase").alias("p")))
    users = stg_users.filter(F.col("country").isNotNull()).select("user_id", "country")
    agg = per_user.join(users, "user_id").groupBy("country", "category").agg(
        F.sum("v").cast("bigint").alias("views"), F.sum("p").cast("bigint").alias("purchases"))
    rate = F.when(F.col("views") > 0, F.col("purchases").cast("double") / F.col("views").cast("double"))
    return agg.withColumn("purchase_rate", rate)


def event_funnel_by_category(fact: DataFrame) -> DataFrame:
    """View, click, cart and purchase rows per category (exact type match) and purchases per view."""
    et = F.col("event_type")
    agg = fact.groupBy("category").agg(
        F.count_if(et == "view").alias("views"),
        F.count_if(et == "click").alias("clicks"),
        F.count_if(et == "add_to_cart").alias("add_to_carts"),
        F.count_if(et == "purchase").alias("purchases"),
    )
    rate = F.when(F.col("views") > 0, F.col("purchases").cast("double") / F.col("views").cast("double"))
    return agg.withColumn("purchase_rate", rate)


def daily_active_users(stg_events: DataFrame) -> DataFrame:
    """Distinct non-null users and event rows per calendar date of the event time."""
    dated = stg_events.filter(F.col("event_timestamp").isNotNull())
    return dated.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("n_events"))


def product_categories(products: DataFrame) -> DataFrame:
    """One row per product id with its smallest non-null category (null when it has none)."""
    return products.groupBy("product_id").agg(F.min("category").alias("category"))


def order_revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per product category; exact repeated order rows count once."""
    unique_orders = orders.distinct()
    with_category = unique_orders.join(product_categories(products), "product_id", "left")
    q, p = F.col("quantity"), F.col("price")
    return with_category.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(q.cast("bigint")).alias("units"),
        F.sum(F.when(q.isNotNull() & p.isNotNull(), q.cast("double") * p)).alias("revenue"),
    )


def reconcile_orders_with_purchases(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per user, distinct purchase event ids against distinct order ids; only users that disagree."""
    purchases = (events.filter(F.col("user_id").isNotNull() & (F.col("event_type") == "purchase"))
                 .groupBy("user_id").agg(F.count_distinct("event_id").alias("purchase_events")))
    recorded = (orders.filter(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count_distinct("order_id").alias("orders")))
    both = purchases.join(recorded, "user_id", "full_outer")
    pe = F.coalesce("purchase_events", F.lit(0).cast("bigint"))
    od = F.coalesce("orders", F.lit(0).cast("bigint"))
    out = both.select("user_id", pe.alias("purchase_events"), od.alias("orders"), (od - pe).alias("difference"))
    return out.filter(F.col("difference") != 0)


def marketing_offer_summary(offers: DataFrame) -> DataFrame:
    """Rows, mean non-null discount and null discounts per (campaign, channel)."""
    return offers.groupBy("campaign", "channel").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("discount").alias("avg_discount"),
        F.count_if(F.col("discount").isNull()).alias("null_discounts"),
    )


def distinct_marketing_offers(offers: DataFrame) -> DataFrame:
    """Distinct (campaign, channel, discount) rows with their number of occurrences."""
    return offers.groupBy("campaign", "channel", "discount").agg(F.count(F.lit(1)).alias("occurrences"))


def late_arrival_report(raw_events: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per event date: rows, rows arriving more than an hour late, and the largest lag in whole seconds."""
    dated = raw_events.filter(F.col("timestamp").isNotNull())
    lag = span_micros(F.col("timestamp"), F.col("received_at"))
    agg = dated.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(lag > F.lit(late_after_seconds * 1_000_000)).alias("n_late"),
        F.max(lag).alias("max_lag_micros"),
    )
    return agg.select("event_date", "n_events", "n_late",
                      F.floor(F.col("max_lag_micros") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"))


def _known(ids: DataFrame, col: str, flag: str) -> DataFrame:
    return ids.select(col).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))


def _reference_counts(rows: DataFrame, checks: dict[str, Column]) -> DataFrame:
    agg = rows.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in checks)
    return agg.selectExpr(f"stack({len(checks)}, {pairs}) AS (check_name, n_rows)")


def orphan_reference_report(events: DataFrame, orders: DataFrame, recs: DataFrame,
                            users: DataFrame, products: DataFrame) -> DataFrame:
    """Rows whose user or product reference is null or names no known user or product.

    Each table is scanned once: it is left-joined to the distinct known ids and every
    check is a ``count_if`` of one aggregate.
    """
    known_users = _known(users, "user_id", "_user_known")
    known_products = _known(products, "product_id", "_product_known")
    u, p = F.col("user_id"), F.col("product_id")
    uk, pk = F.col("_user_known").isNotNull(), F.col("_product_known").isNotNull()
    ev = events.select("user_id", "product_id").join(known_users, "user_id", "left").join(
        known_products, "product_id", "left")
    od = orders.select("user_id", "product_id").join(known_users, "user_id", "left").join(
        known_products, "product_id", "left")
    rc = recs.select("product_id").join(known_products, "product_id", "left")
    return (_reference_counts(ev, {
                "events_null_user": u.isNull(),
                "events_unknown_user": u.isNotNull() & ~uk,
                "events_null_product": p.isNull(),
                "events_unknown_product": p.isNotNull() & ~pk})
            .unionByName(_reference_counts(od, {
                "orders_unknown_user": u.isNotNull() & ~uk,
                "orders_unknown_product": p.isNotNull() & ~pk}))
            .unionByName(_reference_counts(rc, {"recs_unknown_product": p.isNotNull() & ~pk})))


def key_duplicates(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct non-null keys, keys on several rows and exact repeated rows of one table."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    keys = per_key.agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count_if(F.col(key).isNotNull()).alias("n_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
    )
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    repeats = per_row.agg(F.sum(F.col("n") - 1).cast("bigint").alias("exact_repeats"))
    return keys.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
        "n_keys", "repeated_keys",
        F.coalesce(repeats.scalar(), F.lit(0).cast("bigint")).alias("exact_repeats"),
    )


def recommendation_coverage(recs: DataFrame, products: DataFrame) -> DataFrame:
    """Per model run: distinct users served, distinct known products recommended, and catalogue share."""
    catalogue = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    n_catalogue = catalogue.agg(F.count(F.lit(1))).scalar()
    users = recs.groupBy("run_id").agg(F.count_distinct("user_id").alias("n_users"))
    known = recs.join(catalogue, "product_id", "left_semi").groupBy("run_id").agg(
        F.count_distinct("product_id").alias("n_products"))
    out = users.join(known, "run_id", "left").select(
        "run_id", "n_users", F.coalesce("n_products", F.lit(0).cast("bigint")).alias("n_products"))
    return out.withColumn("coverage", F.col("n_products").cast("double") / n_catalogue.cast("double"))


def recommendation_payloads(recs: DataFrame) -> DataFrame:
    """One JSON array per (user_id, computed_at): ``[{"product_id":..,"score":..},...]`` in rank order.

    A stored list is bounded by the number of ranks, so collecting it per group is safe.
    """
    items = F.array_sort(F.collect_list(F.struct("rank", "product_id", "score")))
    objects = F.transform(items, lambda x: F.struct(x["product_id"].alias("product_id"), x["score"].alias("score")))
    return recs.groupBy("user_id", "computed_at").agg(
        F.to_json(objects, {"ignoreNullFields": "false"}).alias("payload"))
