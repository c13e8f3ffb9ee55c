"""The event fact table, the user dimension and the per-user feature mart.

Scale notes
-----------
* ``fact_events`` is a left equi-join of the event log to the catalogue.  Spark picks a
  broadcast join only when the catalogue's measured size is under the broadcast
  threshold, and a sort-merge join otherwise; AQE splits skewed partitions (popular
  products, the null-key partition of events without a product).
* The feature mart counts the fact rows once by ``(user, day, category)``, spread over all
  tasks, so a hot user (a crawler holding a large share of all rows) shrinks to at most
  days x categories rows.  These are then dealt by user, and every per-user feature comes
  from them without another shuffle.  The single-purpose aggregates (recent counts,
  favourite, daily spans) go through the same kind of rollup.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import as_datetime, mean_minutes_half_up, span_micros, ts_literal

SESSION_CAP_MINUTES = 120
MICROS_PER_MINUTE = 60_000_000
PARTS_PER_SHUFFLE_PARTITION = 3


def fact_events(stg_events: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Each staged event with its product's brand and category; unmatched events keep nulls.

    A product id listed twice in the catalogue yields one row per match.
    """
    products = stg_products.select("product_id", "product_brand", "category")
    joined = stg_events.join(products, on="product_id", how="left")
    return joined.select(
        F.col("event_id").alias("event_key"),
        "user_id",
        "product_id",
        "product_brand",
        "category",
        "event_type",
        "event_timestamp",
    )


def user_product_interactions(fact: DataFrame) -> DataFrame:
    """The fact rows without the event key: one row per event and matched product."""
    return fact.drop("event_key")


def user_activity(stg_events: DataFrame) -> DataFrame:
    """First and last event time and number of event rows per user (null user its own group)."""
    return stg_events.groupBy("user_id").agg(
        F.min("event_timestamp").alias("first_active_timestamp"),
        F.max("event_timestamp").alias("last_active_timestamp"),
        F.count(F.lit(1)).alias("total_lifetime_interactions"),
    )


def dim_users(stg_users: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Every staged user row with lifetime activity; inactive users get 0 and null times."""
    activity = user_activity(stg_events.filter(F.col("user_id").isNotNull()))
    joined = stg_users.select("user_id", "country", "registration_timestamp").join(
        activity, on="user_id", how="left")
    return joined.select(
        "user_id",
        "country",
        "registration_timestamp",
        F.coalesce(F.col("total_lifetime_interactions"), F.lit(0).cast("bigint")).alias("total_lifetime_interactions"),
        "first_active_timestamp",
        "last_active_timestamp",
    )


def activity_rollup(fact: DataFrame, as_of: dt.datetime | str | Column, days: int = 7,
                    by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Fact rows rolled up by ``(*by, event_date, category)``.

    Carries the row count, the counts of all, click and purchase rows at or after
    ``as_of - days`` and the first and last event time.  Null users, dates and categories
    are groups of their own.  ``as_of`` is a literal time or a column (several cut-offs
    rolled up in one pass, with the cut-off column among ``by``).
    """
    if isinstance(as_of, Column):
        since = as_of - F.make_dt_interval(F.lit(days))
    else:
        since = ts_literal(as_datetime(as_of) - dt.timedelta(days=days))
    ts = F.col("event_timestamp")
    recent = ts >= since
    return fact.groupBy(
        *by, F.to_date(ts).alias("event_date"), "category"
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(recent).alias("n_recent"),
        F.count_if(recent & (F.col("event_type") == "click")).alias("n_recent_clicks"),
        F.count_if(recent & (F.col("event_type") == "purchase")).alias("n_recent_purchases"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
    )


def recent_counts(rollup: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per user: all, click and purchase rows from seven days before ``as_of`` onward (no upper bound)."""
    return rollup.groupBy(*by).agg(
        F.sum("n_recent").cast("bigint").alias("count_interactions_last_7_days"),
        F.sum("n_recent_clicks").cast("bigint").alias("count_clicks_last_7_days"),
        F.sum("n_recent_purchases").cast("bigint").alias("count_purchases_last_7_days"),
    )


def favorite_category(rollup: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per user, the non-null category with the most rows over all history.

    Ties go to the smallest category in code-point order: ``min(struct(-n, category))``
    orders by count descending, then category ascending, in one partial aggregate.
    Users whose rows have no category get null.
    """
    per_category = rollup.groupBy(*by, "category").agg(F.sum("n_rows").alias("n"))
    best = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("category"))))
    return per_category.groupBy(*by).agg(best.getField("category").alias("favorite_category_last_7_days"))


def recent_favorite_category(fact: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Per user, the most frequent category since ``days`` before ``as_of`` and over all history.

    Both come from one count per user and category; ties go to the smallest category.
    """
    recent = F.col("event_timestamp") >= ts_literal(as_of - dt.timedelta(days=days))
    counts = fact.filter(F.col("user_id").isNotNull()).groupBy("user_id", "category").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(recent).alias("n_recent"))

    def favorite(n: str):
        ranked = F.struct((-F.col(n)).alias("neg_n"), F.col("category"))
        return F.min(F.when(F.col("category").isNotNull() & (F.col(n) > 0), ranked)).getField("category")

    return counts.groupBy("user_id").agg(favorite("n_recent").alias("recent_favorite_category"),
                                         favorite("n").alias("favorite_category_last_7_days"))


def daily_sessions(rollup: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """First and last event time per user and calendar day (null dates form one group)."""
    return rollup.groupBy(*by, "event_date").agg(F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts"))


def avg_session_duration(daily: DataFrame, cap_minutes: int = SESSION_CAP_MINUTES,
                         by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Mean over a user's days of the day's span in minutes, each capped before averaging.

    A single-event day spans 0; the null-date group has a null span, which the cap turns
    into ``cap_minutes``.  The mean is exact and rounded half up to hundredths.
    """
    cap = F.lit(cap_minutes * MICROS_PER_MINUTE).cast("bigint")
    capped = F.least(span_micros(F.col("min_ts"), F.col("max_ts")), cap)
    capped = F.coalesce(capped, cap)
    per_user = daily.groupBy(*by).agg(
        F.sum(capped).cast("bigint").alias("span_micros"), F.count(F.lit(1)).alias("n_days"))
    return per_user.select(
        *by, mean_minutes_half_up("span_micros", "n_days").alias("avg_daily_session_duration_minutes"))


def user_rollup(fact: DataFrame, **marks: Column) -> DataFrame:
    """Fact rows counted by user, day, category and ``marks``, with all rows of a user in one place.

    Rows are first dealt by all keys, so a busy user is counted by many tasks and arrives as a few rows.
    """
    ts = F.col("event_timestamp")
    counts = fact.groupBy("user_id", F.to_date(ts).alias("event_date"), "category", *[c.alias(k) for k, c in marks.items()]).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("event_type") == "click").alias("n_clicks"),
        F.count_if(F.col("event_type") == "purchase").alias("n_purchases"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
    )
    # Parts are small, as the groups made of one are held in memory at once.
    parts = PARTS_PER_SHUFFLE_PARTITION * int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counts.repartition(parts, "user_id")


def features_of_rollup(rollup: DataFrame, recent: Column, by: Sequence[str] = ("user_id",),
                       cap_minutes: int = SESSION_CAP_MINUTES) -> DataFrame:
    """Counts of ``recent`` rows, favourite category and capped session minutes per user.

    Each row of a ``user_rollup`` counts for its category and for its day.  Its user's rows are in
    one place, so neither these groups nor the users' sums are shuffled.
    """
    keys = list(by)
    of_category = F.struct(F.lit(True).alias("_of_category"), "category", F.lit(None).cast("date").alias("event_date"))
    of_day = F.struct(F.lit(False).alias("_of_category"), F.lit(None).cast("string").alias("category"), "event_date")
    values = [F.when(recent, F.col(c)).otherwise(0).alias(r) for c, r in
              (("n_rows", "n_recent"), ("n_clicks", "n_recent_clicks"), ("n_purchases", "n_recent_purchases"))]
    sets = rollup.select(*keys, "n_rows", *values, "min_ts", "max_ts", F.inline(F.array(of_category, of_day)))
    grouped = sets.groupBy(*keys, "_of_category", "category", "event_date").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_recent", "n_recent_clicks", "n_recent_purchases")],
        F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts"))
    per_category, per_day = F.col("_of_category"), ~F.col("_of_category")
    cap = F.lit(cap_minutes * MICROS_PER_MINUTE).cast("bigint")
    span = F.coalesce(F.least(span_micros(F.col("min_ts"), F.col("max_ts")), cap), cap)
    best = F.min(F.when(per_category & F.col("category").isNotNull(),
                        F.struct((-F.col("n_rows")).alias("neg_n"), F.col("category"))))
    combined = grouped.groupBy(*keys).agg(
        F.sum(F.when(per_category, F.col("n_recent"))).cast("bigint").alias("count_interactions_last_7_days"),
        F.sum(F.when(per_category, F.col("n_recent_clicks"))).cast("bigint").alias("count_clicks_last_7_days"),
        F.sum(F.when(per_category, F.col("n_recent_purchases"))).cast("bigint").alias("count_purchases_last_7_days"),
        best.getField("category").alias("favorite_category_last_7_days"),
        F.sum(F.when(per_day, span)).cast("bigint").alias("span_micros"),
        F.count_if(per_day).alias("n_days"),
    )
    return combined.select(
        *keys, "count_interactions_last_7_days", "count_clicks_last_7_days", "count_purchases_last_7_days",
        "favorite_category_last_7_days",
        mean_minutes_half_up("span_micros", "n_days").alias("avg_daily_session_duration_minutes"))


def per_user_features(fact: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """7-day counts, favourite category and capped session minutes of the users with fact rows."""
    since = ts_literal(as_datetime(as_of) - dt.timedelta(days=days))
    recent = F.coalesce(F.col("event_timestamp") >= since, F.lit(False))
    return features_of_rollup(user_rollup(fact, _recent=recent), F.col("_recent"))


def mart_from_features(dim: DataFrame, features: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Dimension rows joined to per-user features; counts default to 0 and minutes to 0.00."""
    keys = list(by)
    zero = F.lit(0).cast("bigint")
    joined = dim.join(features, keys, "left")
    return joined.select(
        *[c for c in keys if c != "user_id"],
        "user_id",
        "country",
        F.coalesce("count_interactions_last_7_days", zero).alias("count_interactions_last_7_days"),
        F.coalesce("count_clicks_last_7_days", zero).alias("count_clicks_last_7_days"),
        F.coalesce("count_purchases_last_7_days", zero).alias("count_purchases_last_7_days"),
        "favorite_category_last_7_days",
        F.coalesce("avg_daily_session_duration_minutes", F.lit(0).cast("decimal(10,2)"))
        .alias("avg_daily_session_duration_minutes"),
    )


def user_features_mart(dim: DataFrame, fact: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """One row per dimension row with 7-day counts, favourite category and session minutes.

    Counts default to 0 and the duration to 0.00; ``event_timestamp`` is ``as_of``.
    """
    features = per_user_features(fact.filter(F.col("user_id").isNotNull()), as_of, days)
    mart = mart_from_features(dim.select("user_id", "country"), features)
    return mart.withColumn("event_timestamp", ts_literal(as_datetime(as_of)))
