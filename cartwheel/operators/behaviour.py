"""What users do over time: products left in carts, and sessions split by inactivity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import mean_minutes_half_up, span_micros, ts_literal
from cartwheel.operators.marts import MICROS_PER_MINUTE, SESSION_CAP_MINUTES

SESSION_GAP_MINUTES = 30


def newest_versions(events: DataFrame) -> DataFrame:
    """Events without the versions that a later arrival corrects; versions that arrived together all stay."""
    newest = Window.partitionBy("event_id").orderBy(F.col("received_at").desc())
    # Spark keeps only a task's newest versions before it shuffles them.
    return events.withColumn("_age", F.rank().over(newest)).filter("_age = 1").drop("_age")


def open_carts(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Products whose latest cart event of a user is an addition: ``user_id, product_id, added_at``.

    A removal or purchase at the same time as the latest addition empties the cart.
    """
    used = newest_versions(events.select("event_id", "user_id", "product_id", "event_type", "timestamp", "received_at"))
    time, added = F.col("timestamp"), F.col("event_type") == "add_to_cart"
    steps = used.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & (time <= ts_literal(as_of))
                        & F.col("event_type").isin("add_to_cart", "remove_from_cart", "purchase"))
    last = steps.groupBy("user_id", "product_id").agg(F.max(F.when(added, time)).alias("added_at"),
                                                      F.max(F.when(~added, time)).alias("_left_at"))
    return last.filter(F.col("added_at").isNotNull() & (F.col("_left_at").isNull() | (F.col("added_at") > F.col("_left_at")))
                       ).drop("_left_at")


def _slot_start(time: Column, minutes: int) -> Column:
    """Microseconds since 1970 at which the ``minutes``-long slot of ``time`` starts."""
    micros = span_micros(ts_literal("1970-01-01 00:00:00"), time)
    return micros - F.pmod(micros, F.lit(minutes * MICROS_PER_MINUTE).cast("bigint"))


def session_gap_features(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES,
                         cap_minutes: int = SESSION_CAP_MINUTES) -> DataFrame:
    """Per user, sessions ended by more than ``gap_minutes`` of inactivity, beside calendar-day spans.

    Events are first reduced to the first and last time in each slot of ``gap_minutes``.  No
    session ends within a slot, so sessions follow from the slots alone, and even the busiest
    user has few of them.  ``gap_minutes`` must divide a day.  Events without a time belong to
    no session, but form a day of their own with a capped span, as in the feature mart.
    """
    time = F.col("event_timestamp")
    slots = events.groupBy("user_id", _slot_start(time, gap_minutes).alias("slot")).agg(
        F.min(time).alias("first"), F.max(time).alias("last"))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    pause = span_micros(F.lag("last").over(by_time), F.col("first"))
    starts = F.col("slot").isNotNull() & (pause.isNull() | (pause > gap_minutes * MICROS_PER_MINUTE))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(by_time))
    dated = numbered.withColumn("day", F.to_date("first"))
    # Session 0 holds the events without a time.
    spans = dated.groupingSets([["user_id", "session"], ["user_id", "day"]], "user_id", "session", "day").agg(
        F.grouping("day").alias("_by_session"), F.min("first").alias("first"), F.max("last").alias("last"))
    cap = F.lit(cap_minutes * MICROS_PER_MINUTE).cast("bigint")
    span = F.coalesce(F.least(span_micros(F.col("first"), F.col("last")), cap), cap)
    session = (F.col("_by_session") == 1) & (F.col("session") > 0)
    day = F.col("_by_session") == 0
    totals = spans.groupBy("user_id").agg(
        F.count_if(session).alias("session_count"),
        F.coalesce(F.sum(F.when(session, span)), F.lit(0)).cast("bigint").alias("session_micros"),
        F.count_if(day & F.col("day").isNotNull()).alias("active_days"),
        F.sum(F.when(day, span)).cast("bigint").alias("day_micros"), F.count_if(day).alias("days"))
    return totals.withColumn("sessions", F.greatest("session_count", F.lit(1).cast("bigint"))).select(
        "user_id", "session_count", mean_minutes_half_up("session_micros", "sessions").alias("avg_gap_session_minutes"),
        "active_days", mean_minutes_half_up("day_micros", "days").alias("avg_daily_session_duration_minutes"))
