"""Feature views: publication, snapshot history, point-in-time retrieval and the online table.

A feature view is a table keyed by an entity with a timestamp column and typed
feature columns, plus a time-to-live: a feature row older than the TTL at lookup time is
not served.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import as_datetime, mean_minutes_half_up, span_micros, ts_literal
from cartwheel.operators import marts

FEATURE_TTL = dt.timedelta(days=90)
# More slots compare fewer snapshots with a request, but copy long-lived snapshots more often.
TTL_SLOTS = 30


@dataclass(frozen=True)
class FeatureView:
    """Declaration of a feature view: entity key, timestamp field, TTL and typed features."""

    name: str
    entity: str
    timestamp_field: str
    ttl: dt.timedelta
    features: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    def to_json(self) -> str:
        d = asdict(self)
        d["ttl_seconds"] = int(self.ttl.total_seconds())
        del d["ttl"]
        d["features"] = [{"name": n, "type": t} for n, t in self.features]
        return json.dumps(d, sort_keys=True)

    def columns(self) -> list[str]:
        return [self.entity, self.timestamp_field] + [n for n, _ in self.features]


# The user feature view: four typed features keyed by user_id with a 90-day TTL.
USER_FEATURES = FeatureView(
    name="user_features",
    entity="user_id",
    timestamp_field="event_timestamp",
    ttl=FEATURE_TTL,
    features=(
        ("count_interactions_last_7_days", "bigint"),
        ("count_clicks_last_7_days", "bigint"),
        ("count_purchases_last_7_days", "bigint"),
        ("avg_daily_session_duration_minutes", "float"),
    ),
)


def feature_rows(df: DataFrame, view: FeatureView = USER_FEATURES) -> DataFrame:
    """Project a mart or snapshot table onto the view: key, timestamp and typed features.

    A decimal duration becomes the nearest 32-bit float.
    """
    return df.select(
        F.col(view.entity).cast("bigint").alias(view.entity),
        F.col(view.timestamp_field).cast("timestamp_ntz").alias(view.timestamp_field),
        *[F.col(n).cast(t).alias(n) for n, t in view.features],
    )


def snapshot_marts(dim: DataFrame, fact: DataFrame, as_ofs: Sequence[dt.datetime], days: int = 7) -> DataFrame:
    """The feature mart at several past times in one pass, without future leakage.

    Fact rows are counted once, apart by the cut-offs before their event time and by the
    seven-day spans that have begun (rows without a time are dropped).  Only the counts,
    already dealt by user, are copied to every cut-off they belong to.  Output: one row per
    dimension row per cut-off, ``event_timestamp`` = cut-off.
    """
    cuts = sorted(as_datetime(a) for a in as_ofs)
    cut_array = F.array(*[ts_literal(c) for c in cuts])
    ts = F.col("event_timestamp")
    how_many = lambda conditions: sum((c.cast("int") for c in conditions), F.lit(0))
    rollup = marts.user_rollup(fact.filter(F.col("user_id").isNotNull() & ts.isNotNull()),
                               _before=how_many(ts > ts_literal(c) for c in cuts),
                               _begun=how_many(ts >= ts_literal(c - dt.timedelta(days=days)) for c in cuts))
    at_cuts = rollup.select("*", F.posexplode(cut_array).alias("_cut", "as_of")).where(F.col("_cut") >= F.col("_before"))
    features = marts.features_of_rollup(at_cuts, F.col("_begun") > F.col("_cut"), by=("as_of", "user_id"))
    # One row per dimension row and cut-off, from the literal list of cut-offs.
    dim_by_cut = dim.select("user_id", "country", F.explode(cut_array).alias("as_of"))
    out = marts.mart_from_features(dim_by_cut, features, by=("as_of", "user_id"))
    return out.withColumnRenamed("as_of", "event_timestamp").select(
        "user_id", "country", "count_interactions_last_7_days", "count_clicks_last_7_days",
        "count_purchases_last_7_days", "favorite_category_last_7_days", "avg_daily_session_duration_minutes",
        "event_timestamp")


def latest_features(snapshots: DataFrame, start: dt.datetime, end: dt.datetime,
                    view: FeatureView = USER_FEATURES) -> DataFrame:
    """The newest snapshot per entity with its timestamp in ``[start, end]`` (the online table).

    ``max`` over a struct led by the timestamp is a partial aggregate, so a hot entity is
    reduced on the map side; all features come from one row, and snapshots sharing the
    newest time resolve to the largest feature values, deterministically.
    """
    ts = F.col(view.timestamp_field)
    rows = feature_rows(snapshots, view).filter(
        F.col(view.entity).isNotNull() & (ts >= ts_literal(start)) & (ts <= ts_literal(end)))
    payload = F.struct(*[F.col(c) for c in view.columns()[1:]])
    best = rows.groupBy(view.entity).agg(F.max(payload).alias("_row"))
    return best.select(view.entity, *[F.col(f"_row.{c}").alias(c) for c in view.columns()[1:]])


def lookup_features(keys: DataFrame, online: DataFrame, view: FeatureView = USER_FEATURES) -> DataFrame:
    """Online features for each distinct non-null key; all nulls for a key without a row."""
    distinct = keys.select(view.entity).where(F.col(view.entity).isNotNull()).distinct()
    return distinct.join(online, view.entity, "left").select(*view.columns())


def _slot(time: Column, view: FeatureView) -> Column:
    """The number of the time slot that ``time`` is in; a view's time-to-live takes ``TTL_SLOTS`` of them."""
    width = view.ttl.total_seconds() * 1e6 / TTL_SLOTS
    return F.floor(span_micros(ts_literal(dt.datetime(1970, 1, 1)), time) / F.lit(width))


def valid_snapshots(snapshots: DataFrame, view: FeatureView = USER_FEATURES) -> DataFrame:
    """Each snapshot with its time of validity, ``_from`` until ``_next`` or the end of the TTL, once
    for every time slot that this touches."""
    key, ts_field = view.entity, view.timestamp_field
    snaps = feature_rows(snapshots, view).filter(F.col(key).isNotNull() & F.col(ts_field).isNotNull())
    # Snapshots sharing a time resolve to the largest feature values, as in the online table.
    versions = snaps.groupBy(F.col(key).alias("_k"), F.col(ts_field).alias("_from")).agg(
        F.max(F.struct(*[n for n, _ in view.features])).alias("_snap"))
    versions = versions.withColumn("_next", F.lead("_from").over(Window.partitionBy("_k").orderBy("_from")))
    ttl = F.make_dt_interval(F.lit(view.ttl.days), F.lit(0), F.lit(0), F.lit(view.ttl.seconds))
    versions = versions.withColumn("_until", F.col("_from") + ttl)
    slots = F.sequence(_slot(F.col("_from"), view), _slot(F.least("_next", "_until"), view))
    return versions.withColumn("_slot", F.explode(slots))


def point_in_time_join(requests: DataFrame, snapshots: DataFrame, request_time: str,
                       view: FeatureView = USER_FEATURES) -> DataFrame:
    """Attach to every request row the newest snapshot at or before its time and within the TTL.

    Each snapshot is valid until the entity's next one or the end of the TTL, so a request
    matches one snapshot at most, and the join never multiplies rows.  Entity and time slot are
    the join's keys: a request meets only the snapshots of its slot, and a busy entity's rows are
    spread over its slots.  Requests without an entity don't take part in the join.
    """
    key = view.entity
    names = [n for n, _ in view.features]
    time = F.col(request_time)
    valid = ((F.col(key) == F.col("_k")) & (_slot(time, view) == F.col("_slot")) & (time >= F.col("_from"))
             & (time <= F.col("_until")) & (F.col("_next").isNull() | (time < F.col("_next"))))
    found = [F.col("_from").alias("snapshot_timestamp"), *[F.col("_snap")[n].alias(n) for n in names]]
    known = requests.filter(F.col(key).isNotNull()).join(valid_snapshots(snapshots, view), valid, "left").select(*requests.columns, *found)
    types = {f.name: f.dataType for f in known.schema.fields}
    nothing = [F.lit(None).cast(types[n]).alias(n) for n in ("snapshot_timestamp", *names)]
    return known.unionByName(requests.filter(F.col(key).isNull()).select(*requests.columns, *nothing))


def snapshot_drift(snapshots: DataFrame, view: FeatureView = USER_FEATURES) -> DataFrame:
    """Per entity, the change of each feature between its two newest snapshot times.

    Rows written twice for one (entity, time) resolve to the one with the largest
    feature values, as elsewhere.  Entities with a single snapshot time are left out.
    Each step is a partial aggregate or a top-2 group limit, so an entity with a long
    history never reaches one task whole.
    """
    key, ts = view.entity, view.timestamp_field
    names = [n for n, _ in view.features]
    rows = feature_rows(snapshots, view).filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
    per_time = rows.groupBy(key, ts).agg(F.max(F.struct(*[F.col(n) for n in names])).alias("_v"))
    w = Window.partitionBy(key).orderBy(F.col(ts).desc())
    newest_two = per_time.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    pair = newest_two.groupBy(key).agg(
        F.max(F.when(F.col("_rn") == 1, F.struct(F.col(ts).alias("t"), F.col("_v").alias("v")))).alias("_new"),
        F.max(F.when(F.col("_rn") == 2, F.struct(F.col(ts).alias("t"), F.col("_v").alias("v")))).alias("_old"),
    ).filter(F.col("_old").isNotNull())
    deltas = [(F.col(f"_new.v.{n}").cast("double") - F.col(f"_old.v.{n}").cast("double")).alias(f"delta_{n}")
              for n in names]
    return pair.select(key, F.col("_new.t").alias("latest_timestamp"), F.col("_old.t").alias("previous_timestamp"),
                       *deltas)


def features_at(fact: DataFrame, requests: DataFrame, request_time: str, days: int = 7,
                cap_minutes: int = marts.SESSION_CAP_MINUTES) -> DataFrame:
    """Features of each distinct user and request time, from the events up to that time.

    Events are reduced to one row for each user and time.  Running totals within a day, added to
    the totals of the days before, then give the state at any time: no request is paired with
    its user's events, and no window is longer than one user's day or list of days.  The events
    before the ``days``-long period are subtracted in the same way.  Events and requests without
    a user or time take no part.  Output: ``user_id``, the request time, ``rebuilt_interactions``,
    ``rebuilt_clicks``, ``rebuilt_purchases``, ``rebuilt_duration_minutes``.
    """
    before, event, until = 0, 1, 2
    zero = F.lit(0).cast("bigint")
    ts = F.col("event_timestamp")
    moments = fact.filter(F.col("user_id").isNotNull() & ts.isNotNull()).groupBy("user_id", ts.alias("time")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    asked = requests.filter(F.col("user_id").isNotNull() & F.col(request_time).isNotNull()).select("user_id", request_time).distinct()
    probes = asked.select("user_id", F.col(request_time).alias("asked"), F.explode(F.array(
        F.struct((F.col(request_time) - F.make_dt_interval(F.lit(days))).alias("time"), F.lit(before).alias("kind")),
        F.struct(F.col(request_time).alias("time"), F.lit(until).alias("kind")))).alias("p"))
    none = F.lit(None).cast("timestamp_ntz")
    rows = moments.select("user_id", F.to_date("time").alias("day"), "time", F.lit(event).alias("kind"), none.alias("asked"),
                          "n", "clicks", "purchases").unionByName(
        probes.select("user_id", F.to_date("p.time").alias("day"), "p.time", "p.kind", "asked",
                      zero.alias("n"), zero.alias("clicks"), zero.alias("purchases")))
    counts = ("n", "clicks", "purchases")
    event_time = F.when(F.col("kind") == event, F.col("time"))
    cap = F.lit(cap_minutes * marts.MICROS_PER_MINUTE).cast("bigint")

    def span(first: str, last: str):
        return F.when(F.col(first).isNotNull(), F.least(span_micros(F.col(first), F.col(last)), cap)).otherwise(zero)

    in_day = Window.partitionBy("user_id", "day").orderBy("time", "kind").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.select("user_id", "day", "kind", "asked", *[F.sum(c).over(in_day).alias(c) for c in counts],
                          F.min(event_time).over(in_day).alias("first"), F.max(event_time).over(in_day).alias("last"))
    totals = rows.groupBy("user_id", "day").agg(*[F.sum(c).alias(c) for c in counts], F.min(event_time).alias("first"),
                                                F.max(event_time).alias("last"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = totals.select("user_id", "day", *[F.coalesce(F.sum(c).over(earlier), zero).alias(f"past_{c}") for c in counts],
                            F.coalesce(F.sum(span("first", "last")).over(earlier), zero).alias("past_micros"),
                            F.count("first").over(earlier).alias("past_days"))
    state = running.filter(F.col("kind") != event).join(history, ["user_id", "day"])
    sign, now = F.when(F.col("kind") == until, 1).otherwise(-1), F.col("kind") == until
    result = state.groupBy("user_id", F.col("asked").alias(request_time)).agg(
        *[F.sum(sign * (F.col(c) + F.col(f"past_{c}"))).alias(c) for c in counts],
        F.max(F.when(now, F.col("past_micros") + span("first", "last"))).alias("micros"),
        F.max(F.when(now, F.col("past_days") + F.col("first").isNotNull().cast("bigint"))).alias("active"))
    return result.withColumn("active", F.greatest("active", F.lit(1).cast("bigint"))).select(
        "user_id", request_time, F.col("n").alias("rebuilt_interactions"), F.col("clicks").alias("rebuilt_clicks"),
        F.col("purchases").alias("rebuilt_purchases"), mean_minutes_half_up("micros", "active").alias("rebuilt_duration_minutes"))


def compare_with_rebuilt(stored: DataFrame, rebuilt: DataFrame, request_time: str) -> DataFrame:
    """Requests with their stored features, the age of these in seconds, and the ``rebuilt`` ones."""
    age = span_micros(F.col("snapshot_timestamp"), F.col(request_time)) / F.lit(1e6)
    return stored.join(rebuilt, ["user_id", request_time], "left").select(
        "request_id", "user_id", request_time, "snapshot_timestamp", age.alias("snapshot_age_seconds"),
        F.col("count_interactions_last_7_days").alias("stored_interactions"),
        F.col("count_clicks_last_7_days").alias("stored_clicks"),
        F.col("count_purchases_last_7_days").alias("stored_purchases"),
        F.col("avg_daily_session_duration_minutes").alias("stored_duration_minutes"),
        "rebuilt_interactions", "rebuilt_clicks", "rebuilt_purchases", "rebuilt_duration_minutes")
