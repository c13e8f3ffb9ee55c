"""Feature-store jobs: the published view, snapshot history, point-in-time retrieval and online lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import features as FE
from cartwheel.operators import marts
from cartwheel.plans.common import REPORTING_TIME, fact_rows, raw, staged_events, staged_users
from cartwheel.plans.transform import (FACT_EVENTS_SQL, USER_FEATURES_MART_SQL, user_features_mart_rows,
                                      user_features_mart_sql)
from cartwheel.sources.catalog import ensure_database, publish_partitions, publish_table, table_exists

FEATURES_DB = "features"
ONLINE_DB = "online"
# Cut-offs of the weekly feature snapshots over the event window, and the reporting time.
SNAPSHOT_TIMES = (dt.datetime(2024, 1, 7), dt.datetime(2024, 1, 14), dt.datetime(2024, 1, 21),
                  dt.datetime(2024, 1, 28), dt.datetime(2024, 1, 31))
# The online table holds the newest snapshot of the 90 days up to the reporting time.
ONLINE_START = dt.datetime(2023, 11, 2)
ONLINE_END = REPORTING_TIME

PUBLISH_USER_FEATURE_VIEW_SQL = f"""
SELECT user_id, event_timestamp, count_interactions_last_7_days, count_clicks_last_7_days,
       count_purchases_last_7_days, CAST(avg_daily_session_duration_minutes AS FLOAT)
         AS avg_daily_session_duration_minutes
FROM ({USER_FEATURES_MART_SQL}) m
"""

_SNAPSHOT_FEATURES = """
SELECT user_id, event_timestamp AS t, count_interactions_last_7_days AS c1, count_clicks_last_7_days AS c2,
       count_purchases_last_7_days AS c3, CAST(avg_daily_session_duration_minutes AS FLOAT) AS d
FROM feature_snapshots WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
"""

_BEST_FIRST = "t DESC, c1 DESC NULLS LAST, c2 DESC NULLS LAST, c3 DESC NULLS LAST, d DESC NULLS LAST"

POINT_IN_TIME_USER_FEATURES_SQL = f"""
WITH s AS ({_SNAPSHOT_FEATURES}),
r AS (SELECT row_number() OVER () AS rid, * FROM rec_requests),
m AS (SELECT r.rid, s.*, row_number() OVER (PARTITION BY r.rid ORDER BY {_BEST_FIRST}) AS rn
      FROM r JOIN s ON s.user_id = r.user_id AND s.t <= r.requested_at AND s.t >= r.requested_at - INTERVAL 90 DAY)
SELECT r.request_id, r.user_id, r.requested_at, m.t AS snapshot_timestamp,
       m.c1 AS count_interactions_last_7_days, m.c2 AS count_clicks_last_7_days,
       m.c3 AS count_purchases_last_7_days, m.d AS avg_daily_session_duration_minutes
FROM r LEFT JOIN m ON m.rid = r.rid AND m.rn = 1
"""

MATERIALIZE_ONLINE_FEATURES_SQL = f"""
SELECT user_id, t AS event_timestamp, c1 AS count_interactions_last_7_days, c2 AS count_clicks_last_7_days,
       c3 AS count_purchases_last_7_days, d AS avg_daily_session_duration_minutes
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_BEST_FIRST}) AS rn FROM ({_SNAPSHOT_FEATURES}) s
      WHERE t BETWEEN TIMESTAMP '2023-11-02 00:00:00' AND TIMESTAMP '2024-01-31 00:00:00') x
WHERE rn = 1
"""

LOOKUP_ONLINE_FEATURES_SQL = f"""
SELECT u.user_id, o.event_timestamp, o.count_interactions_last_7_days, o.count_clicks_last_7_days,
       o.count_purchases_last_7_days, o.avg_daily_session_duration_minutes
FROM (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL) u
LEFT JOIN ({MATERIALIZE_ONLINE_FEATURES_SQL}) o ON o.user_id = u.user_id
"""


def _snapshot_sql(cut: dt.datetime) -> str:
    fact = (f"SELECT * FROM ({FACT_EVENTS_SQL}) f0 WHERE event_timestamp IS NOT NULL "
            f"AND event_timestamp <= TIMESTAMP '{cut:%Y-%m-%d %H:%M:%S}'")
    since = cut - dt.timedelta(days=7)
    return user_features_mart_sql(fact, f"{cut:%Y-%m-%d %H:%M:%S}", f"{since:%Y-%m-%d %H:%M:%S}")


APPEND_FEATURE_SNAPSHOT_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({_snapshot_sql(c)}) s" for c in SNAPSHOT_TIMES)


FEATURE_SNAPSHOT_DRIFT_SQL = """
WITH s AS (
  SELECT user_id, event_timestamp AS t, count_interactions_last_7_days AS c1, count_clicks_last_7_days AS c2,
         count_purchases_last_7_days AS c3, CAST(avg_daily_session_duration_minutes AS FLOAT) AS d,
         row_number() OVER (PARTITION BY user_id, event_timestamp ORDER BY count_interactions_last_7_days DESC NULLS LAST,
                            count_clicks_last_7_days DESC NULLS LAST, count_purchases_last_7_days DESC NULLS LAST,
                            CAST(avg_daily_session_duration_minutes AS FLOAT) DESC NULLS LAST) AS dup
  FROM feature_snapshots WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t DESC) AS rn FROM s WHERE dup = 1)
SELECT a.user_id, a.t AS latest_timestamp, b.t AS previous_timestamp,
       CAST(a.c1 AS DOUBLE) - CAST(b.c1 AS DOUBLE) AS delta_count_interactions_last_7_days,
       CAST(a.c2 AS DOUBLE) - CAST(b.c2 AS DOUBLE) AS delta_count_clicks_last_7_days,
       CAST(a.c3 AS DOUBLE) - CAST(b.c3 AS DOUBLE) AS delta_count_purchases_last_7_days,
       CAST(a.d AS DOUBLE) - CAST(b.d AS DOUBLE) AS delta_avg_daily_session_duration_minutes
FROM r a JOIN r b ON a.user_id = b.user_id AND a.rn = 1 AND b.rn = 2
"""


def register_feature_view(spark: SparkSession, view: FE.FeatureView, source_table: str) -> DataFrame:
    """Record the view's declaration (entity, timestamp field, TTL, features) in ``features.feature_views``."""
    ensure_database(spark, FEATURES_DB)
    entry = spark.createDataFrame([(view.name, view.entity, view.timestamp_field,
                                    int(view.ttl.total_seconds()), source_table, view.to_json())],
                                  "name string, entity string, timestamp_field string, ttl_seconds bigint, "
                                  "source_table string, definition string")
    registry = entry
    if table_exists(spark, f"{FEATURES_DB}.feature_views"):
        existing = spark.table(f"{FEATURES_DB}.feature_views").filter(F.col("name") != view.name)
        registry = existing.unionByName(entry)
    return publish_table(registry.coalesce(1), FEATURES_DB, "feature_views")


def publish_user_feature_view(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORTING_TIME) -> DataFrame:
    """Publish the feature mart as the ``user_features`` view keyed by user with a 90-day TTL."""
    rows = FE.feature_rows(user_features_mart_rows(spark, data_dir, as_of), FE.USER_FEATURES)
    table = publish_table(rows, FEATURES_DB, FE.USER_FEATURES.name)
    register_feature_view(spark, FE.USER_FEATURES, f"{FEATURES_DB}.{FE.USER_FEATURES.name}")
    table.createOrReplaceTempView(FE.USER_FEATURES.name)
    return table


def append_feature_snapshot(spark: SparkSession, data_dir: str,
                            as_ofs: tuple[dt.datetime, ...] = SNAPSHOT_TIMES) -> DataFrame:
    """Build the mart at each cut-off without future leakage and append it to the snapshot history.

    The history is partitioned by cut-off; appending a cut-off that is already present
    re-points its partition to the new rows, so it is replaced, never doubled.
    """
    dim = marts.dim_users(staged_users(spark, data_dir), staged_events(spark, data_dir))
    snaps = FE.snapshot_marts(dim, fact_rows(spark, data_dir), as_ofs)
    keyed = snaps.withColumn("as_of_key", F.date_format("event_timestamp", "yyyyMMdd'T'HHmmss"))
    keys = [a.strftime("%Y%m%dT%H%M%S") for a in as_ofs]
    table = publish_partitions(keyed, FEATURES_DB, "user_feature_snapshots", "as_of_key", keys)
    return table.filter(F.col("as_of_key").isin(keys)).drop("as_of_key")


def feature_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, how each feature changed between the two newest snapshots of the offline store."""
    return FE.snapshot_drift(raw(spark, data_dir, "feature_snapshots"))


def point_in_time_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each serving request with the newest snapshot of its user at or before it, within 90 days."""
    return FE.point_in_time_join(raw(spark, data_dir, "rec_requests"), raw(spark, data_dir, "feature_snapshots"),
                                 "requested_at")


def materialize_online_features(spark: SparkSession, data_dir: str, start: dt.datetime = ONLINE_START,
                                end: dt.datetime = ONLINE_END) -> DataFrame:
    """Replace ``online.user_features`` with the newest snapshot per user in ``[start, end]``."""
    latest = FE.latest_features(raw(spark, data_dir, "feature_snapshots"), start, end)
    return publish_table(latest, ONLINE_DB, FE.USER_FEATURES.name)


def lookup_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online features for the users in the serving requests, nulls for users without a row."""
    online = materialize_online_features(spark, data_dir)
    return FE.lookup_features(raw(spark, data_dir, "rec_requests"), online)
