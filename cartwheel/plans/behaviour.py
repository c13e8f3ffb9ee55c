"""Jobs on what users do over time: open carts, sessions, and how stale stored features are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import behaviour as B
from cartwheel.operators import features as FE
from cartwheel.plans.common import REPORTING_TIME, fact_rows, raw, staged_events
from cartwheel.plans.features import POINT_IN_TIME_USER_FEATURES_SQL
from cartwheel.plans.transform import AVG_DAILY_SESSION_MINUTES_SQL, FACT_EVENTS_SQL

OPEN_CARTS_SQL = """
WITH steps AS (
  SELECT user_id, product_id, event_type, "timestamp" AS t FROM user_events e
  WHERE NOT EXISTS (SELECT 1 FROM user_events n WHERE n.event_id = e.event_id AND n.received_at > e.received_at)
    AND user_id IS NOT NULL AND product_id IS NOT NULL AND "timestamp" <= TIMESTAMP '2024-01-31 00:00:00'
    AND event_type IN ('add_to_cart', 'remove_from_cart', 'purchase')),
latest AS (SELECT user_id, product_id, max(t) AS t FROM steps GROUP BY ALL)
SELECT user_id, product_id, t AS added_at FROM latest JOIN steps USING (user_id, product_id, t)
GROUP BY ALL HAVING bool_and(event_type = 'add_to_cart')
"""

SESSION_GAP_FEATURES_SQL = f"""
WITH f AS (SELECT DISTINCT user_id, event_timestamp AS t FROM ({FACT_EVENTS_SQL}) x),
marked AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
           FROM f WHERE t IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY t)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t) AS session FROM marked),
sessions AS (SELECT user_id, session, least(date_diff('microsecond', min(t), max(t)), 7200000000) AS s
             FROM numbered GROUP BY user_id, session),
gaps AS (SELECT user_id, count(*) AS n, CAST(CAST((2 * sum(s) + 600000 * count(*)) // (1200000 * count(*)) AS DECIMAL(20,0))
                / 100 AS DECIMAL(10,2)) AS minutes FROM sessions GROUP BY user_id),
days AS (SELECT user_id, count(DISTINCT CAST(t AS DATE)) AS n FROM f GROUP BY user_id)
SELECT d.user_id, coalesce(g.n, 0) AS session_count, coalesce(g.minutes, 0) AS avg_gap_session_minutes, d.n AS active_days,
       a.avg_daily_session_duration_minutes
FROM days d LEFT JOIN gaps g ON g.user_id IS NOT DISTINCT FROM d.user_id
JOIN ({AVG_DAILY_SESSION_MINUTES_SQL}) a ON a.user_id IS NOT DISTINCT FROM d.user_id
"""

FEATURE_SNAPSHOT_BACKFILL_CHECK_SQL = f"""
WITH stored AS ({POINT_IN_TIME_USER_FEATURES_SQL}),
moments AS (SELECT DISTINCT user_id, requested_at FROM rec_requests WHERE user_id IS NOT NULL),
past AS (SELECT m.user_id, m.requested_at, f.event_type, f.event_timestamp AS t
         FROM moments m JOIN ({FACT_EVENTS_SQL}) f ON f.user_id = m.user_id AND f.event_timestamp <= m.requested_at),
counts AS (SELECT user_id, requested_at, count(*) AS n, count(*) FILTER (WHERE event_type = 'click') AS clicks,
                  count(*) FILTER (WHERE event_type = 'purchase') AS purchases
           FROM past WHERE t >= requested_at - INTERVAL 7 DAY GROUP BY ALL),
days AS (SELECT user_id, requested_at, CAST(t AS DATE) AS day, least(date_diff('microsecond', min(t), max(t)), 7200000000) AS s
         FROM past GROUP BY ALL),
minutes AS (SELECT user_id, requested_at, CAST(CAST((2 * sum(s) + 600000 * count(*)) // (1200000 * count(*)) AS DECIMAL(20,0))
                   / 100 AS DECIMAL(10,2)) AS minutes FROM days GROUP BY ALL)
SELECT s.request_id, s.user_id, s.requested_at, s.snapshot_timestamp,
       date_diff('microsecond', s.snapshot_timestamp, s.requested_at) / 1000000.0 AS snapshot_age_seconds,
       s.count_interactions_last_7_days AS stored_interactions, s.count_clicks_last_7_days AS stored_clicks,
       s.count_purchases_last_7_days AS stored_purchases, s.avg_daily_session_duration_minutes AS stored_duration_minutes,
       CASE WHEN s.user_id IS NOT NULL THEN coalesce(c.n, 0) END AS rebuilt_interactions,
       CASE WHEN s.user_id IS NOT NULL THEN coalesce(c.clicks, 0) END AS rebuilt_clicks,
       CASE WHEN s.user_id IS NOT NULL THEN coalesce(c.purchases, 0) END AS rebuilt_purchases,
       CASE WHEN s.user_id IS NOT NULL THEN coalesce(m.minutes, 0) END AS rebuilt_duration_minutes
FROM stored s LEFT JOIN counts c USING (user_id, requested_at) LEFT JOIN minutes m USING (user_id, requested_at)
"""


def open_carts(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORTING_TIME) -> DataFrame:
    """Products still lying in each user's cart at the reporting time, for reminder campaigns."""
    return B.open_carts(raw(spark, data_dir, "user_events"), as_of)


def session_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, sessions by inactivity beside the calendar-day spans of the feature mart.

    The catalogue plays no part in either, so the staged events are enough.
    """
    return B.session_gap_features(staged_events(spark, data_dir))


def feature_snapshot_backfill_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored point-in-time features of every request beside those rebuilt from the events at its time."""
    requests = raw(spark, data_dir, "rec_requests")
    stored = FE.point_in_time_join(requests, raw(spark, data_dir, "feature_snapshots"), "requested_at")
    return FE.compare_with_rebuilt(stored, FE.features_at(fact_rows(spark, data_dir), requests, "requested_at"), "requested_at")
