"""Feature view, snapshots, point-in-time retrieval and the online table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import features as FE
from cartwheel.plans import features as P
from cartwheel.plans import transform as T
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = [
    (P.publish_user_feature_view, P.PUBLISH_USER_FEATURE_VIEW_SQL),
    (P.point_in_time_user_features, P.POINT_IN_TIME_USER_FEATURES_SQL),
    (P.materialize_online_features, P.MATERIALIZE_ONLINE_FEATURES_SQL),
    (P.lookup_online_features, P.LOOKUP_ONLINE_FEATURES_SQL),
    (P.append_feature_snapshot, P.APPEND_FEATURE_SNAPSHOT_SQL),
    (P.feature_snapshot_drift, P.FEATURE_SNAPSHOT_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    data_dir = sf_dir(folder)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_point_in_time_edges(spark):
    # Snapshots and requests are made up for the test.
    snaps = spark.createDataFrame(
        [(1, _ts("2024-01-01 00:00:00"), 5), (1, _ts("2024-01-10 00:00:00"), None)],
        "user_id bigint, event_timestamp timestamp_ntz, count_clicks_last_7_days bigint",
    ).select("user_id", "event_timestamp", F.lit(1).cast("bigint").alias("count_interactions_last_7_days"),
             "count_clicks_last_7_days", F.lit(0).cast("bigint").alias("count_purchases_last_7_days"),
             F.lit(1.5).alias("avg_daily_session_duration_minutes"))
    requests = spark.createDataFrame(
        [(1, 1, _ts("2023-12-31 00:00:00")), (2, 1, _ts("2024-01-01 00:00:00")),
         (3, 1, _ts("2024-01-11 00:00:00")), (4, 1, _ts("2024-04-09 00:00:00")),
         (5, 1, _ts("2024-04-09 00:00:01")), (6, 2, _ts("2024-01-11 00:00:00")),
         (6, 2, _ts("2024-01-11 00:00:00")), (7, None, _ts("2024-01-11 00:00:00"))],
        "request_id bigint, user_id bigint, requested_at timestamp_ntz")
    out = FE.point_in_time_join(requests, snaps, "requested_at")
    got = sorted((r["request_id"], r["snapshot_timestamp"], r["count_clicks_last_7_days"]) for r in out.collect())
    assert got == [
        (1, None, None),
        (2, _ts("2024-01-01 00:00:00"), 5),
        (3, _ts("2024-01-10 00:00:00"), None),
        (4, _ts("2024-01-10 00:00:00"), None),
        (5, None, None),
        (6, None, None),
        (6, None, None),
        (7, None, None),
    ]


def test_a_busy_users_requests_meet_only_snapshots_of_their_time(spark):
    # Made-up rows: one user with a snapshot every seven hours and 20,000 requests, some before and after all of them.
    start = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    after = lambda hours, minutes: start + F.make_dt_interval(hours=hours, mins=minutes)
    snaps = spark.range(1000).select(
        F.lit(1).cast("bigint").alias("user_id"), after(F.col("id").cast("int") * 7, F.lit(0)).alias("event_timestamp"),
        F.col("id").alias("count_interactions_last_7_days"), F.lit(0).alias("count_clicks_last_7_days"),
        F.lit(0).alias("count_purchases_last_7_days"), F.lit(0.5).alias("avg_daily_session_duration_minutes"))
    minute = (F.col("id") * 31 - 40_000).cast("int")
    requests = spark.range(20_000).select(F.lit(1).cast("bigint").alias("user_id"), minute.alias("minute"), after(F.lit(0), minute).alias("at"))
    assert FE.valid_snapshots(snaps).groupBy("_slot").count().agg(F.max("count")).first()[0] <= 12
    got = FE.point_in_time_join(requests, snaps, "at").select("minute", "count_interactions_last_7_days").collect()
    last = 999 * 420
    want = {m: None if m < 0 or m > last + 90 * 1440 else min(m // 420, 999) for m in range(-40_000, 20_000 * 31 - 40_000, 31)}
    assert len(got) == len(want) and dict(map(tuple, got)) == want


def test_snapshots_have_no_future_leakage_and_replace(spark):
    data_dir = sf_dir("odd")
    first = P.append_feature_snapshot(spark, data_dir)
    n_dim = T.build_dim_users(spark, data_dir).count()
    assert first.count() == n_dim * len(P.SNAPSHOT_TIMES)
    again = P.append_feature_snapshot(spark, data_dir)
    assert again.count() == n_dim * len(P.SNAPSHOT_TIMES)
    last = again.filter(F.col("event_timestamp") == F.lit("2024-01-31 00:00:00").cast("timestamp_ntz"))
    mart = T.user_features_mart_rows(spark, data_dir)
    # At the reporting time the only difference to the plain mart is that rows after it are cut.
    assert last.count() == mart.count()
    jan7 = again.filter(F.col("event_timestamp") == F.lit("2024-01-07 00:00:00").cast("timestamp_ntz"))
    assert jan7.agg(F.sum("count_interactions_last_7_days")).first()[0] > 0


def test_snapshot_at_cutoff_matches_mart_on_cut_input(spark):
    data_dir = sf_dir("odd")
    con = duck_for(data_dir)
    con.execute(f"CREATE OR REPLACE VIEW user_events_all AS SELECT * FROM read_parquet('{data_dir}/user_events.parquet')")
    con.execute("CREATE OR REPLACE VIEW user_events AS SELECT * FROM user_events_all "
                "WHERE timestamp IS NOT NULL AND timestamp <= TIMESTAMP '2024-01-31 00:00:00'")
    got = P.append_feature_snapshot(spark, data_dir).filter(
        F.col("event_timestamp") == F.lit("2024-01-31 00:00:00").cast("timestamp_ntz"))
    # dim_users counts lifetime events over the uncut log, but the mart only takes user_id and country.
    sql = T.USER_FEATURES_MART_SQL
    assert_same_rows(got, con, sql)
