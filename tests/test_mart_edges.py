"""Hand-built edge cases for the marts: window boundaries, caps, ties, rounding, orphans and nulls."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import features as FE
from cartwheel.operators import marts
from cartwheel.plans import interactions as PI
from cartwheel.plans import transform as T
from cartwheel.sources.tables import schema_of


def _ts(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def edge_dir(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "mart_edges")
    # Users, products and events below are made up for the test.
    users = [(1, "a", 30, "M", "Poland", dt.date(2023, 1, 1), False),
             (2, "b", 31, "F", "Germany", dt.date(2023, 1, 1), True),
             (3, "c", 32, "M", "Ukraine", dt.date(2023, 1, 1), False),
             (4, "d", 33, "F", "Slovakia", dt.date(2023, 1, 1), False)]
    products = [(10, "Electronics", "Sony", 10.0, 4.0, 5, dt.date(2023, 1, 1)),
                (20, "Apparel", "Nike", 20.0, 4.0, 5, dt.date(2023, 1, 1)),
                (30, "Cosmetics", "Nivea", 30.0, 4.0, 5, dt.date(2023, 1, 1))]
    events = [
        (1, 1, 10, "click", "2024-01-24 00:00:00"),      # on the window's edge: counted
        (2, 1, 20, "purchase", "2024-01-24 00:30:00"),   # a 30-minute day
        (3, 1, 10, "view", "2024-01-23 23:59:59"),       # one second outside the window
        (4, 1, 20, "view", "2024-01-23 08:00:00"),       # a day capped at 120; a category tie
        (5, 2, 30, "view", "2024-01-05 10:00:00"),       # an old event decides the favourite
        (6, 2, 30, "view", "2024-01-05 10:00:15"),       # a mean of 0.125 rounds up
        (7, 2, 99, "click", "2024-02-02 09:00:00"),      # a future event of an unknown product
        (8, 4, None, "view", None),                      # a null span counts as 120
        (9, None, 10, "view", "2024-01-25 12:00:00"),    # a null user
        (10, 77, 10, "click", "2024-01-25 12:00:00"),    # an unknown user
    ]
    ev_rows = [(e, u, p, t, _ts(ts), "sess_1", "mobile", _ts("2024-02-05 00:00:00")) for e, u, p, t, ts in events]
    for name, rows in (("app_users", users), ("products", products), ("user_events", ev_rows)):
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_mart_edges(spark, edge_dir):
    got = {r["user_id"]: r for r in T.build_user_features_mart(spark, edge_dir).collect()}
    expected = {
        1: (2, 1, 1, "Apparel", "75.00"),
        2: (1, 1, 0, "Cosmetics", "0.13"),
        3: (0, 0, 0, None, "0.00"),
        4: (0, 0, 0, None, "120.00"),
    }
    assert set(got) == set(expected)
    for uid, (n, clicks, purchases, fav, minutes) in expected.items():
        r = got[uid]
        assert (r["count_interactions_last_7_days"], r["count_clicks_last_7_days"],
                r["count_purchases_last_7_days"], r["favorite_category_last_7_days"]) == (n, clicks, purchases, fav)
        assert r["avg_daily_session_duration_minutes"] == decimal.Decimal(minutes)
        assert r["event_timestamp"] == dt.datetime(2024, 1, 31)


def test_strength_keeps_orphans(spark, edge_dir):
    got = sorted(tuple(r) for r in PI.interaction_strength(spark, edge_dir).collect())
    assert got == [(1, 10, 2), (1, 20, 2), (2, 30, 2), (2, 99, 1), (77, 10, 1)]


def test_codes_follow_numeric_order(spark, edge_dir):
    got = sorted(tuple(r) for r in PI.encode_product_ids(spark, edge_dir).collect())
    assert got == [(10, 0), (20, 1), (30, 2), (99, 3)]


def _made_up_events(spark):
    """Made-up events of one busy user: 100 a day on ten days, in two categories."""
    return spark.range(1000).selectExpr(
        "1 + id div 10000 user_id", "if(id % 2 = 0, 'a', null) category", "'click' event_type",
        "cast(timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(int(id / 100), 0, int(id % 100)) as timestamp_ntz) event_timestamp")


def test_a_busy_user_is_counted_before_rows_are_dealt_by_user(spark):
    rollup = marts.user_rollup(_made_up_events(spark))
    assert rollup.count() == 20
    assert rollup.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_snapshots_copy_counts_and_shuffle_no_copies(spark):
    cuts = [dt.datetime(2024, 1, d) for d in (3, 6, 9)]
    dim = spark.sql("SELECT 1L user_id, 'Poland' country")
    out = FE.snapshot_marts(dim, _made_up_events(spark), cuts)
    got = {r["event_timestamp"]: r["count_interactions_last_7_days"] for r in out.collect()}
    # An event at midnight belongs to the cut-off at that time.
    assert got == {cuts[0]: 201, cuts[1]: 501, cuts[2]: 701}
    rollup = marts.user_rollup(_made_up_events(spark)).withColumn("as_of", F.explode(F.array(*[F.lit(c) for c in cuts])))
    plan = marts.features_of_rollup(rollup, F.lit(True), by=("as_of", "user_id"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "hashpartitioning(as_of" not in plan
