"""Open carts, sessions by inactivity and rebuilt features."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel.operators import behaviour as B
from cartwheel.plans import behaviour as P
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = [
    (P.open_carts, P.OPEN_CARTS_SQL),
    (P.session_gap_features, P.SESSION_GAP_FEATURES_SQL),
    (P.feature_snapshot_backfill_check, P.FEATURE_SNAPSHOT_BACKFILL_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    data_dir = sf_dir(folder)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)


def test_sessions_end_after_more_than_the_gap(spark):
    # Event times are made up for the test.
    times = ["2024-01-01 23:40:00", "2024-01-02 00:10:00", "2024-01-02 00:40:01", "2024-01-02 05:00:00", "2024-01-02 05:29:00"]
    events = spark.createDataFrame([(1, dt.datetime.fromisoformat(t)) for t in times] + [(2, None)],
                                   "user_id bigint, event_timestamp timestamp_ntz")
    got = {r["user_id"]: tuple(r)[1:] for r in B.session_gap_features(events).collect()}
    # 30 minutes across midnight, a single event, and 29 minutes; the second day spans more than the cap.
    assert got[1] == (3, Decimal("19.67"), 2, Decimal("60.00"))
    assert got[2] == (0, Decimal("0.00"), 0, Decimal("120.00"))
