"""Staging views, marts and per-user aggregates against their SQL statements on DuckDB."""

from __future__ import annotations

import pytest

from cartwheel.plans import transform as T
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = [
    (T.stage_users, T.STAGE_USERS_SQL),
    (T.stage_products, T.STAGE_PRODUCTS_SQL),
    (T.stage_events, T.STAGE_EVENTS_SQL),
    (T.build_fact_events, T.FACT_EVENTS_SQL),
    (T.build_user_product_interactions, T.USER_PRODUCT_INTERACTIONS_SQL),
    (T.build_dim_users, T.DIM_USERS_SQL),
    (T.user_activity_summary, T.USER_ACTIVITY_SUMMARY_SQL),
    (T.recent_event_counts, T.RECENT_EVENT_COUNTS_SQL),
    (T.favorite_category, T.FAVORITE_CATEGORY_SQL),
    (T.recent_favorite_category, T.RECENT_FAVORITE_CATEGORY_SQL),
    (T.daily_activity_spans, T.DAILY_ACTIVITY_SPANS_SQL),
    (T.avg_daily_session_minutes, T.AVG_DAILY_SESSION_MINUTES_SQL),
    (T.build_user_features_mart, T.USER_FEATURES_MART_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    data_dir = sf_dir(folder)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)
