"""Reports against their SQL statements on DuckDB."""

from __future__ import annotations

import pytest

from cartwheel.plans import reports as P
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = [
    (P.popular_products, P.POPULAR_PRODUCTS_SQL),
    (P.country_category_share, P.COUNTRY_CATEGORY_SHARE_SQL),
    (P.country_category_conversion, P.COUNTRY_CATEGORY_CONVERSION_SQL),
    (P.event_funnel_by_category, P.EVENT_FUNNEL_BY_CATEGORY_SQL),
    (P.daily_active_users, P.DAILY_ACTIVE_USERS_SQL),
    (P.order_revenue_by_category, P.ORDER_REVENUE_BY_CATEGORY_SQL),
    (P.reconcile_orders_with_purchases, P.RECONCILE_ORDERS_WITH_PURCHASES_SQL),
    (P.marketing_offer_summary, P.MARKETING_OFFER_SUMMARY_SQL),
    (P.distinct_marketing_offers, P.DISTINCT_MARKETING_OFFERS_SQL),
    (P.late_arrival_report, P.LATE_ARRIVAL_REPORT_SQL),
    (P.orphan_reference_report, P.ORPHAN_REFERENCE_REPORT_SQL),
    (P.duplicate_key_report, P.DUPLICATE_KEY_REPORT_SQL),
    (P.recommendation_coverage, P.RECOMMENDATION_COVERAGE_SQL),
    (P.recommendation_json_payloads, P.RECOMMENDATION_JSON_PAYLOADS_SQL),
    (P.products_by_category, P.PRODUCTS_BY_CATEGORY_SQL),
    (P.purchase_events, P.PURCHASE_EVENTS_SQL),
    (P.number_purchase_orders, P.NUMBER_PURCHASE_ORDERS_SQL),
    (P.derive_orders_from_purchases, P.DERIVE_ORDERS_FROM_PURCHASES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    data_dir = sf_dir(folder)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql, float_tol=1e-9)
