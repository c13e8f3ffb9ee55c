"""Physical-plan properties: JVM-only expressions, single scans and map-side group limits."""

from __future__ import annotations

import pytest

from cartwheel.plans import features, interactions, quality, reports, transform
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

JVM_ONLY = [
    transform.user_features_mart_rows,
    transform.avg_daily_session_minutes,
    interactions.interaction_matrix,
    interactions.top_products_per_user,
    reports.country_category_share,
    reports.orphan_reference_report,
    reports.recommendation_json_payloads,
    features.point_in_time_user_features,
    quality.quarantine_bad_events,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_top_n_limits_groups_before_the_shuffle(spark):
    plan = _plan(interactions.top_products_per_user(spark, sf_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan, plan


def test_filters_and_columns_reach_the_scan(spark):
    df = reports.late_arrival_report(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(timestamp)" in plan
    assert "ReadSchema: struct<timestamp:timestamp_ntz,received_at:timestamp_ntz>" in plan


@pytest.mark.parametrize("job", [interactions.interaction_matrix, interactions.split_train_test_cells,
                                 interactions.decode_product_codes], ids=lambda j: j.__name__)
def test_matrix_is_built_from_stored_strengths(spark, job):
    assert "user_events.parquet" not in _plan(job(spark, sf_dir("sf0.001")))


def test_events_are_counted_before_they_meet_the_catalogue(spark):
    plan = _plan(interactions.interaction_strength(spark, sf_dir("sf0.001")))
    assert plan.count("user_events.parquet") == 1
    # The plan lists a join before its inputs.
    assert plan.index("Join") < plan.index("HashAggregate(keys=[user_id")
