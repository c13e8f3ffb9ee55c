"""Approximate aggregates checked against exact counts within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.approx import heavy_hitters
from cartwheel.plans import approx as P
from cartwheel.plans import transform as T
from cartwheel.plans.common import raw
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_distinct_users_per_product(spark, folder):
    data_dir = sf_dir(folder)
    events = raw(spark, data_dir, "user_events").where("user_id IS NOT NULL AND product_id IS NOT NULL")
    exact = dict(events.groupBy("product_id").agg(F.count_distinct("user_id")).collect())
    approx = dict(P.approx_distinct_users_per_product(spark, data_dir).collect())
    assert set(exact) == set(approx)
    errs = []
    for k, n in exact.items():
        e = abs(approx[k] - n)
        if n < 100:
            assert e <= 2, (k, n, approx[k])
        errs.append(e / n)
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_daily_active_users(spark, folder):
    data_dir = sf_dir(folder)
    events = raw(spark, data_dir, "user_events").where("user_id IS NOT NULL AND timestamp IS NOT NULL")
    exact = dict(events.groupBy(F.to_date("timestamp")).agg(F.count_distinct("user_id")).collect())
    approx = dict(P.approx_daily_active_users(spark, data_dir).collect())
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - n) <= 0.05 * n for d, n in exact.items())


def test_session_quantiles_within_rank_error(spark):
    data_dir = sf_dir("odd")
    mart = T.user_features_mart_rows(spark, data_dir)
    values = {}
    for r in mart.select("country", F.col("avg_daily_session_duration_minutes").cast("double").alias("v")).collect():
        values.setdefault(r["country"], []).append(r["v"])
    out = P.approx_session_duration_quantiles(spark, data_dir).collect()
    assert {r["country"] for r in out} == set(values)
    for r in out:
        vs = sorted(values[r["country"]])
        n = len(vs)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            got = r[name]
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, (r["country"], name, got)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_top_products_bounds(spark, folder):
    data_dir = sf_dir(folder)
    events = raw(spark, data_dir, "user_events").where("product_id IS NOT NULL")
    n = events.count()
    exact = dict(events.groupBy("product_id").count().collect())
    got = dict(P.approx_top_products(spark, data_dir).collect())
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.005 * n
        assert abs(est - exact[k]) <= 0.001 * n


def test_heavy_hitters_with_tiny_summaries(spark):
    # Many partitions and few counters: the undercount stays within N / (k + 1).
    rows = [(1,)] * 400 + [(2,)] * 150 + [(i,) for i in range(3, 453)]
    df = spark.createDataFrame(rows, "product_id bigint").repartition(7)
    got = dict(heavy_hitters(df, "product_id", support=0.1, k=50).collect())
    n = len(rows)
    assert set(got) == {1, 2}
    assert 400 - n / 51 <= got[1] <= 400 and 150 - n / 51 <= got[2] <= 150
    assert math.isfinite(float(got[1]))
