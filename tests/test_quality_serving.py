"""Quarantine jobs, serving-run selection and cold-start fallbacks against SQL on DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from cartwheel.plans import quality as Q
from cartwheel.plans import serving as S
from cartwheel.plans.common import raw
from cartwheel.sources.catalog import publish_split
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = [
    (Q.quarantine_bad_events, Q.QUARANTINE_BAD_EVENTS_SQL),
    (Q.quarantine_bad_users, Q.QUARANTINE_BAD_USERS_SQL),
    (Q.quarantine_bad_products, Q.QUARANTINE_BAD_PRODUCTS_SQL),
    (S.select_serving_run, S.SELECT_SERVING_RUN_SQL),
    (S.cold_start_sentinel, S.COLD_START_SENTINEL_SQL),
    (S.cold_start_popular, S.COLD_START_POPULAR_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    data_dir = sf_dir(folder)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)


def test_clean_plus_quarantined_equals_input(spark):
    data_dir = sf_dir("odd")
    Q.quarantine_bad_events(spark, data_dir)
    clean = spark.table("quality.clean_events").count()
    bad = spark.table("quality.quarantined_events").count()
    assert clean + bad == raw(spark, data_dir, "user_events").count()
    assert clean > 0 and bad > 0


def test_clean_tables_hold_the_passing_rows_unchanged(spark):
    data_dir = sf_dir("odd")
    for job, name, source in ((Q.quarantine_bad_events, "events", "user_events"), (Q.quarantine_bad_users, "users", "app_users"),
                              (Q.quarantine_bad_products, "products", "products")):
        job(spark, data_dir)
        clean, rest, given = spark.table(f"quality.clean_{name}"), spark.table(f"quality.quarantined_{name}"), raw(spark, data_dir, source)
        assert clean.columns == given.columns and "reason" in rest.columns
        assert clean.exceptAll(given).isEmpty() and clean.count() > rest.count()


def test_a_split_is_written_without_sorting(spark, monkeypatch):
    key, used = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(key)
    save = DataFrameWriter.save
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a, **b: (used.append(int(spark.conf.get(key))), save(self, *a, **b))[1])
    rows = spark.range(100).selectExpr("id", "if(id % 5 = 0, 'bad', 'good') outcome")
    tables = publish_split(rows, "split_tests", "outcome", {"good": "good_rows", "bad": "bad_rows"})
    assert (tables["good"].count(), tables["bad"].count()) == (80, 20)
    assert used == [3] and spark.conf.get(key) == before
