"""Ingest, CSV and JSON round trips, the transform run, previews and the event upsert."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import interactions as PI
from cartwheel.plans import io as P
from cartwheel.plans import transform as T
from cartwheel.plans.common import raw
from cartwheel.sources import catalog
from cartwheel.sources.catalog import publish_table
from cartwheel.sources.ingest import ingest_raw, load_csv_exports
from tests.conftest import assert_same_rows, duck_for, sf_dir


@pytest.mark.parametrize("job,sql", [(P.upsert_user_events, P.UPSERT_USER_EVENTS_SQL),
                                     (P.load_raw_tables, P.LOAD_RAW_TABLES_SQL),
                                     (P.csv_round_trip_events, P.CSV_ROUND_TRIP_EVENTS_SQL),
                                     (P.write_id_dictionaries, P.WRITE_ID_DICTIONARIES_SQL),
                                     (P.run_transform_models, P.RUN_TRANSFORM_MODELS_SQL)],
                         ids=["upsert", "load", "csv", "dictionaries", "transform_run"])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_sql(spark, folder, job, sql):
    data_dir = sf_dir(folder)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)


def test_ingest_skips_missing_and_reruns_without_doubling(spark, scratch_dir):
    source = os.path.join(scratch_dir, "partial_source")
    raw(spark, sf_dir("odd"), "products").write.parquet(os.path.join(source, "products.parquet"))
    first = {r["table_name"]: (r["status"], r["row_count"]) for r in ingest_raw(spark, source).collect()}
    again = {r["table_name"]: (r["status"], r["row_count"]) for r in ingest_raw(spark, source).collect()}
    n = raw(spark, sf_dir("odd"), "products").count()
    assert first == again
    assert first["products"] == ("loaded", n)
    assert first["app_users"] == ("skipped", None)
    assert spark.table("raw.products").count() == n


def test_write_id_dictionaries_round_trip(spark):
    data_dir = sf_dir("odd")
    out = P.write_id_dictionaries(spark, data_dir)
    users = PI.encode_user_ids(spark, data_dir).select(F.lit("user").alias("kind"), F.col("user_id").alias("id"),
                                                       F.col("user_code").alias("code"))
    products = PI.encode_product_ids(spark, data_dir).select(
        F.lit("product").alias("kind"), F.col("product_id").alias("id"), F.col("product_code").alias("code"))
    want = users.unionByName(products)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_preview_rows_come_from_the_mart(spark):
    data_dir = sf_dir("odd")
    rows = P.preview_rows(spark, data_dir)
    assert rows.count() == 5
    assert rows.exceptAll(T.user_features_mart_rows(spark, data_dir)).count() == 0


def test_transform_run_counts(spark):
    data_dir = sf_dir("odd")
    con = duck_for(data_dir)
    report = {r["model"]: (r["kind"], r["row_count"]) for r in P.run_transform_models(spark, data_dir).collect()}
    again = {r["model"]: (r["kind"], r["row_count"]) for r in P.run_transform_models(spark, data_dir).collect()}
    assert report == again
    sqls = {"stg_users": T.STAGE_USERS_SQL, "stg_products": T.STAGE_PRODUCTS_SQL, "stg_events": T.STAGE_EVENTS_SQL,
            "fact_events": T.FACT_EVENTS_SQL, "user_product_interactions": T.USER_PRODUCT_INTERACTIONS_SQL,
            "dim_users": T.DIM_USERS_SQL, "mart_user_features": T.USER_FEATURES_MART_SQL}
    for model, sql in sqls.items():
        assert report[model][1] == con.execute(f"SELECT count(*) FROM ({sql}) q").fetchone()[0], model
    assert_same_rows(spark.table("analytics.mart_user_features"), con, T.USER_FEATURES_MART_SQL)


def test_upsert_is_idempotent_and_split_insensitive(spark):
    data_dir = sf_dir("odd")
    events = raw(spark, data_dir, "user_events")
    once = P.upsert_user_events(spark, data_dir)
    snapshot = once.collect()
    again = P.merge_into("user_events", events, "event_id", ["received_at"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, snapshot), key=str)
    halves = events.randomSplit([0.5, 0.5], seed=7)
    P.merge_into("split_target", halves[1], "event_id", ["received_at"])
    split = P.merge_into("split_target", halves[0], "event_id", ["received_at"])
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, snapshot), key=str)


def test_csv_exports_are_reported_by_column(spark, scratch_dir):
    # A made-up export with one gap.
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    os.makedirs(folder)
    with open(f"{folder}/marketing_offers.csv", "w") as f:
        f.write("campaign,channel,discount\nspring,,NaN\nspring,mail,0.5\n")
    report = load_csv_exports(spark, folder, database="raw_exports")
    assert {tuple(r) for r in report.collect()} == {
        ("marketing_offers", "campaign", 2, 0), ("marketing_offers", "channel", 2, 1), ("marketing_offers", "discount", 2, 0)}
    with pytest.raises(FileNotFoundError):
        load_csv_exports(spark, f"{folder}/none")


def test_a_table_is_never_missing_while_it_is_replaced(spark, monkeypatch):
    publish_table(spark.range(3), "clean", "switched")
    monkeypatch.setattr(catalog, "point_to", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        publish_table(spark.range(5), "clean", "switched")
    assert spark.table("clean.switched").count() == 3
    monkeypatch.undo()
    statements = []
    monkeypatch.setattr(type(spark), "sql", lambda self, q, *a, _sql=type(spark).sql, **k: statements.append(q) or _sql(self, q, *a, **k))
    assert publish_table(spark.range(5), "clean", "switched").count() == 5
    assert not any(q.startswith("DROP") for q in statements)
