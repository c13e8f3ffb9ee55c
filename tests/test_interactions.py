"""Interactions, dictionaries, matrix, split and per-user lists against SQL on DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.numbering import dense_codes, ranges, sequence_numbers
from cartwheel.plans import interactions as P
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = [
    (P.valid_interactions, P.VALID_INTERACTIONS_SQL),
    (P.interaction_strength, P.INTERACTION_STRENGTH_SQL),
    (P.interaction_stats, P.INTERACTION_STATS_SQL),
    (P.encode_user_ids, P.ENCODE_USER_IDS_SQL),
    (P.encode_product_ids, P.ENCODE_PRODUCT_IDS_SQL),
    (P.interaction_matrix, P.INTERACTION_MATRIX_SQL),
    (P.split_train_test_cells, P.SPLIT_TRAIN_TEST_CELLS_SQL),
    (P.decode_product_codes, P.DECODE_PRODUCT_CODES_SQL),
    (P.top_products_per_user, P.TOP_PRODUCTS_PER_USER_SQL),
    (P.exclude_seen_products, P.EXCLUDE_SEEN_PRODUCTS_SQL),
    (P.user_history_rows, P.USER_HISTORY_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    data_dir = sf_dir(folder)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)


def test_codes_follow_numeric_order(spark):
    ids = spark.createDataFrame([(100,), (2,), (10,), (2,), (None,)], "id bigint")
    got = sorted(tuple(r) for r in dense_codes(ids, "id", "code").collect())
    assert got == [(2, 0), (10, 1), (100, 2)]


@pytest.mark.parametrize("buckets", [1, 3, 7, 50])
def test_numbering_is_gap_free_under_any_bucketing(spark, buckets):
    rows = [(i % 37, i) for i in range(500)] + [(5, 1000), (5, 1001)]
    df = spark.createDataFrame(rows, "k bigint, payload bigint").repartition(5)
    got = sequence_numbers(df, "k", "n", tiebreak_cols=["payload"], start=1, buckets=buckets)
    out = sorted((r["n"], r["k"], r["payload"]) for r in got.collect())
    assert [n for n, _, _ in out] == list(range(1, len(rows) + 1))
    assert [k for _, k, _ in out] == sorted(k for k, _ in rows)


def test_rows_of_one_frequent_value_spread_over_ranges(spark):
    rows = [(None if i % 4 == 0 else 5 if i % 4 < 3 else i, i * 7919 % 6000) for i in range(6000)]
    df = spark.createDataFrame(rows, "k bigint, tie bigint")
    assert df.groupBy(ranges(df, "k", ["tie"], 12)).count().agg(F.max("count")).first()[0] < 1500
    got = sequence_numbers(df, "k", "n", tiebreak_cols=["tie"], buckets=12).orderBy("n").collect()
    order = lambda row: (row[0] is not None, row[0] or 0, row[1])
    assert [(r["n"], r["k"], r["tie"]) for r in got] == [(i, *row) for i, row in enumerate(sorted(rows, key=order))]


def test_numbering_within_groups(spark):
    rows = [("a", 3), ("a", 1), ("b", 2), ("a", 1), (None, 9), (None, 4)]
    df = spark.createDataFrame(rows, "g string, k bigint")
    numbered = sequence_numbers(df, "k", "pos", partition_cols=["g"], start=1, buckets=3)
    got = sorted((tuple(r) for r in numbered.select("g", "pos", "k").collect()),
                 key=lambda t: (t[0] or "", t[1]))
    assert got == [(None, 1, 4), (None, 2, 9), ("a", 1, 1), ("a", 2, 1), ("a", 3, 3), ("b", 1, 2)]


def test_split_share_close_to_eighty_percent(spark):
    cells = P.split_train_test_cells(spark, sf_dir("sf0.1"))
    row = cells.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("in_train").cast("double")).alias("share")).first()
    assert row["n"] >= 10000
    assert abs(row["share"] - 0.8) <= 0.01
