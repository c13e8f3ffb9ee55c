"""Products bought together, buyers' scores and the outcome of recommendations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from cartwheel.operators.baskets import frequently_bought_together
from cartwheel.operators.numbering import counts_below
from cartwheel.plans import customers as P
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = [
    (P.frequently_bought_together, P.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    (P.customer_value_scores, P.CUSTOMER_VALUE_SCORES_SQL),
    (P.recommendation_outcomes, P.RECOMMENDATION_OUTCOMES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    data_dir = sf_dir(folder)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)


def test_users_who_buy_everything_are_counted_in_blocks(spark):
    """Made-up orders: three users buy most of the catalogue, others a few products."""
    rng = random.Random(1)
    baskets = {u: rng.sample(range(1, 301), 5) for u in range(200)} | {1000 + u: rng.sample(range(1, 301), 290) for u in range(3)}
    rows = [(u, p) for u, products in baskets.items() for p in products] * 2 + [(None, 1), (1, None)]
    shared = Counter(pair for products in baskets.values() for pair in permutations(products, 2))
    want = []
    for p in range(1, 301):
        best = sorted((-n, b) for (a, b), n in shared.items() if a == p)[:10]
        want += [(p, rank, b, -n) for rank, (n, b) in enumerate(best, 1)]
    orders = spark.createDataFrame(rows, "user_id bigint, product_id bigint")
    for limit, block in ((10, 70), (1, 1000), (1000, 70)):
        assert sorted(map(tuple, frequently_bought_together(orders, 10, limit, block).collect())) == want


def test_counts_below_with_many_equal_values(spark):
    values = [None] * 3 + [5] * 50 + list(range(40))
    got = counts_below(spark.createDataFrame([(v,) for v in values], "v int"), "v", "n", buckets=6).collect()
    key = lambda v: (v is not None, v or 0)
    assert {r["v"]: r["n"] for r in got} == {v: sum(key(x) < key(v) for x in values) for v in set(values)}
