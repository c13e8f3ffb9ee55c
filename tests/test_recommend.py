"""Stand-in recommenders and ranking metrics against brute-force SQL and hand-computed values."""

from __future__ import annotations

import pytest
from cartwheel.plans import recommend as P
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = [
    (P.recommend_unseen_top10, P.RECOMMEND_UNSEEN_TOP10_SQL),
    (P.ranking_metrics_at_10, P.RANKING_METRICS_AT_10_SQL),
    (P.popularity_baseline_metrics, P.POPULARITY_BASELINE_METRICS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_brute_force_sql(spark, folder, job, sql):
    data_dir = sf_dir(folder)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)


def test_auc_equals_that_of_all_pairs(spark):
    data_dir = sf_dir("odd")
    assert_same_rows(P.popularity_auc_at_10(spark, data_dir), duck_for(data_dir), P.POPULARITY_AUC_AT_10_SQL)
