"""Operators that learn from the corpus: held-out accuracy on real tables, odd rows by hand."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import language, mixing, quality_network, tables
from tests.conftest import sf_dir

ODD = [(1, None), (2, ""), (3, "12 !? ..."), (4, "the"), (5, "x" * 50_000), (None, "the end"), (6, "the of and " * 9000)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id bigint, text string")


def test_languages(spark, odd):
    found = language.identify_languages(spark, sf_dir("sf0.01"))
    right = found.join(tables.read(spark, sf_dir("sf0.01"), "documents"), "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95
    rows = language.predict(odd, {"en": b"the of and in to is was", "de": b"der die das und ist war"}).collect()
    assert [r["lang_pred"] for r in rows[:4]] == ["und", "und", "und", "en"] and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["lang_pred"] for r in language.predict(odd, {}).collect()} == {"und"}


def test_quality(spark, odd):
    data_dir = sf_dir("sf0.1")
    scored = quality_network.score_quality(spark, data_dir).join(tables.read(spark, data_dir, "labels"), "doc_id").where("held_out").toPandas()
    assert np.mean(scored["predicted"] == scored["quality"]) > 0.97
    net = quality_network.train(["good text here", "b@d t&xt", None], np.array([1, 0, 0]), epochs=1)
    assert all(0 <= r["score"] <= 1 for r in quality_network.score_texts(odd, net).collect())


def test_a_quality_score_does_not_depend_on_neighbours(spark):
    """Made-up texts, each scored alone and in a table, repeated, without rows, and with columns of the same names."""
    texts = ["good text", "$$$$", "", None, "ab", "a", "the other text " * 90]
    net = quality_network.train(texts, np.array([1, 0, 0, 0, 1, 0, 1]), epochs=3)
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id int, text string, score string, predicted string")
    scores = [(r["doc_id"], r["score"]) for r in quality_network.score_texts(docs.coalesce(1), net).collect()]
    alone = {i: quality_network.score_texts(docs.where(F.col("doc_id") == i).limit(1), net).first()["score"] for i in range(len(texts))}
    assert len(scores) == 14 and all(math.isclose(score, alone[i], rel_tol=1e-6) for i, score in scores)
    assert quality_network.score_texts(docs.where("false"), net).count() == 0


def test_slopes_match_differences():
    rng = np.random.default_rng(1)
    texts = [rng.integers(97, 110, n).astype(np.uint8) for n in (3, 700, 0, 300)]
    labels = np.array([1, 0, 1, 0])
    net = quality_network.train(["aé", "b"], np.array([1, 0]), epochs=1)
    net = type(net)(*(w.astype(np.float64) for w in net))
    offsets = np.cumsum([0, *map(len, texts)])

    def loss():
        p = quality_network.score(net, np.concatenate(texts), offsets)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for weights, slopes in zip(net, quality_network._slopes(net, texts, labels)):
        for at in map(tuple, np.argwhere(slopes)[:5]):
            before = weights[at]
            weights[at] = before + 1e-5
            up = loss()
            weights[at] = before - 1e-5
            down = loss()
            weights[at] = before
            assert math.isclose((up - down) / 2e-5, slopes[at], rel_tol=1e-2, abs_tol=1e-6)


def test_mixing_reaches_its_targets(spark, odd):
    data_dir = sf_dir("sf0.01")
    got = mixing.mix_documents(spark, data_dir)
    weight = F.col("rate") * F.col("n_tokens")
    total, *parts = got.agg(F.sum("n_tokens"), *[F.sum(weight * F.col(d)) for d in mixing.TARGETS]).first()
    assert got.where("rate < 0 or copies < 0").isEmpty()
    assert all(abs(p / total - t) < 2e-3 for p, t in zip(parts, mixing.TARGETS.values()))
    model = mixing.learn(odd, spark.createDataFrame([(4, "a"), (6, "b")], "doc_id bigint, domain string"), ["a", "b"])
    rows = mixing.mix(odd, model, {"a": 0.5, "b": 0.5}).collect()
    assert len(rows) == len(ODD) and all(abs(sum(r["probabilities"]) - 1) < 1e-9 for r in rows)
    assert mixing.mix(odd.where("false"), model, {"a": 0.5, "b": 0.5}).count() == 0


def test_mixing_steps_cost_the_same_however_many_came_before(spark, monkeypatch):
    p, n, targets = [[0.9, 0.1], [0.2, 0.8], [0.2, 0.8], [0.6, 0.4]], [10, 200, 50, 40], [0.999, 0.001]
    pending, rate = [], mixing.rate
    monkeypatch.setattr(mixing, "rate", lambda p, steps, *start: pending.append(len(steps)) or rate(p, steps, *start))
    steps = mixing.fit(spark.createDataFrame(list(zip(n, p)), "n bigint, p array<double>"), targets)
    assert len(steps) == mixing.STEPS and max(pending) <= mixing.STORED_STEPS
    probabilities, tokens, rates = np.array(p), np.array(n), np.ones(4)
    goal, curvature = np.array(targets) * tokens.sum(), tokens @ probabilities ** 2
    for step in steps:
        assert np.allclose(step, (tokens * rates @ probabilities - goal) / curvature)
        rates = np.maximum(0, rates - probabilities @ step)
