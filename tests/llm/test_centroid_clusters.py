"""Clusters of vectors against a plain loop over all distances."""

import hashlib
import math
import random

import numpy as np

from cartwheel.llm.centroid_clusters import cluster, hilbert, in_reach, nearest

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def plain(rows, clusters, rounds, size):
    kept = []
    for i, v, _ in rows:
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v):
            kept.append((i, [math.floor(1024 * max(-2.0 ** 17, min(2.0 ** 17, float(np.float32(x))))) for x in v]))
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[0], r[1]))
    centroids = [v for _, v in order[:clusters]]
    measure = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(measure(v)[1], []).append(v)
        for k, members in groups.items():
            centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *measure(v)) for i, v in kept]
    inertia = lambda k: sum(d for _, d, c in found if k is None or c == k)
    name = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    return sorted((i, k, d, inertia(k), inertia(None), name(k)) for i, d, k in found)


def test_clusters_equal_those_of_a_plain_loop(spark):
    rng = random.Random(1)
    middles = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(middles)], "clash") for i in range(1500)]
    rows += [(5000 + i, middles[0], "same") for i in range(400)] + rows[:30]
    rows += [(9000, None, ""), (9001, [0.5] * 7, ""), (9002, [None] + [0.5] * 7, ""), (9003, [float("nan")] * 8, ""), (9004, [float("inf")] * 8, ""),
             (9005, [1e30] * 8, ""), (9006, [0.0] * 8, ""), (9006, [0.0] * 8, "")]
    for clusters in (1, 5):
        got = cluster(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters, 4, size=8)
        assert sorted(map(tuple, got.collect())) == plain(rows, clusters, 4, 8)


def test_few_and_no_vectors(spark):
    rows = [(1, [0.0] * 8, ""), (2, [1.0] * 8, "")]
    assert [(r["vec_id"], r["distance"]) for r in cluster(spark.createDataFrame(rows, SCHEMA), size=8).orderBy("vec_id").collect()] == [(1, 0), (2, 0)]
    assert cluster(spark.createDataFrame([], SCHEMA), size=8).count() == 0


def test_boxes_leave_out_far_centroids_only():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-1000, 1000, (12, 5))
    skipped = 0
    for _ in range(200):
        v = rng.integers(-1000, 1000, 5) + rng.integers(-150, 150, (50, 5))
        among = in_reach(v.min(axis=0), v.max(axis=0), centroids)
        assert np.isin(nearest(v, centroids, np.arange(12))[0], among).all()
        skipped += 12 - len(among)
    assert skipped > 1200


def test_the_curve_visits_every_cell_and_goes_to_a_neighbour():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    path = grid[np.argsort(hilbert(grid, 3))]
    assert sorted(hilbert(grid, 3)) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
