"""Clusters of vectors around centroids, with zone maps that spare most comparisons.

Components become integers, so sums, means and distances are exact and the result doesn't depend
on how rows are dealt over tasks.

1. The vectors' principal axes are found from sums over all of them.
2. Vectors are ordered along a Hilbert curve through the first axes and packed into blocks.  Each
   block knows its bounding box on all axes, and the sum of its vectors.
3. In every round a block's box shows which centroids could be nearest to any vector in it.  With
   one left, the block's stored sum is all that counts; otherwise its vectors are compared with
   the centroids that are left, exactly.

Vectors of another length or with null, NaN or infinite components are left out.  Components beyond
±2^17 count as that.  Repeated rows each count.  With fewer vectors than clusters, each starts a
cluster; an empty table gives an empty result.  A sum of distances beyond 64 bits is null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import tables
from cartwheel.session import materialize

BLOCK_ROWS = 256
AXES, BITS = 6, 10
LIMIT = 1 << 27


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and the components times ``scale``, rounded down, of vectors without gaps."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = lambda x: F.floor(F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x * scale))).cast("int")
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
            .where((F.size("v") == size) & F.forall("v", usable))
            .select("vec_id", F.transform("v", whole).alias("v")))


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of rows of unsigned coordinates below 2^``bits``."""
    x = points.T.astype(np.int64)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for row in x:
            on = (row >> bit & 1).astype(bool)
            swap = np.where(on, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(on, low, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in reversed(range(1, bits)):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _total(df: DataFrame, parts: Callable[[Iterator[pa.RecordBatch]], np.ndarray], rows: int, columns: int, kind: str) -> np.ndarray:
    """The sum of the matrices, all of one fixed size, that tasks make of their rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = parts(batches)
        i, j = np.nonzero(part)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(part[i, j])], names=["i", "j", "value"])

    total = np.zeros((rows, columns), np.int64 if kind == "bigint" else float)
    for i, j, value in df.mapInArrow(run, f"i bigint, j bigint, value {kind}").groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = value
    return total


def principal_axes(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors' mean, their principal axes as columns, and the deviation along each."""

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            x = np.column_stack([_matrix(batch.column(0), size), np.ones(batch.num_rows)])
            total += x.T @ x
        return total

    total = _total(vectors.select("v"), moments, size + 1, size + 1, "double")
    n = max(total[-1, -1], 1)
    mean = total[-1, :-1] / n
    spread, axes = np.linalg.eigh(total[:-1, :-1] / n - np.outer(mean, mean))
    return mean, axes[:, ::-1], np.sqrt(np.maximum(spread[::-1], 1e-9))


def blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Vectors in Hilbert order, packed into blocks with their boxes; also the axes of the boxes."""
    mean, axes, spread = principal_axes(vectors, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = (_matrix(batch.column(1), size) - mean) @ axes[:, :AXES] / spread[:AXES]
            cell = np.clip((along + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert(cell, BITS))], names=["vec_id", "v", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                v = _matrix(part.column(1), size)
                along = (v - mean) @ axes
                columns = [part.column(0).to_pylist()], [v.ravel()], [along.min(axis=0)], [along.max(axis=0)], [v.sum(axis=0, dtype=np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.list_(kind)) for c, kind in zip(columns, (pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.int64()))],
                                                 names=["ids", "v", "low", "high", "total"])

    placed = vectors.mapInArrow(place, "vec_id bigint, v array<int>, place bigint")
    # Ids are part of the order, so a vector that very many rows repeat still spreads over tasks.
    packed = (placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").select("vec_id", "v")
              .mapInArrow(pack, "ids array<bigint>, v array<int>, low array<double>, high array<double>, total array<bigint>"))
    return materialize(packed), mean, axes


def in_reach(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that may be nearest to a point of the box; a centroid is out of reach if
    another one is nearer to all of the box."""
    square = (centroids ** 2).sum(axis=1)
    slope = 2 * (centroids[None] - centroids[:, None])  # of d(x, i)² - d(x, j)² at [i, j]
    terms = np.minimum(low * slope, high * slope)
    lead = square[:, None] - square[None] + terms.sum(axis=2)
    # Distances are whole numbers, so half of one is a safe margin for rounding.
    margin = 0.5 + 1e-10 * (np.abs(terms).sum(axis=2) + square[:, None] + square[None])
    return np.flatnonzero(~(lead > margin).any(axis=1))


def nearest(v: np.ndarray, centroids: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid ``among`` the given ones, the first of equals, and the
    squared distance."""
    distance = np.stack([((v - centroids[c]) ** 2).sum(axis=1) for c in among])
    best = distance.argmin(axis=0)
    return among[best], distance[best, np.arange(len(v))]


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, size: int = 64, scale: int = 1024) -> DataFrame:
    """Per vector its ``cluster``, the squared ``distance`` to its centroid, the distances summed
    over the cluster and over all, and the hash of the centroid.

    The centroids start at the vectors whose ids, hashed with ``seed``, come first.  In each round
    they move to the mean of the vectors nearest to them, rounded down.
    """
    kept = whole_vectors(vectors, size, scale)
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["v"] for r in kept.orderBy(lot, "vec_id", "v").limit(clusters).collect()], np.int64).reshape(-1, size)
    packed, mean, axes = blocks(kept, size)

    def sums(centroids: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total, placed = np.zeros((len(centroids), size + 1), np.int64), (centroids - mean) @ axes
            for batch in batches:
                for ids, v, low, high, whole in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns)):
                    among = in_reach(low, high, placed)
                    if len(among) == 1:
                        total[among[0]] += np.append(whole, len(ids))
                        continue
                    v = v.reshape(-1, size).astype(np.int64)
                    own, _ = nearest(v, centroids, among)
                    for c in among:
                        total[c] += np.append(v[own == c].sum(axis=0), np.count_nonzero(own == c))
            return total

        return run

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placed = (centroids - mean) @ axes
        for batch in batches:
            for ids, v, low, high in zip(batch.column(0), *(c.to_numpy(zero_copy_only=False) for c in batch.columns[1:4])):
                own, distance = nearest(v.reshape(-1, size).astype(np.int64), centroids, in_reach(low, high, placed))
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(own.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    for _ in range(rounds if len(centroids) else 0):
        total = _total(packed, sums(centroids), len(centroids), size + 1, "bigint")
        moved = np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    assigned = materialize(packed.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"))
    each = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda total: int(total) if total < 1 << 63 else None
    found = [(c, fits(total), fits(sum(each.values())), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, total in each.items()]
    named = vectors.sparkSession.createDataFrame(found, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return (assigned.join(F.broadcast(named), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return cluster(tables.read(spark, data_dir, "embeddings"))
