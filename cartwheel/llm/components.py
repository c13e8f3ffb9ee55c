"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.session import materialize


FEW_LINKS = 500_000


def join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the links ``a``-``b`` some that join all that they join together; ``label``, equal for
    what is joined already, is brought up to date."""
    kept = [np.zeros((2, 0), np.int64)]
    while True:
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return tuple(np.concatenate(kept, axis=1))
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        # Each part joins one with a lower label, so no circle can arise.
        part, first = np.unique(high, return_index=True)
        kept.append(np.stack([a[first], b[first]]))
        to = np.arange(len(label))
        to[part] = low[first]
        while (to[to] != to).any():
            to = to[to]
        label[:] = to[label]


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lead each node of a bounded number of links to the least one of its component."""
    table = pa.Table.from_batches(list(batches), pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    nodes, at = np.unique(np.concatenate([table.column("a").to_numpy(), table.column("b").to_numpy()]), return_inverse=True)
    label = np.arange(len(nodes))
    join(label, *at.reshape(2, -1))
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], names=["node", "to"])


def _rank(node: str) -> Column:
    """A fixed random order of nodes."""
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))


def components(links: DataFrame) -> DataFrame:
    """The columns ``node`` and ``component`` for links ``a``, ``b``; a component is named after
    its least node.

    In each round every node joins the first of its neighbours in a random order, unless it comes
    before all of them, and the links are carried over to what is left.  A round removes a
    constant share of the nodes on average, whatever the graph's shape.  Once no more than
    ``FEW_LINKS`` are left, one task joins them.
    """
    left = materialize(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    joined = None
    while links_left := left.count():
        few = links_left <= FEW_LINKS
        step = materialize(left.coalesce(1).mapInArrow(_finish, "node bigint, to bigint")) if few else materialize(
            left.groupBy("a").agg(F.min(_rank("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", _rank("a"))["node"].alias("to")))
        joined = step if joined is None else materialize(
            joined.withColumnRenamed("to", "via").join(step.withColumnRenamed("node", "via"), "via", "left")
            .select("node", F.coalesce("to", "via").alias("to")))
        if few:
            break
        left = materialize(
            left.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b").where("to_a != to_b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
    if joined is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return joined.join(joined.groupBy("to").agg(F.min("node").alias("component")), "to").select("node", "component")
