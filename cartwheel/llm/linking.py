"""Joining the members of groups that are linked, without ever writing out the pairs.

Members of a group are compared block by block inside tasks.  A task returns only links that join
two parts of its block, so fewer rows than it read, however many pairs are linked.

A large group is dealt into parts.

1. Each part is compared on its own, together with one member that all parts share.  In a group of
   near copies this joins everything, and the work grows with the group, not with its square.
2. Where a group is still apart, the members outside its largest piece are compared with all
   others.  Only a large group with many separate pieces needs many comparisons here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import tables
from cartwheel.llm.components import components, join
from cartwheel.llm.shingles import full_sets
from cartwheel.session import materialize

LINKS = "a bigint, b bigint"
COLUMNS = 2048
PAIRS = 1 << 20
PART_SETS, PART_ELEMENTS = 2000, 2_000_000


def whole_blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of some ``rows`` or more that don't cut a block; the batches are ordered by block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        block = table.column("block").to_numpy()
        begin = int(np.searchsorted(block, block[-1]))  # the last block may go on
        if begin:
            yield table.slice(0, begin)
            held = table.slice(begin).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def overlaps(row: np.ndarray, element: np.ndarray, sizes: np.ndarray, asks: np.ndarray, percent: int) -> np.ndarray:
    """For the rows that ask, the number of elements they have in common with every row, where that
    is enough for a similarity of ``percent``.

    The matrix of rows by elements is multiplied by its transpose, some elements at a time.  A row
    leaves once what it has left can't lift any of its pairs to the bound that the sizes set.
    """
    n = len(sizes)
    order = np.argsort(element, kind="stable")
    row, element = row[order], element[order]
    new = np.concatenate([[True], element[1:] != element[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], (np.cumsum(new & shared) - 1)[shared]
    left = np.bincount(row, minlength=n)
    needed = -(-percent * (sizes[asks, None] + sizes) // (100 + percent))
    total = np.zeros((len(asks), n), np.float32)
    alive = np.minimum(left[asks, None], left) >= needed
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        live = alive.any(axis=1)
        others = np.flatnonzero(alive.any(axis=0))
        if not live.any():
            break
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        ones = np.zeros((n, min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        ones[row[part], column[part] - first] = 1
        total[np.ix_(live, others)] += ones[asks[live]] @ ones[others].T
        left -= np.bincount(row[part], minlength=n)
        alive &= total + np.minimum(left[asks, None], left) >= needed
    return np.where(alive, total, 0)


def link_sets(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join the sets, given as lists of elements, that have a similarity of ``percent`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches, 1):
            block, ids = table.column("block").to_numpy(), table.column("doc_id").to_numpy()
            asks, sets = table.column("asks").to_numpy(), table.column("value").combine_chunks()
            label, found = np.arange(len(ids)), []
            edges = np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1, [len(block)]])
            for lo, hi in zip(edges[:-1], edges[1:]):
                values = sets.slice(lo, hi - lo)
                sizes = values.value_lengths().to_numpy().astype(np.int64)
                asking = np.flatnonzero(asks[lo:hi])
                common = overlaps(np.repeat(np.arange(hi - lo), sizes), values.flatten().to_numpy(), sizes, asking, percent)
                step = max(1, PAIRS // int(hi - lo))
                for first in range(0, len(asking), step):
                    a, b = np.nonzero(common[first:first + step])
                    found.append(join(label, lo + asking[first + a], lo + b))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return run


def link_documents(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that join all documents whose sets of shingles have a similarity of ``percent`` or
    more and that share a cluster; ``clusters`` has the rows ``node``, ``component``, ``n``."""
    groups = materialize(clusters.select(F.col("component").alias("key"), F.col("node").alias("doc_id"), F.col("n").alias("weight")))
    sets = full_sets(docs.join(tables.small(groups.select("doc_id")), "doc_id", "left_semi"), size)
    return links_within(groups, sets.withColumnRenamed("elements", "value"), link_sets(percent), PART_SETS, PART_ELEMENTS)


def grouped(sets: DataFrame, kinds: DataFrame, links: DataFrame) -> DataFrame:
    """Per document the size of its set and its group, named after the group's least document.

    ``sets`` has ``doc_id`` and the set's size ``n`` and name ``low``, ``high``; ``kinds`` the least
    document of each set; ``links`` join those.
    """
    joined = components(links).toDF("copy_of", "component_id")
    copies = sets.join(kinds.select("low", "high", "n", F.col("doc_id").alias("copy_of")), ["low", "high", "n"], "left").join(joined, "copy_of", "left")
    return (copies.groupBy("doc_id").agg(F.max("n").alias("n_shingles"), F.min(F.coalesce("component_id", "copy_of", "doc_id")).alias("component_id")))


def links_within(groups: DataFrame, values: DataFrame, run: Callable, part_rows: int, part_weight: int = 1 << 62) -> DataFrame:
    """Links ``a``, ``b`` that join all members of a group that ``run`` finds linked.

    ``groups`` has the rows ``key``, ``doc_id``, ``weight``; ``values`` has what ``run`` compares, by
    ``doc_id``.  ``run`` gets rows ordered by ``block``, and compares those that have ``asks`` with
    all others of the block.  Parts have about ``part_rows`` members and ``part_weight`` in all.
    """
    parts = F.ceil(F.greatest(F.count("*") / part_rows, F.sum("weight") / part_weight))
    large = tables.small(groups.groupBy("key").agg(parts.alias("parts"), F.min("doc_id").alias("hub")).where("parts > 1"))
    in_part = lambda salt, parts: F.pmod(F.xxhash64("doc_id", F.lit(salt)), parts)

    def compare(blocks: DataFrame) -> DataFrame:
        rows = values.join(tables.small(blocks), "doc_id")
        return materialize(rows.repartition("block").sortWithinPartitions("block", "doc_id").mapInArrow(run, LINKS))

    dealt = groups.join(large, "key", "left").select("key", "doc_id", "hub", F.coalesce(in_part(0, F.col("parts")), F.lit(0)).alias("part"))
    hubs = large.select("key", F.col("hub").alias("doc_id"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    blocks = dealt.where("hub is null or doc_id != hub").select("key", "doc_id", "part").union(hubs.select("key", "doc_id", "part"))
    links = compare(blocks.select(F.xxhash64("key", "part").alias("block"), "doc_id", F.lit(True).alias("asks")))
    if large.isEmpty():
        return links

    joined = components(links).toDF("doc_id", "piece")
    members = groups.join(large.select("key", "parts"), "key").join(joined, "doc_id", "left").withColumn("piece", F.coalesce("piece", "doc_id"))
    pieces = members.groupBy("key", "piece").agg(F.count("*").alias("rows"), F.sum("weight").alias("weight"))
    apart = tables.small(pieces.groupBy("key").agg(F.max_by("piece", F.struct("rows", "piece")).alias("largest"),
                                                   F.ceil(F.greatest((F.sum("rows") - F.max("rows")) / part_rows, (F.sum("weight") - F.max("weight")) / part_weight, F.lit(1))).alias("asking"),
                                                   F.count("*").alias("pieces")).where("pieces > 1").drop("pieces"))
    if apart.isEmpty():
        return links
    rest = materialize(members.join(apart, "key"))
    each = lambda parts: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(parts) - 1))
    asking = (rest.where("piece != largest").withColumn("asked", in_part(1, F.col("asking"))).select("*", each("parts").alias("part")).withColumn("asks", F.lit(True)))
    others = rest.withColumn("part", in_part(0, F.col("parts"))).select("*", each("asking").alias("asked")).withColumn("asks", F.lit(False))
    blocks = asking.unionByName(others).groupBy(F.xxhash64("key", "asked", "part").alias("block"), "doc_id").agg(F.max("asks").alias("asks"))
    return links.union(compare(blocks))
