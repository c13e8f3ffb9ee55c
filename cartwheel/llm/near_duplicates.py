"""Groups of near-duplicate documents.

Two documents are linked when the sets of their word shingles have a Jaccard similarity of at
least ``threshold``; a group is all that links connect.

1. Each set is summarised by a SetSketch: per register the least of exponential draws over the
   set, kept on an exponential scale in one byte.  Sketches of parts merge by maximum, and two
   sketches agree in a register the more often the more alike the sets are.
2. Documents with the same set need one representative.
3. Bands of register values put likely matches side by side.  Tasks rate the pairs of a band value
   by the likelihood of both sketches and both set sizes, and join what is likely enough into
   clusters.  The bar is below the threshold, so clusters hold whole groups.
4. Within a cluster the full sets are compared, which gives the groups.

Neither step writes out the pairs of a group: see ``linking``.

A null or empty text has an empty set and is linked with nothing.  Rows that share a ``doc_id``
are one document; rows without one are left out of the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import tables
from cartwheel.llm.components import components, join
from cartwheel.llm.linking import grouped, link_documents, links_within, whole_blocks
from cartwheel.llm.shingles import set_name, shingle_sets
from cartwheel.llm.words import Hasher, chunks, mix
from cartwheel.session import materialize

REGISTERS, BAND = 128, 5
BASE, OFFSET = 1.2, 20
SLACK = 0.1
PART_SKETCHES = 2000
_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def sketch(elements: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The registers of the sets that begin at ``start``, none of them empty."""
    elements = mix(elements)
    out = np.empty((len(start), REGISTERS), np.uint8)
    for i, factor in enumerate(_FACTORS):
        draw = -np.log1p(-(np.minimum.reduceat(elements * factor, start).astype(float) + 0.5) / 2.0 ** 64 * (1 - 1e-12))
        out[:, i] = np.clip(np.floor(1 + OFFSET - np.log(draw) / np.log(BASE)), 0, 255)
    return out


def _fit(jaccard: float, higher: np.ndarray, lower: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The log-likelihood of a Jaccard similarity of sets of ``n`` and ``m`` elements, of which the
    first has the greater value in ``higher`` registers and the lesser in ``lower``.  It is concave."""
    part, rest = n / (n + m), m / (n + m)
    greater = lambda x: -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = greater(part - rest * jaccard), greater(rest - part * jaccard)
    return (higher * np.log(np.maximum(up, 1e-9)) + lower * np.log(np.maximum(down, 1e-9))
            + (REGISTERS - higher - lower) * np.log(np.maximum(1 - up - down, 1e-9)))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document its set's size, a 128-bit name of the set, and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            count, low, high = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            registers: list[bytes | None] = [None] * batch.num_rows
            for chunk in chunks(batch.column(1), lower=True):
                elements, start = shingle_sets(chunk, hasher, size)
                n = np.diff(start)
                full = np.flatnonzero(n)
                at = chunk.first + full
                count[chunk.first:chunk.first + len(n)] = n
                if len(full):
                    low[at], high[at] = set_name(elements, start[full])
                    for i, row in zip(at, sketch(elements, start[full])):
                        registers[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count), pa.array(low), pa.array(high), pa.array(registers, pa.binary())],
                                             names=["doc_id", "n", "low", "high", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n bigint, low bigint, high bigint, sketch binary")


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _registers(batch.column(1)).astype(np.uint64)
        for band in range(REGISTERS // BAND):
            key = np.full(len(rows), band, np.uint64)
            for register in range(band * BAND, (band + 1) * BAND):
                key = mix(key * np.uint64(257) + rows[:, register] + np.uint64(1))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0)], names=["band", "doc_id"])


def link_sketches(least: float):
    """Join the sketches whose likeliest similarity is ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches, 1):
            block, ids, asks, n = (table.column(c).to_numpy() for c in ("block", "doc_id", "asks", "n"))
            rows, n = _registers(table.column("value")), n.astype(float)
            label, found = np.arange(len(ids)), [np.zeros((2, 0), np.int64)]
            left, distance = np.arange(len(ids)), 1
            while len(left := left[left + distance < len(ids)]) and len(left := left[block[left] == block[left + distance]]):
                apart = left[(label[left] != label[left + distance]) & (asks[left] | asks[left + distance])]
                apart = apart[np.minimum(n[apart], n[apart + distance]) >= least * np.maximum(n[apart], n[apart + distance])]
                for a in np.array_split(apart, len(apart) // 50_000 + 1):
                    b = a + distance
                    measured = [np.count_nonzero(rows[a] > rows[b], axis=1), np.count_nonzero(rows[a] < rows[b], axis=1), n[a], n[b]]
                    # A concave function that still rises towards ``least`` has its peak there or beyond.
                    likely = _fit(least, *measured) >= _fit(least - 0.01, *measured)
                    found.append(join(label, a[likely], b[likely]))
                distance += 1
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per ``doc_id`` the number of distinct shingles of ``size`` words, the least ``doc_id`` of
    its group as ``component_id``, and ``kept``: whether it is that one."""
    known = docs.where("doc_id is not null")
    sets = materialize(sketches(known, size))
    kinds = materialize(sets.where("n > 0").groupBy("low", "high", "n").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("value")))
    banded = kinds.select("doc_id", "value").mapInArrow(_bands, "key bigint, doc_id bigint")
    shared = banded.groupBy("key").agg(F.count("*").alias("times")).where("times > 1").select("key")
    bands = materialize(banded.join(shared, "key").select("key", "doc_id", F.lit(1).alias("weight")))
    likely = links_within(bands, kinds.select("doc_id", "n", "value"), link_sketches(percent / 100 - SLACK), PART_SKETCHES)
    clusters = components(likely).join(kinds.groupBy(F.col("doc_id").alias("node")).agg(F.max("n").alias("n")), "node")
    return grouped(sets, kinds, link_documents(known, clusters, size, percent)).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by shingles of two words."""
    return near_duplicates(tables.read(spark, data_dir, "documents"), size=2)
