"""Fingerprints of texts that shared passages leave alike, wherever the passages lie.

A text is parsed level by level.  Deterministic coin tossing gives every symbol a small
label that depends only on the few symbols before it; the text is cut where labels peak,
and each phrase gets a name made of its symbols' names, which are the symbols of the next
level.  Equal substrings are therefore cut and named alike except near their ends,
regardless of their offset.  The fingerprint keeps, for each of 64 hash functions, a byte of
the least name found from the third level up (phrases of about 25 bytes and more; below that
only where a text has few phrases).  Two fingerprints so agree in about the share of phrases
that their texts have in common, each counted as often as it occurs.

A null text counts as empty, and equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm import tables
from cartwheel.llm.words import Chunk, chunks, mix
from cartwheel.session import materialize

REGISTERS = 64
LOWEST_LEVEL = 3
FEW = 64
_ODD = 0x9E3779B97F4A7C17


def _labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels below 6 that differ between neighbours (which must differ), by coin tossing.

    Each round replaces a label by the lowest bit position in which it differs from its left
    neighbour's, and that bit.
    """
    labels = symbols
    for _ in range(3 if symbols.dtype == np.uint8 else 4):
        kind = labels.dtype.type
        left = np.empty_like(labels)
        left[1:] = labels[:-1]
        left[first] = ~labels[first]
        differ = labels ^ left
        lowest = differ & (~differ + kind(1))
        position = np.bitwise_count(lowest - kind(1))
        labels = (2 * position + ((labels & lowest) != 0)).astype(np.uint8)
    return labels


class Parser:
    """Names the phrases of texts at every level."""

    def __init__(self):
        self._value = mix(np.arange(1, 257, dtype=np.uint64))
        self._power = self._inverse = np.ones(1, np.uint64)

    def _sequences(self, names: np.ndarray, start: np.ndarray) -> np.ndarray:
        """One name for each run of names that begins at ``start``: a polynomial of its members."""
        if len(names) > len(self._power):
            n = max(len(names), 2 << 20)
            self._power, self._inverse = (np.cumprod(np.full(n, base, np.uint64)) for base in (_ODD, pow(_ODD, -1, 1 << 64)))
        return mix(np.add.reduceat(names * self._power[:len(names)], start) * self._inverse[start])

    def phrases(self, chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each level, the number of the text that is not empty and the name of every phrase."""
        begins = np.zeros(len(chunk.data), bool)
        begins[chunk.offsets[:-1][np.diff(chunk.offsets) > 0]] = True
        names, symbols = self._value[chunk.data], chunk.data
        while len(names) and not (begins.all() and symbols is names):
            # A run of one symbol is a symbol of its own, so that neighbours differ.
            fresh = begins.copy()
            fresh[1:] |= symbols[1:] != symbols[:-1]
            if not fresh.all():
                run = np.flatnonzero(fresh)
                length = np.diff(np.append(run, len(names)))
                names, symbols, begins = names[run], symbols[run], begins[run]
                long = length > 1
                names[long] = mix(names[long] + length[long].astype(np.uint64))
            labels = _labels(symbols, np.flatnonzero(begins))
            cut = begins.copy()
            cut[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~begins[2:]
            start = np.flatnonzero(cut)
            names = symbols = self._sequences(names, start)
            begins = begins[start]
            yield np.cumsum(begins) - 1, names


def _numbered(text: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Names told apart by how often they occurred before in their text."""
    key = name + text.astype(np.uint64) * np.uint64(_ODD)
    order = np.argsort(key, kind="stable")
    fresh = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    first = np.flatnonzero(fresh)
    times = np.empty(len(key), np.uint64)
    times[order] = np.arange(len(key)) - first[np.cumsum(fresh) - 1]
    return mix(name + times * np.uint64(_ODD))


def fingerprint(texts: pa.Array, parser: Parser) -> np.ndarray:
    """The registers of each text, one row each; all zero for an empty text."""
    out = np.zeros((len(texts), REGISTERS), np.uint8)
    factors = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(_ODD)) | np.uint64(1)
    for chunk in chunks(texts):
        full = np.flatnonzero(np.diff(chunk.offsets))
        least = np.full((REGISTERS, len(full)), np.iinfo(np.uint64).max, np.uint64)
        for level, (text, name) in enumerate(parser.phrases(chunk), 1):
            if level < LOWEST_LEVEL:
                use = (np.bincount(text) <= FEW)[text]
                text, name = text[use], name[use]
            if not len(text):
                continue
            name = _numbered(text, name)
            start = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
            for i, factor in enumerate(factors):
                least[i, text[start]] = np.minimum(least[i, text[start]], np.minimum.reduceat(name * factor, start))
        out[chunk.first + full] = (mix(least) & np.uint64(0xFF)).T
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of common phrases (0 to 1) that two fingerprints indicate."""
    same = (np.mean(a == b, axis=1) - 1 / 256) / (1 - 1 / 256)
    common = np.clip(same, 0, 1)
    return 2 * common / (1 + common)


def _compare(ids: list[int], texts: list[str], following: list[str], parser: Parser) -> pa.RecordBatch:
    """Results for documents, given the text that follows each."""
    edited = []
    for text, after in zip(texts, following):
        n = len(text) // 4
        edited.append(text[:len(text) - n] + after[:n])
    in_order = all(a is b for a, b in zip(following, texts[1:]))
    prints = fingerprint(pa.array(texts + (following[-1:] if in_order else following), pa.large_string()), parser)
    own, after = prints[:len(ids)], prints[-len(ids):]
    changed = fingerprint(pa.array(edited, pa.large_string()), parser)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
         pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]), pa.array([r.tobytes().hex() for r in own]),
         pa.array([r.tobytes().hex() for r in changed]), pa.array(likeness(own, changed)), pa.array(likeness(own, after)),
         pa.nulls(len(ids), pa.string()), pa.nulls(len(ids), pa.string())],
        names=[*RESULT, "text", "edge"])


RESULT = {"doc_id": "bigint", "n_chars": "bigint", "edited_sha256": "string", "fingerprint": "string",
          "edited_fingerprint": "string", "near_edited": "double", "near_next": "double"}


def _edge(doc_id: int, text: str, edge: str) -> pa.RecordBatch:
    blank = [pa.nulls(1, {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}[k]) for k in RESULT.values()]
    return pa.RecordBatch.from_arrays([pa.array([doc_id], pa.int64()), *blank[1:], pa.array([text]), pa.array([edge])],
                                      names=[*RESULT, "text", "edge"])


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document of a sorted partition with the next one.

    The first and the last document also leave with their texts, as their neighbours lie in
    other partitions.
    """
    parser, held = Parser(), None
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
        if not ids:
            continue
        if held:
            ids, texts = [held[0], *ids], [held[1], *texts]
        else:
            yield _edge(ids[0], texts[0], "first")
        if len(ids) > 1:
            yield _compare(ids[:-1], texts[:-1], texts[1:], parser)
        held = ids[-1], texts[-1]
    if held:
        yield _edge(*held, "last")


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parser = Parser()
    for batch in batches:
        if batch.num_rows:
            yield _compare(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), parser)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """For every document, its fingerprint, that of its text with the last quarter replaced by
    the beginning of the next document's (by ``doc_id``; the first follows the last), and the
    likeness of its fingerprint to that one and to the next document's.

    Texts are shuffled once, into ranges of ids.  What lies at the ranges' edges, two rows for
    each, is paired afterwards.  Rows that share a ``doc_id`` follow each other in order of their
    texts, and each has a result.
    """
    schema = ", ".join(f"{k} {v}" for k, v in {**RESULT, "text": "string", "edge": "string"}.items())
    ranges = materialize(docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                         .mapInArrow(_in_order, schema))
    order = Window.partitionBy(F.lit(0)).orderBy("doc_id", "edge")  # "first" comes before "last", also of a lone document
    edges = ranges.where("edge is not null").select(
        "doc_id", "text", "edge", F.coalesce(F.lead("text").over(order), F.first("text").over(order)).alias("next"))
    return (ranges.where("edge is null").select(*RESULT)
            .unionByName(edges.where("edge = 'last'").select("doc_id", "text", "next").mapInArrow(_across, schema).select(*RESULT)))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_next(tables.read(spark, data_dir, "documents"))
