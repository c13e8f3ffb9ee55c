"""Sets of word shingles, hashed with numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.words import Chunk, Hasher, chunks, mix, windows

ELEMENT = np.uint64((1 << 48) - 1)


def shingle_sets(chunk: Chunk, hasher: Hasher, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts of a chunk: 48-bit hashes in order, and where each
    text's begin.  A text with fewer words than ``size`` has one shingle, all its words."""
    words, n = hasher.words(chunk), len(chunk.offsets) - 1
    at, key = windows(words, size)
    text = words.text[at]
    count = np.bincount(words.text, minlength=n)
    first = np.cumsum(count) - count
    for length in range(1, size):
        short = np.flatnonzero(count == length)
        whole = np.zeros(len(short), np.uint64)
        for j in range(length):
            whole = mix(whole + words.key[first[short] + j])
        key, text = np.concatenate([key, whole]), np.concatenate([text, short])
    both = np.sort((text.astype(np.uint64) << np.uint64(48)) | (key & ELEMENT))
    both = both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both
    return both & ELEMENT, np.searchsorted(both >> np.uint64(48), np.arange(n + 1, dtype=np.uint64))


def set_name(elements: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that name each of the sets that begin at ``start``, none of them empty."""
    return np.add.reduceat(mix(elements), start).view(np.int64), np.add.reduceat(mix(~elements), start).view(np.int64)


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document the hashes of its distinct shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for chunk in chunks(batch.column(1), lower=True):
                elements, start = shingle_sets(chunk, hasher, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(start) - 1), pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(elements.view(np.int64)))],
                    names=["doc_id", "elements"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, elements array<bigint>")
