"""Splitting and hashing the words of many texts at once with numpy, inside a task.

Texts arrive as an Arrow string column, whose bytes already lie in one buffer.  They are
handled in chunks of about a megabyte, so memory does not grow with the batch; a longer
text is a chunk of its own.  A word is a run of characters other than space and
``\\t``-``\\r``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
CHUNK_TEXTS = 1 << 16
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BASE = 0x9E3779B97F4A7C15 | 3


class Chunk(NamedTuple):
    """Texts ``first`` onward of a column: their bytes, and where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def count(self, flags: np.ndarray) -> np.ndarray:
        """The number of flagged bytes in each text."""
        out = np.zeros(len(self.offsets) - 1, np.int64)
        full = np.flatnonzero(np.diff(self.offsets))
        if len(full):
            out[full] = np.add.reduceat(flags, self.offsets[full], dtype=np.int64)
        return out


class Words(NamedTuple):
    """The words of a chunk in order: the text each is in, its byte span and its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array, lower: bool = False, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks of whole texts, at most ``CHUNK_TEXTS`` each; null counts
    as empty.

    ``lower`` turns A-Z into a-z.
    """
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, min(first + CHUNK_TEXTS, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1))
        part = data[offsets[first]:offsets[last]]
        if lower:
            part = np.frombuffer(part.tobytes().translate(_LOWER), np.uint8)
        yield Chunk(first, part, offsets[first:last + 1] - offsets[first])
        first = last


class Hasher:
    """Hashes byte spans to 64 bits; equal spans have equal hashes wherever they lie.

    A span's hash is a polynomial of its bytes modulo 2^64, read off running sums.  The
    tables of powers are built once for each task.
    """

    def __init__(self):
        self._value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)
        self._grow(2 * CHUNK_BYTES)

    def _grow(self, n: int) -> None:
        power = lambda base: np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, np.uint64))])
        self._power, self._inverse = power(_BASE), power(pow(_BASE, -1, 1 << 64))

    def spans(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the spans ``data[start:end]``, which are in order and don't overlap."""
        out = np.empty(len(start), np.uint64)
        i = 0
        while i < len(start):
            lo = start[i]
            j = max(i + 1, int(np.searchsorted(end, lo + CHUNK_BYTES, "right")))
            size = int(end[j - 1] - lo)
            if size >= len(self._power):
                self._grow(size)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(self._value[data[lo:lo + size]] * self._power[:size], out=sums[1:])
            out[i:j] = (sums[end[i:j] - lo] - sums[start[i:j] - lo]) * self._inverse[start[i:j] - lo]
            i = j
        return mix(out)

    def words(self, chunk: Chunk) -> Words:
        """Split the texts of a chunk into words."""
        data, offsets = chunk.data, chunk.offsets
        inside = np.zeros(len(data) + 1, bool)
        np.logical_not(SPACE[data], out=inside[:-1])
        edge = np.zeros(len(data) + 1, bool)  # where a text begins or ends
        edge[offsets] = True
        before = np.concatenate([[False], inside[:-1]])
        start = np.flatnonzero(inside & (~before | edge))
        end = np.flatnonzero(before & (~inside | edge))
        text = np.searchsorted(offsets, start, "right") - 1
        return Words(text, start, end, self.spans(data, start, end))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of ``size`` words within one text begins, and the windows' hashes."""
    n = len(words.key) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(words.text[:n] == words.text[size - 1:])
    key = np.zeros(len(at), np.uint64)
    for j in range(size):
        key = key * np.uint64(_BASE) + words.key[at + j]
    return at, mix(key)


def repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, whether it occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
