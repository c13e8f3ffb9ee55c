"""A small convolutional network over bytes that tells good texts from poor ones.

Each filter sees a few bytes at a time.  A text is covered by overlapping chunks; in each, the
strongest response of every filter counts, a dense layer turns those into a logit, and the mean
of the chunks' logits gives one probability for the text.  A space before a word that repeats
the word before it is written as byte 0xFF, which UTF-8 never uses, so that stuttering is within
a filter's reach.

Weights are learned with numpy on the driver from at most ``sample_documents`` labelled texts.
Scoring runs in tasks, over whole texts.  A null text counts as empty; an empty text gets the
score of a chunk without any response.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import tables
from cartwheel.llm.words import Hasher, chunks

WIDTH = 5
FILTERS = 12
BLOCK = 256  # a chunk is two neighbouring blocks, so each block lies in two chunks
SAMPLE_DOCUMENTS = 3000
EPOCHS = 12
BATCH = 32
FOLDS, HELD_OUT_FOLD = 3, 1


class Network(NamedTuple):
    """Filters as a table of each offset's response to each byte, and the dense layer."""

    filters: np.ndarray  # offset, byte, filter
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray


def encode(texts: pa.Array, hasher: Hasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of a column as the network reads them: first text, bytes and offsets."""
    for chunk in chunks(texts):
        words = hasher.words(chunk)
        again = words.start[1:][(words.key[1:] == words.key[:-1]) & (words.text[1:] == words.text[:-1])]
        data = chunk.data.copy()
        data[again - 1] = 0xFF
        yield chunk.first, data, chunk.offsets


def _blocks(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each block of each text that is not empty begins, and the text it is in."""
    sizes = np.diff(offsets)
    count = -(-sizes // BLOCK)
    text = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return offsets[:-1][text] + nth * BLOCK, text


def responses(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every filter's response at every byte; past a text's end there is nothing to respond to."""
    out = np.take(net.filters[0], data, axis=0)
    for j in range(1, WIDTH):
        ahead = np.take(net.filters[j], data[j:], axis=0)
        outside = np.subtract.outer(offsets[1:], np.arange(1, j + 1)).ravel()
        ahead[outside[(outside >= 0) & (outside < len(ahead))]] = 0
        out[:-j] += ahead
    return out


def pooled(net: Network, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest responses in each chunk, and the text of each chunk."""
    start, text = _blocks(offsets)
    if not len(start):
        return np.zeros((0, FILTERS), np.float32), text
    most = np.maximum.reduceat(responses(net, data, offsets), start, axis=0)
    same = text[1:] == text[:-1]
    chunk = most.copy()
    chunk[:-1][same] = np.maximum(most[:-1][same], most[1:][same])
    return chunk, text


def score(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability of each text."""
    chunk, text = pooled(net, data, offsets)
    logit = np.maximum(chunk + net.bias, 0) @ net.dense
    n = np.bincount(text, minlength=len(offsets) - 1)
    total = np.bincount(text, logit, minlength=len(offsets) - 1) / np.maximum(n, 1)
    return 1 / (1 + np.exp(-np.clip(total + net.offset[0], -30, 30)))


def train(texts: list[str | None], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Network:
    """Fit the network to labels 0 and 1 by Adam on the log loss."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  rng.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, np.float32))
    share = np.clip(np.mean(labels), 0.01, 0.99) if len(labels) else 0.5
    net.offset[0] = np.log(share / (1 - share))
    if not len(labels) or labels.min() == labels.max():
        net.dense[:] = 0
        return net
    encoded = []
    for _, data, offsets in encode(pa.array(texts, pa.large_string()), Hasher()):
        encoded += [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(encoded))
        for lo in range(0, len(order), BATCH):
            batch = order[lo:lo + BATCH]
            step += 1
            slopes = _slopes(net, [encoded[i] for i in batch], labels[batch])
            for weights, slope, (mean, square) in zip(net, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                weights -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-7)
    return net


def _slopes(net: Network, texts: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """The gradient of the mean log loss.  Only the byte runs that won a pool carry any."""
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    data = np.concatenate(texts)
    start, text = _blocks(offsets)
    slopes = tuple(np.zeros_like(w) for w in net)
    given = responses(net, data, offsets)
    end = np.append(start[1:], len(data))
    winner = np.array([a + given[a:b].argmax(0) for a, b in zip(start, end)], np.int64).reshape(-1, FILTERS)
    most = np.take_along_axis(given, winner, 0) if len(winner) else np.zeros((0, FILTERS), np.float32)
    second = np.zeros(len(start), bool)
    second[:-1] = text[1:] == text[:-1]
    better = np.zeros_like(most, bool)
    better[:-1] = second[:-1, None] & (most[1:] > most[:-1])
    rows = np.arange(len(start))[:, None] + better
    winner = np.take_along_axis(winner, rows, 0) if len(winner) else winner
    hidden = np.maximum((np.take_along_axis(most, rows, 0) if len(most) else most) + net.bias, 0)
    n = np.bincount(text, minlength=len(texts))
    logit = np.bincount(text, hidden @ net.dense, minlength=len(texts)) / np.maximum(n, 1) + net.offset[0]
    error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / len(texts)
    per_chunk = (error / np.maximum(n, 1))[text]
    slopes[3][0] = error.sum()
    slopes[2][:] = per_chunk @ hidden
    back = per_chunk[:, None] * net.dense * (hidden > 0)
    slopes[1][:] = back.sum(0)
    unit = np.broadcast_to(np.arange(FILTERS), winner.shape)
    for j in range(WIDTH):
        inside = winner + j < offsets[1:][text][:, None]
        np.add.at(slopes[0][j], (data[np.minimum(winner + j, len(data) - 1)][inside], unit[inside]), back[inside])
    return slopes


def learn(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Network:
    """Train on up to ``sample_documents`` documents with a ``quality`` label, drawn by a hash of
    ``doc_id``."""
    labelled = labels.where("quality is not null").join(docs.select("doc_id"), "doc_id", "left_semi").select("doc_id", "quality")
    chosen = (tables.low_hashes(labelled, sample_documents).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_documents))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "quality").collect()
    return train([r["text"] for r in rows], np.array([int(r["quality"] > 0) for r in rows]))


def score_texts(docs: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``score`` and ``predicted`` (1 from 0.5 up); columns that have
    these names already make way."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for first, data, offsets in encode(batch.column(0), hasher):
                out[first:first + len(offsets) - 1] = score(net, data, offsets)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(out), pa.array((out >= 0.5).astype(np.int32))],
                                             names=[*batch.schema.names[1:], "score", "predicted"])

    rest = docs.drop(text, "score", "predicted")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields), "score double", "predicted int"])
    return docs.select(text, *rest.columns).mapInArrow(run, schema)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones."""
    docs = tables.read(spark, data_dir, "documents")
    held = tables.held_out("doc_id", FOLDS, HELD_OUT_FOLD)
    net = learn(docs.where(~held), tables.read(spark, data_dir, "labels"))
    return score_texts(docs.select("doc_id", held.alias("held_out"), "text"), net)
