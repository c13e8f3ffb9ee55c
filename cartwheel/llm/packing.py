"""Packing documents into training sequences of several permitted lengths.

Every length has a cost, such as its tokens and what attention over them takes.  The longest piece
that still waits opens a sequence.  For each length that holds it, the waiting pieces are tried for
the best fit: again and again the longest one that has room.  The length that costs least for each
token in it is opened and filled so.  Lengths are thereby weighed against what can really fill
them.  At last each sequence shrinks to the cheapest permitted length that holds its contents.

Documents are dealt out by a hash into shards of about ``SHARD_TOKENS`` tokens, each packed in one
task; a shard wastes at most a few sequences.  A document longer than the longest sequence is cut
into pieces, and nothing is dropped.  Rows without tokens need no place.  Repeated rows are packed
one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import tables
from cartwheel.llm.mixing import n_tokens
from cartwheel.session import materialize

LENGTHS = (512, 1024, 2048, 4096, 8192)
OVERHEAD = 64  # tokens that opening a sequence costs
SHARD_TOKENS = 4_000_000


def fill(room: int, waiting: int, count: dict[int, int]) -> list[int]:
    """The sizes that fill ``room``, each the longest that fits.

    Bit r of ``waiting`` is set if pieces of r tokens wait, ``count[r]`` of them.
    """
    taken = []
    while fitting := waiting & ((2 << room) - 1):
        size = fitting.bit_length() - 1
        times = min(count[size], room // size)
        taken += [size] * times
        room -= size * times
        waiting &= (1 << size) - 1  # what is left of this size doesn't fit any more
    return taken


def best_fit(sizes: np.ndarray, costs: dict[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there, and each sequence's length.

    ``costs`` has the cost of a sequence of each permitted length.
    """
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    places: dict[int, list[int]] = {}
    for i in range(len(sizes) - 1, -1, -1):
        places.setdefault(int(sizes[i]), []).append(i)
    count = {size: len(at) for size, at in places.items()}
    waiting, lengths = sum(1 << size for size in count), []
    while waiting:
        longest = waiting.bit_length() - 1
        tried = [(cost, fill(length, waiting, count)) for length, cost in sorted(costs.items()) if length >= longest]
        _, taken = min(tried, key=lambda x: x[0] / sum(x[1]))
        filled = 0
        for size in taken:
            i = places[size].pop()
            sequence[i], offset[i] = len(lengths), filled
            filled += size
            count[size] -= 1
            if not count[size]:
                waiting ^= 1 << size
        lengths.append(min((cost, length) for length, cost in costs.items() if length >= filled)[1])
    return sequence, offset, np.array(lengths, np.int64)


def pack(docs: DataFrame, costs: dict[int, float] | None = None) -> DataFrame:
    """Where each piece of each document goes, for columns ``doc_id`` and ``n_tokens``.

    ``start`` and ``size`` are the piece's tokens in the document, ``offset`` its place in the
    sequence ``sequence_id`` of ``length`` tokens.  ``costs`` has the permitted lengths and the cost
    of a sequence of each; by default that is its tokens and a fixed overhead.
    """
    costs = costs or {length: length + OVERHEAD for length in LENGTHS}
    sized = materialize(docs.select("doc_id", "n_tokens").where("n_tokens > 0"))
    shards = -(-(sized.agg(F.sum("n_tokens")).first()[0] or 1) // SHARD_TOKENS)
    longest = max(costs)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("n_tokens", "ascending")])
        tokens = table.column("n_tokens").to_numpy()
        count = -(-tokens // longest)
        row = np.repeat(np.arange(len(tokens)), count)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * longest
        size = np.minimum(tokens[row] - start, longest)
        sequence, offset, length = best_fit(size, costs)
        shard = table.column("shard")[0].as_py()
        return pa.table({"doc_id": table.column("doc_id").take(pa.array(row)), "start": start, "size": size,
                         "sequence_id": (shard << 32) + sequence, "offset": offset, "length": length[sequence]})

    dealt = sized.withColumn("shard", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(
        run, "doc_id bigint, start bigint, size bigint, sequence_id bigint, offset bigint, length bigint")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences, with a word as a token."""
    return pack(tables.read(spark, data_dir, "documents").select("doc_id", n_tokens().alias("n_tokens")))
