"""The prefix tree of conversations: which ones begin alike, and what sharing beginnings would save.

A node is a distinct sequence of first turns; the root stands for none.  Conversations are dealt
into shards of neighbouring ids.  In a shard, sets of conversations are bitmaps: one for each
position and turn, and one for each length.  From the root down, a node's bitmap intersected with
those of the next position gives its children, and counts of bits give their sizes.  Nodes of all
shards are merged by the hash of their path.

Sums over a subtree need no walk over the merged tree.  Each node belongs to its smallest
conversation, so a second pass over the shards counts every node once, wherever it occurs.

Turns are ordered by number, null first, then by role and content.  A null role or text is an empty
one.  Rows without a conversation id are left out.  Repeated rows are repeated turns.  An empty
table has no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import materialize

SHARD_BITS = 9
SHARD_IDS = 1 << SHARD_BITS
NODE = "node binary, parent binary, depth bigint, first bigint, n_convs bigint, ends binary, shard bigint"
SUMS = "node binary, n_leaves bigint, saved bigint"


def turn_keys(conversations: DataFrame) -> DataFrame:
    """Each turn's conversation and number, its role, a hash of role and text, and the text's bytes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return conversations.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("key"),
        F.octet_length(text).cast("bigint").alias("n_bytes"))


def _bits(members: int) -> Iterator[int]:
    """The numbers of the bits that are set, in order."""
    while members:
        low = members & -members
        yield low.bit_length() - 1
        members ^= low


class _Shard:
    """Bitmaps of one shard's conversations.

    ``table`` has a row without key for each conversation, and one row for each turn.
    """

    def __init__(self, table: pa.Table):
        rows = table.sort_by([("conv_id", "ascending"), ("turn", "ascending"), ("role", "ascending"), ("key", "ascending")]).to_pydict()
        self.ids, self.turns = [], []
        self.with_turn: dict[tuple[int, bytes], int] = {}
        self.with_length: dict[int, int] = {}
        undated: list[list[tuple[bytes, int]]] = []
        for conv, turn, key, size in zip(rows["conv_id"], rows["turn"], rows["key"], rows["n_bytes"]):
            if not self.ids or self.ids[-1] != conv:
                self.ids.append(conv)
                self.turns.append([])
                undated.append([])
            if key is not None:
                (undated if turn is None else self.turns)[-1].append((key, size))
        for i, first in enumerate(undated):
            self.turns[i] = turns = first + self.turns[i]
            for at, (key, _) in enumerate(turns):
                self.with_turn[at, key] = self.with_turn.get((at, key), 0) | 1 << i
            self.with_length[len(turns)] = self.with_length.get(len(turns), 0) | 1 << i

    def nodes(self) -> Iterator[tuple[bytes, bytes | None, int, int, int, int]]:
        """Parents before children: path, parent's path, depth, members, those that end there, and
        the bytes of the last text."""
        waiting = [(hashlib.blake2b(digest_size=16).digest(), None, 0, (1 << len(self.ids)) - 1, 0)]
        while waiting:
            path, parent, depth, members, size = waiting.pop()
            ends = members & self.with_length.get(depth, 0)
            yield path, parent, depth, members, ends, size
            left = members ^ ends
            while left:
                key, size = self.turns[(left & -left).bit_length() - 1][depth]
                child = left & self.with_turn[depth, key]
                waiting.append((hashlib.blake2b(path + key, digest_size=16).digest(), path, depth + 1, child, size))
                left ^= child


def _find_nodes(table: pa.Table) -> pa.Table:
    shard, number = _Shard(table), table.column("shard")[0].as_py()
    rows = [(path, parent, depth, shard.ids[(members & -members).bit_length() - 1], members.bit_count(),
             b"".join(shard.ids[i].to_bytes(8, "big", signed=True) for i in _bits(ends)) if ends.bit_count() * 64 < SHARD_IDS
             else b"b" + sum(1 << shard.ids[i] - number * SHARD_IDS for i in _bits(ends)).to_bytes(SHARD_IDS // 8, "little"), number)
            for path, parent, depth, members, ends, _ in shard.nodes()]
    kinds = (pa.binary(), pa.binary(), *[pa.int64()] * 3, pa.binary(), pa.int64())
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["node", "parent", "depth", "first", "n_convs", "ends", "shard"])


def _sum_subtrees(table: pa.Table) -> pa.Table:
    """Childless nodes and repeated bytes below each node, as far as they belong to this shard."""
    shard = _Shard(table)
    marks = {c: (own, leaf) for c, own, leaf in zip(*(table.column(x).to_pylist() for x in ("conv_id", "own_from", "leaf"))) if own is not None}
    leaves = sum(1 << i for i, c in enumerate(shard.ids) if c in marks and marks[c][1])
    found, saved = list(shard.nodes()), {}
    for path, parent, depth, members, _, size in reversed(found):
        first = shard.ids[(members & -members).bit_length() - 1]
        own = first in marks and depth >= marks[first][0]
        saved[path] = saved.get(path, 0) + (members.bit_count() - own) * size
        saved[parent] = saved.get(parent, 0) + saved[path]
    rows = [(path, (members & leaves).bit_count(), saved[path]) for path, _, _, members, _, _ in found]
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64()))], names=["node", "n_leaves", "saved"])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of each node's ends, which come shard by shard in ascending order."""
    node, state = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    for batch in batches:
        for key, shard, ends in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if len(ends) % 8:
                ids = [shard * SHARD_IDS + i for i in _bits(int.from_bytes(ends[1:], "little"))]
            else:
                ids = [int.from_bytes(ends[i:i + 8], "big", signed=True) for i in range(0, len(ends), 8)]
            if key != node:
                if node is not None:
                    yield done()
                node, state = key, hashlib.sha256()
            else:
                state.update(b",")
            state.update(",".join(map(str, ids)).encode())
    if node is not None:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of ``turns``, as ``turn_keys`` gives them.

    ``conversations`` names all conversations by ``conv_id``, if some have no turn.  Per node:
    ``conv_id``, the smallest conversation that passes it; ``depth``; ``parent_conv_id``;
    ``n_convs``, the conversations that pass it; ``n_children``; ``n_leaves``, the childless nodes
    from it down; ``saved_tokens``, the bytes from it down that are stored more than once without
    sharing; ``ends_sha256``, the hash of the ascending ids of conversations that end there.
    """
    shard = F.shiftright("conv_id", SHARD_BITS).alias("shard")
    turns = materialize(turns.select("conv_id", "turn", "role", "key", "n_bytes"))
    ids = (turns if conversations is None else conversations.where("conv_id is not null")).select("conv_id").distinct()
    rows = turns.unionByName(ids, allowMissingColumns=True).select(shard, "*")
    parts = materialize(rows.groupBy("shard").applyInArrow(_find_nodes, NODE))
    nodes = materialize(parts.groupBy("node", "parent", "depth").agg(F.min("first").alias("conv_id"), F.sum("n_convs").alias("n_convs")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    known = materialize(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint"))))

    marks = known.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.max(F.col("n_children") == 0).alias("leaf"))
    rows = turns.unionByName(ids.join(marks, "conv_id", "left"), allowMissingColumns=True).select(shard, "*")
    below = rows.groupBy("shard").applyInArrow(_sum_subtrees, SUMS).groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = (parts.where(F.octet_length("ends") > 0).select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
            .mapInArrow(_hash_ends, "node binary, ends_sha256 string"))
    parents = known.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (known.join(below, "node").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
