"""A trie of conversation prefixes: which beginnings conversations share, and what that saves.

Conversations are sorted by their turns and cut into ranges of about equal size, so even a
beginning that a third of all conversations share is spread over many tasks. Each range packs
its trie into a double array: the child of node ``s`` by turn ``c`` stands in slot
``base[s] + c``, and ``check`` of that slot says ``s``. Turns are numbered as the trie meets
them, which makes the children of a node neighbours and leaves few gaps.

Only nodes on the first and last path of a range can reach into the next one. They are told
by comparing the ranges' first and last conversations. Each range counts such a node's
children, leaves and texts unless an earlier range has them, so that plain sums over the
ranges are right.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changerisk.config import materialize

TURNS_IN_RANGE = 1 << 20
_FREE = -2
_NO_ENDS = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """Nodes of a trie by slot; the root is in slot 0."""

    def __init__(self):
        self.base = np.zeros(16, np.int64)
        self.check = np.full(16, _FREE, np.int64)
        self.check[0] = -1
        self.top = 1  # all slots from here on are free
        self.gap = 1  # no slot before this one is free

    def _reserve(self, slots: int) -> None:
        if slots > len(self.check):
            more = max(slots, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, _FREE, np.int64))

    def add(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Give nodes that have no children theirs; pairs are sorted and distinct. Returns the slots."""
        first = np.flatnonzero(np.append(True, np.diff(nodes) != 0)[:len(nodes)])
        count = np.diff(np.append(first, len(nodes)))
        parent, low = nodes[first], turns[first]
        width = turns[first + count - 1] - low + 1
        dense = width == count
        ends = self.top + np.cumsum(count[dense])
        self._reserve(int(ends[-1]) if len(ends) else self.top)
        self.base[parent[dense]] = ends - count[dense] - low[dense]
        self.top = int(ends[-1]) if len(ends) else self.top
        slots = self.base[nodes] + turns
        placed = np.repeat(dense, count)
        self.check[slots[placed]] = nodes[placed]
        for k in np.flatnonzero(~dense).tolist():
            own = slice(first[k], first[k] + count[k])
            self.base[parent[k]] = self._fit(turns[own] - low[k]) - low[k]
            slots[own] = self.base[parent[k]] + turns[own]
            self.check[slots[own]] = parent[k]
        return slots

    def _fit(self, offsets: np.ndarray) -> int:
        """The first place where slots at all these offsets are free."""
        self._reserve(self.top + int(offsets[-1]) + 1)
        while self.gap < self.top and self.check[self.gap] != _FREE:
            self.gap += 1
        place = self.top
        for low in range(self.gap, self.top, 1024):
            free = low + np.flatnonzero(self.check[low:min(low + 1024, self.top)] == _FREE)
            free = free[(self.check[free[:, None] + offsets] == _FREE).all(axis=1)] if len(free) else free
            if len(free):
                place = int(free[0])
                break
        self.top = max(self.top, place + int(offsets[-1]) + 1)
        return place

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The slot of each node's child by a turn, or -1."""
        slots = self.base[nodes] + turns
        inside = (slots >= 0) & (slots < self.top)
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == nodes), slots, -1)


def _turn_numbers(turns: pa.StructArray) -> np.ndarray:
    """Equal turns get equal numbers."""
    a, b = (turns.field(name).to_numpy(zero_copy_only=False) for name in ("a", "b"))
    order = np.lexsort((b, a))
    new = np.append(True, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0))[:len(order)]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new) - 1
    return out


_NODE = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("_range", pa.int32()), ("_path", pa.binary()), ("_parent_path", pa.binary())])
_NODE_DDL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
             "saved_tokens long, ends_sha256 string, _range int, _path binary, _parent_path binary")


def _paths(turns: pa.StructArray, depth: int) -> list[bytes]:
    """A checksum of the first 0, 1, 2, ... turns."""
    chain, out = hashlib.blake2b(digest_size=16), []
    ids = np.stack([turns.field(name).to_numpy(zero_copy_only=False) for name in ("a", "b")], axis=1)
    for d in range(depth + 1):
        out.append(chain.digest())
        if d < depth:
            chain.update(ids[d].tobytes())
    return out


def range_nodes(sequences: pa.Table) -> pa.Table:
    """The trie nodes of one range of distinct turn sequences, sorted, with their conversations.

    A node that other ranges may have too carries ``_path``, and its sums hold what no
    earlier range has counted.
    """
    columns = {name: sequences[name].combine_chunks() for name in sequences.column_names}
    turns = columns["turns"].flatten()
    ends = np.cumsum(columns["turns"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.append(0, ends[:-1])
    number, size = _turn_numbers(turns), turns.field("size").to_numpy(zero_copy_only=False).astype(np.int64)
    convs, first_conv = (columns[c].to_numpy(zero_copy_only=False) for c in ("n_convs", "conv_id"))
    before, after = columns["before"][0].as_py(), columns["after"][0].as_py()

    trie, kinds = DoubleArray(), len(number) + 1
    code, known = np.full(kinds, -1, np.int64), 0
    at, levels, edge = np.zeros(len(ends), np.int64), [np.zeros(1, np.int64)], {0: [0], -1: [0]}
    texts, members = {0: np.zeros(1, np.int64)}, {0: (np.array([convs.sum()]), np.array([first_conv.min()]))}
    place_of_end = np.zeros(len(ends), np.int64)
    active = np.flatnonzero(ends > starts)
    while len(active):
        depth = len(levels)
        turn = number[starts[active] + depth - 1]
        pairs = np.unique(at[active] * kinds + turn)
        nodes, kind = pairs // kinds, pairs % kinds
        fresh, seen = np.unique(kind[code[kind] < 0], return_index=True)
        code[fresh[np.argsort(seen)]] = known + np.arange(len(fresh))
        known += len(fresh)
        order = np.lexsort((code[kind], nodes))
        slots = np.sort(trie.add(nodes[order], code[kind[order]]))
        at[active] = trie.step(at[active], code[turn])
        index = np.searchsorted(slots, at[active])
        total, least = np.zeros(len(slots), np.int64), np.full(len(slots), np.iinfo(np.int64).max)
        np.add.at(total, index, convs[active])
        np.minimum.at(least, index, first_conv[active])
        last_text = np.zeros(len(slots), np.int64)
        last_text[index] = size[starts[active] + depth - 1]
        members[depth], texts[depth] = (total, least), last_text
        levels.append(slots)
        for side in edge:
            if starts[side] + depth <= ends[side]:
                edge[side].append(int(at[side]))
        active = active[ends[active] > starts[active] + depth]
    place_of_end[:] = at

    everything = np.concatenate(levels)
    depths = np.repeat(np.arange(len(levels)), [len(x) for x in levels])
    values = np.zeros((5, trie.top), np.int64)  # conversations, least one, children, leaves, saved bytes
    n_convs, least, children, leaves, saved = values
    n_convs[everything] = np.concatenate([members[d][0] for d in range(len(levels))])
    least[everything] = np.concatenate([members[d][1] for d in range(len(levels))])
    text = np.concatenate([texts[d] for d in range(len(levels))])
    earlier, shared = np.zeros(trie.top, bool), np.zeros(trie.top, bool)
    earlier[edge[0][:before + 1]] = True
    shared[edge[0][:before + 1]] = shared[edge[-1][:after + 1]] = True
    parents = trie.check
    np.add.at(children, parents[everything[1:]], ~earlier[everything[1:]])
    inner = np.zeros(trie.top, bool)
    inner[parents[everything[1:]]] = True
    if len(edge[-1]) == after + 1 and starts[-1] + after == ends[-1]:
        inner[edge[-1][-1]] = True  # the next range goes on from the last conversation
    leaves[everything] = ~inner[everything]
    saved[everything] = text * (n_convs[everything] - ~earlier[everything])
    for slots in reversed(levels[1:]):
        np.add.at(leaves, parents[slots], leaves[slots])
        np.add.at(saved, parents[slots], saved[slots])

    digests = np.full(trie.top, None, object)
    digests[place_of_end] = columns["ends_sha256"].to_numpy(zero_copy_only=False)
    path = np.full(trie.top, None, object)
    for side, depth in ((0, before), (-1, after)):
        if depth >= 0:
            path[edge[side][:depth + 1]] = _paths(turns[starts[side]:ends[side]], depth)
    above = np.maximum(parents[everything], 0)
    parent_conv = pa.array(least[above], mask=(depths == 0) | shared[above])
    parent_path = np.where(depths == 0, None, path[above])
    return pa.table([
        least[everything], depths, parent_conv, n_convs[everything], children[everything], leaves[everything],
        saved[everything], pa.array(digests[everything], pa.string()),
        np.full(len(everything), columns["_range"][0].as_py(), np.int32), pa.array(path[everything], pa.binary()),
        pa.array(parent_path, pa.binary())], schema=_NODE)


def _all_range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [b for b in batches if b.num_rows]
    if rows:
        yield from range_nodes(pa.Table.from_batches(rows)).to_batches(max_chunksize=100_000)


_ENDS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A checksum of the sorted ids of equal conversations, read as a stream."""
    key, digest = None, None
    for batch in batches:
        done = []
        rows = zip(*(batch[c].to_pylist() for c in ("a", "b", "conv_id")))
        for now, group in itertools.groupby(rows, key=lambda r: r[:2]):
            if now != key:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest, joint = now, hashlib.sha256(), ""
            else:
                joint = ","
            digest.update((joint + ",".join([str(r[2]) for r in group])).encode())
        yield pa.RecordBatch.from_pylist([dict(zip(_ENDS.names, row)) for row in done], schema=_ENDS)
    if key:
        yield pa.RecordBatch.from_pylist([dict(zip(_ENDS.names, (*key, digest.hexdigest())))], schema=_ENDS)


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """One row per distinct sequence of turns: ``turns``, ``n_convs``, the least ``conv_id``, ``ends_sha256``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col(order).alias("at"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                    F.octet_length(text).alias("size"))
    rows = turns.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv_id")), True)
    in_order = F.array_sort(F.collect_list("turn"))  # leaves nulls out
    sequences = rows.groupBy("conv_id").agg(F.transform(in_order, lambda t: t.dropFields("at")).alias("turns"))
    sequences = materialize(sequences.select("*", F.xxhash64("turns").alias("a"), F.xxhash64(F.lit(1), "turns").alias("b")))
    ends = sequences.select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        _end_digests, "a long, b long, ends_sha256 string")
    return sequences.groupBy("a", "b", "turns").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).join(ends, ["a", "b"]).drop("a", "b")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one on, as a row.

    ``turns`` has ``role``, ``text`` and the turn's number (null first; equal numbers in the
    order of a checksum); a null role or text is empty. ``conversations`` may name more
    conversations, which have no turns. Rows without a conversation are left out, and without
    any conversation there is no node.

    ``conv_id`` is the least conversation that begins so and ``parent_conv_id`` that of the
    beginning without the last turn. ``saved_tokens`` are the bytes of text that needn't be
    computed again below the node if beginnings are kept. ``ends_sha256`` is a checksum of the
    conversations that end there. A conversation is one row of 20 bytes a turn within a task.
    """
    spark = turns.sparkSession
    sequences = materialize(turn_sequences(turns, conversations, key, order))
    total = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + total // TURNS_IN_RANGE)
    dealt = materialize(sequences.repartitionByRange(ranges, "turns").sortWithinPartitions("turns").select(
        "*", F.spark_partition_id().alias("_range")))
    # one row per range: how many turns its first and last conversation share with the neighbours'
    edges = dealt.groupBy("_range").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    in_order = Window.orderBy("_range")

    def shared(one, other):
        unlike = F.array_position(F.zip_with(one, other, lambda x, y: ~x.eqNullSafe(y)), True)
        return F.when(one.isNull() | other.isNull(), -1).otherwise(unlike - 1).cast("long")

    edges = edges.select("_range", shared(F.lag("last").over(in_order), F.col("first")).alias("before"),
                         shared(F.col("last"), F.lead("first").over(in_order)).alias("after"))
    nodes = materialize(dealt.join(F.broadcast(edges), "_range").mapInArrow(_all_range_nodes, _NODE_DDL))

    # nodes that several ranges have
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    upper = nodes.where("_path is not null")
    merged = materialize(upper.groupBy("_path").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("_parent_path").alias("_parent_path"),
        *[F.sum(c).alias(c) for c in sums], F.max("ends_sha256").alias("ends_sha256")))
    parent = merged.select(F.col("_path").alias("_parent_path"), F.col("conv_id").alias("parent_conv_id"))
    by_range = upper.select("_range", F.col("_path").alias("_parent_path")).join(parent, "_parent_path")
    lower = nodes.where("_path is null")
    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    out = lower.where("_parent_path is null").select(*columns).unionByName(
        lower.where("_parent_path is not null").drop("parent_conv_id").join(by_range, ["_range", "_parent_path"]).select(*columns)
    ).unionByName(merged.join(parent, "_parent_path", "left").select(*columns))
    return out.fillna({"ends_sha256": _NO_ENDS})
