"""The prefix trie of conversations: which openings they share, and what encoding those once would save.

A node is a distinct sequence of first turns; the root is the empty one. Sorted by
their turns, the conversations of a node lie side by side. So Spark range-partitions
them into shards of bounded size, and each shard is worked out by itself:

- turns become dense ids, in a matrix with a row for each conversation, padded at the end;
- ``numpy.lexsort`` sorts the rows, and changes between neighbours, OR-accumulated along
  the columns, mark where a node of each depth starts;
- ``reduceat`` aggregates the rows of all nodes of a depth at once, deepest first.

The last conversation before a shard and the first one after it are sorted in with it.
A node that holds one of them reaches over the shard's edge: its parts are sent on
and put together at the end. There are no more of these than turns at the edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from surveyforge.llm.tables import written

#: Turns of a shard, about.
SHARD_TURNS = 200_000
#: Columns of the matrix that are sorted at once, so that one long conversation does not widen it for all.
COLUMNS = 16

#: ``key`` and ``parent_key`` name a node that reaches over a shard's edge; ``ends`` then lists ids instead of a hash.
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends string, shard int, key binary, parent_key binary")


def gather_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows of ``conv_id, turn, role, text``, in order of turn with null first.

    A null role or text becomes empty. Turns of equal number follow their role and text.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def sorted_by_turns(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort conversations by their turns, ties as in ``order``; with the turns each shares with the one before it.

    ``codes`` are all turns as dense ids from 1; each conversation has ``sizes`` of them from ``starts``.
    """
    order = order.copy()
    shared = np.zeros(len(order), np.int64)
    place, group, first = np.arange(len(order)), np.zeros(len(order), np.int64), 0
    while len(place):
        rows = order[place]
        column = first + np.arange(COLUMNS)
        inside = column < sizes[rows, None]
        matrix = np.where(inside, codes[np.where(inside, starts[rows, None] + column, 0)], 0)
        by = np.lexsort((sizes[rows] > first + COLUMNS, *matrix.T[::-1], group))
        order[place], matrix = rows[by], matrix[by]
        changed = matrix[1:] != matrix[:-1]
        changed[:, 0] |= group[1:] != group[:-1]
        changed = np.logical_or.accumulate(changed, axis=1)
        shared[place[1:]] += COLUMNS - changed.sum(axis=1)
        group = np.concatenate([[0], np.cumsum(changed[:, -1])])
        first += COLUMNS
        longer = sizes[order[place]] > first
        place, group = place[longer], group[longer]
    shared[1:] = np.minimum(shared[1:], np.minimum(sizes[order[1:]], sizes[order[:-1]]))
    shared[:1] = -1
    return order, shared


def prefix_keys(turns: np.ndarray) -> list[bytes]:
    """A key for every prefix of a conversation, the empty one first."""
    running = hashlib.md5()
    keys = [running.digest()]
    for turn in turns:
        running.update(turn.tobytes())
        keys.append(running.digest())
    return keys


def shard_nodes(shard: pa.Table) -> pa.Table:
    """All nodes of one shard. Its rows have ``side`` 0; the neighbours before and after it have -1 and 1."""
    path = shard["path"].combine_chunks()
    sizes = np.diff(path.offsets.to_numpy())
    starts = path.offsets.to_numpy()[:-1] - path.offsets[0].as_py()
    high, low, length = (path.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
    turns = np.stack([high, low], axis=1)
    by = np.lexsort((low, high))
    codes = np.zeros(max(len(by), 1), np.int32)
    codes[by] = np.cumsum(np.append(True, (turns[by[1:]] != turns[by[:-1]]).any(axis=1))[:len(by)])
    side, conv = shard["side"].to_numpy(), shard["conv_id"].to_numpy()

    order, shared = sorted_by_turns(codes, starts, sizes, np.lexsort((conv, side)))
    side, conv, sizes, starts = side[order], conv[order], sizes[order], starts[order]
    own = side == 0
    keys = {s: prefix_keys(turns[starts[i]:starts[i] + sizes[i]]) for s in (-1, 1) for i in np.flatnonzero(side == s)}
    # A node is a leaf if its last conversation ends there. What is counted once lies at a node's first or last row.
    leaves = (own & (np.append(shared[1:], -1) < sizes)).astype(np.int64)
    saved, begun = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    number = int(shard["shard"][0].as_py())

    found, below = [], None
    for depth in range(int(sizes.max()), -1, -1):
        rows = np.flatnonzero(sizes >= depth)
        at = np.flatnonzero(shared[rows] < depth) if depth else np.zeros(1, np.int64)
        first = rows[at]
        n_convs = np.add.reduceat(own[rows].astype(np.int64), at)
        if depth:
            saved[first] += (n_convs - own[first]) * length[starts[first] + depth - 1]
        smallest = np.minimum.reduceat(np.where(own[rows], conv[rows], np.iinfo(np.int64).max), at)
        before, after = (np.logical_or.reduceat(side[rows] == s, at) for s in (-1, 1))
        key = [keys[-1][depth] if b else keys[1][depth] if a else None for b, a in zip(before, after)]
        if below is not None:
            parent = np.searchsorted(first, below["first"], side="right") - 1
            below["parent_key"] = [key[i] for i in parent]
            below["parent"] = smallest[parent]
        ends = [""] * len(at)
        last = own[rows] & (sizes[rows] == depth)
        node = np.searchsorted(at, np.flatnonzero(last), side="right") - 1
        cuts = np.flatnonzero(np.diff(node, prepend=-1))
        for i, ids in zip(node[cuts], np.split(conv[rows[last]], cuts[1:])):
            ends[i] = ",".join(map(str, ids.tolist()))
        below = {"first": first, "depth": depth, "conv_id": smallest, "n_convs": n_convs, "key": key, "ends": ends,
                 "n_children": np.add.reduceat(begun[rows], at), "n_leaves": np.add.reduceat(leaves[rows], at),
                 "saved_tokens": np.add.reduceat(saved[rows], at), "parent": None, "parent_key": [None] * len(at)}
        begun[:] = 0
        begun[first] = own[first]
        found.append(below)
    return pa.concat_tables([node_table(nodes, number) for nodes in found])


def node_table(nodes: dict, shard: int) -> pa.Table:
    """The nodes of one depth that hold a conversation of the shard."""
    size = len(nodes["conv_id"])
    whole = np.array([key is None for key in nodes["key"]])
    nothing = hashlib.sha256().hexdigest()
    ends = [(hashlib.sha256(e.encode()).hexdigest() if e else nothing) if w else e for e, w in zip(nodes["ends"], whole)]
    known = np.array([key is None for key in nodes["parent_key"]]) & (nodes["parent"] is not None)
    parent = nodes["parent"] if nodes["parent"] is not None else np.zeros(size, np.int64)
    return pa.table({
        "conv_id": nodes["conv_id"], "depth": np.full(size, nodes["depth"], np.int64), "parent_conv_id": pa.array(parent, mask=~known),
        **{name: nodes[name] for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")},
        "ends": pa.array(ends, pa.string()), "shard": pa.array(np.full(size, shard), pa.int32()),
        "key": pa.array(nodes["key"], pa.binary()), "parent_key": pa.array(nodes["parent_key"], pa.binary()),
    }).filter(pa.array(nodes["n_convs"] > 0))


def joined_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put together the parts of each node, which follow one another in order of their shards."""
    node, ends = None, None

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends": ends.hexdigest()}], schema=schema)

    for batch in batches:
        schema = batch.schema
        for part in batch.to_pylist():
            if node and node["key"] == part["key"]:
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += part[name]
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
            else:
                if node:
                    yield closed()
                node, ends, listed = part, hashlib.sha256(), False
            if part["ends"]:
                ends.update((("," if listed else "") + part["ends"]).encode())
                listed = True
    if node:
        yield closed()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the prefix trie of ``conv_id, turns``, where ``turns`` is an array of ``role, text``.

    - ``conv_id``: the smallest of the conversations that start with the node's turns; ``parent_conv_id`` is its parent's;
    - ``depth``: its turns; ``n_convs``: its conversations; ``n_children``: its children;
    - ``n_leaves``: childless nodes in its subtree, itself included;
    - ``saved_tokens``: characters of turns that need no second encoding if each node of the subtree is encoded once;
    - ``ends_sha256``: hash of the ids of the conversations that end at the node, ascending and joined by commas.

    A null role or text counts as empty, and null ``turns`` as none. Repeated rows count each time. Without
    conversations there are no nodes. One conversation is one row, so it has to fit into a task.
    """
    spark = conversations.sparkSession
    role, text = (lambda t, name=name: F.coalesce(t[name], F.lit("")) for name in ("role", "text"))
    path = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        F.xxhash64(role(t), text(t)).alias("high"), F.xxhash64(text(t), F.lit("|"), role(t)).alias("low"), F.length(text(t)).cast("long").alias("length")))
    paths = written(conversations.select(F.col("conv_id").cast("long"), path.alias("path")))
    turns = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // SHARD_TURNS + 1)
    rows = written(paths.repartitionByRange(shards, "path", "conv_id").select(F.spark_partition_id().alias("shard"), F.lit(0).alias("side"), "conv_id", "path"))

    # One row for each shard, so this window stays small.
    edges = rows.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    by_shard = Window.orderBy("shard")
    edges = edges.select("shard", F.lag("last").over(by_shard).alias("before"), F.lead("first").over(by_shard).alias("after"))
    neighbours = edges.selectExpr("shard", "stack(2, -1, before, 1, after) as (side, path)").where("path is not null")
    nodes = written(rows.union(neighbours.select("shard", "side", F.lit(0).cast("long"), "path"))
                    .groupBy("shard").applyInArrow(shard_nodes, NODES))

    parts = nodes.where("key is not null")
    across = written(parts.repartition("key").sortWithinPartitions("key", "shard").mapInArrow(joined_parts, NODES))
    all_nodes = nodes.where("key is null").union(across)
    parents = across.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_across"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256")]
    return (all_nodes.where("parent_key is null").select(columns)
            .union(all_nodes.join(parents, "parent_key").withColumn("parent_conv_id", F.col("parent_across")).select(columns)))
