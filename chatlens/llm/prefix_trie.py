"""The trie of conversations that start alike, with what sharing their beginnings would save.

Each turn becomes an id of 128 bits.  Conversations are sorted across the
cluster by their ids, so that those with a common beginning stand together,
and handled in blocks: a block is a matrix of ids, padded to its longest
conversation.  A node starts where a row differs from the row above in its
own column or one to the left, and sums over the rows from one start to the
next give every figure of all nodes of a depth at once.

Only the paths of a block's first and last conversation can go on in another
block.  A block reports what it knows of these boundary nodes, at most twice
the length of its longest conversation, and the parts are put together
afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.tables import stored

#: A block's matrix has at most this many turns, padding included.
BLOCK_TURNS = 1 << 20
NO_ENDS = hashlib.sha256(b"").hexdigest()
_FIGURES = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = pa.schema([("depth", pa.int64()), *((c, pa.int64()) for c in _FIGURES), ("parent_conv_id", pa.int64()), ("ends", pa.string()),
                   ("key", pa.binary()), ("parent_key", pa.binary()), ("top", pa.binary()), ("size", pa.int64()), ("first_end", pa.int64())])
_NODE_DDL = ("depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, parent_conv_id long, ends string, "
             "key binary, parent_key binary, top binary, size long, first_end long")


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def block_nodes(convs: np.ndarray, lengths: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """All nodes of a block of sorted conversations.

    ``ids`` has two values per turn and ``sizes`` one.  Boundary nodes have a
    ``key``; their figures leave out the boundary nodes themselves, and
    ``ends`` lists ids instead of having a digest.
    """
    n, width = len(convs), int(lengths.max(initial=0))
    inside = np.arange(width) < lengths[:, None]
    turn, size = np.zeros((n, width, 2), np.int64), np.zeros((n, width), np.int64)
    turn[inside], size[inside] = ids.reshape(-1, 2), sizes
    starts = np.ones((n, width), bool)
    starts[1:] = np.logical_or.accumulate((turn[1:] != turn[:-1]).any(axis=2) | (inside[1:] != inside[:-1]), axis=1)

    # Column 0 is the root.  The paths of the first and the last row belong to the boundary.
    starts = np.concatenate([np.arange(n)[:, None] == 0, starts], axis=1)
    inside, size = np.concatenate([np.ones((n, 1), bool), inside], axis=1), np.concatenate([np.zeros((n, 1), np.int64), size], axis=1)
    own = starts & inside
    own[0] = False
    last = n - 1 - np.argmax(starts[::-1], axis=0)  # where the last row's node of each depth starts
    path = np.arange(lengths[-1] + 1)
    own[last[path], path] = False
    # A conversation ends in a leaf if the next row doesn't go on from there.
    leaf = np.append(starts[np.arange(1, n), lengths[:-1]], False)
    leaf[(np.cumsum(starts[:, lengths[0]]) == 1) & (lengths == lengths[0])] = False
    leaf[last[lengths[-1]]:] = False
    # What rows have from a depth on, less one copy for each node that starts there.
    spare = np.cumsum((size * (inside & ~own))[:, ::-1], axis=1)[:, ::-1]

    keys = []
    for row in (0, n - 1):
        digest, chain = hashlib.blake2b(digest_size=16), [b"root"]
        for pair in turn[row, :lengths[row]]:
            digest.update(pair.tobytes())
            chain.append(digest.copy().digest())
        keys.append(chain)
    out, above = [], None
    for depth in range(width + 1):
        at = np.flatnonzero(starts[:, depth])
        used = np.flatnonzero(inside[at, depth])
        least = np.minimum.reduceat(convs, at)
        children = np.add.reduceat(own[:, depth + 1], at, dtype=np.int64) if depth < width else np.zeros(len(at), np.int64)
        columns = [least, np.diff(np.append(at, n)), children, np.add.reduceat(leaf, at, dtype=np.int64), np.add.reduceat(spare[:, depth], at)]
        key, top, parent, parent_key, ends = np.full((5, len(at)), None, object)
        for row, end in ((0, 0), (1, -1)):
            if depth <= lengths[end]:
                key[end], top[end] = keys[row][depth], keys[row][1] if depth else None
        if depth:
            up = np.searchsorted(above[0], at, "right") - 1
            parent_key = above[2][up]
            parent = np.where([k is None for k in parent_key], above[1][up], None)
        ended = np.add.reduceat(lengths == depth, at, dtype=np.int64)
        for k in np.flatnonzero(ended):
            text = _joined(convs[at[k]:at[k] + ended[k]])
            ends[k] = text if key[k] is not None else hashlib.sha256(text.encode()).hexdigest()
        out.append(pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(used), depth)), *(pa.array(c[used]) for c in columns), pa.array(parent[used], pa.int64()),
             pa.array(ends[used], pa.string()), pa.array(key[used], pa.binary()), pa.array(parent_key[used], pa.binary()), pa.array(top[used], pa.binary()),
             pa.array(size[at[used], depth]), pa.array(convs[at[used]])], schema=_NODE))
        above = at, least, key
    return pa.Table.from_batches(out).combine_chunks().to_batches()[0]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, lo = batch.column(2).value_lengths().to_numpy().astype(np.int64), 0
        while lo < batch.num_rows:
            widest = np.maximum.accumulate(lengths[lo:])
            hi = lo + max(1, int(np.searchsorted(widest * np.arange(1, len(widest) + 1), BLOCK_TURNS)))
            part = batch.slice(lo, hi - lo)
            yield block_nodes(part.column(0).to_numpy(), lengths[lo:hi], part.column(1).flatten().to_numpy(), part.column(2).flatten().to_numpy())
            lo = hi


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key of its ordered pieces, whatever their number."""
    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends"])
    key = digest = None
    for batch in batches:
        for name, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name != key:
                if key is not None:
                    yield done()
                key, digest = name, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
    if key is not None:
        yield done()


def _sum_up(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add the boundary nodes below one first turn to those above them, from the deepest upwards."""
    nodes = nodes.sort_values("depth", ascending=False, ignore_index=True)
    place = {k: i for i, k in enumerate(nodes["key"])}
    parent = np.array([place.get(k, -1) for k in nodes["parent_key"]])
    children, leaves, once = nodes["n_children"].to_numpy().copy(), np.zeros(len(nodes), np.int64), nodes["size"].to_numpy().copy()
    for rows in np.split(np.arange(len(nodes)), np.flatnonzero(np.diff(nodes["depth"])) + 1):
        leaves[rows[children[rows] == 0]] = 1
        up = rows[parent[rows] >= 0]
        np.add.at(children, parent[up], 1)
        np.add.at(leaves, parent[up], leaves[up])
        np.add.at(once, parent[up], once[up])
    return nodes.assign(n_children=children, leaves=leaves, once=once)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations.

    ``conversations`` has ``conv_id`` (a whole number) and ``turns``, an array
    of structs with ``role`` and ``text``.  A node of depth ``d`` is a distinct
    sequence of first ``d`` turns, the root (depth 0) the empty one; its members
    are the conversations that start with it.  Returns per node ``conv_id``
    (the least member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself
    included), ``saved_tokens`` (over its subtree, the bytes of each node's last
    text times its members beyond the first) and ``ends_sha256``, a digest of
    the comma-joined ids of conversations that end there.

    Null turns, roles and texts count as empty; rows without ``conv_id`` are
    left out, and rows that share one are conversations of their own.  A
    conversation is a single row and has to fit into memory.  Without
    conversations there is no node.
    """
    turns = F.coalesce("turns", F.expr("cast(array() as array<struct<role: string, text: string>>)"))
    rows = (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns"))
            .select("conv_id",
                    F.expr("flatten(transform(turns, t -> array(xxhash64(coalesce(t.role, ''), 1, coalesce(t.text, '')), "
                           "xxhash64(2, coalesce(t.role, ''), 3, coalesce(t.text, '')))))").alias("ids"),
                    F.expr("transform(turns, t -> cast(octet_length(coalesce(t.text, '')) as long))").alias("sizes")))
    nodes = stored(rows.repartitionByRange("ids", "conv_id").sortWithinPartitions("ids", "conv_id")
                   .select("conv_id", "ids", "sizes").mapInArrow(_blocks, _NODE_DDL), "trie_nodes")

    parts = nodes.where("key is not null")
    ends = (parts.where("ends is not null").select("key", "ends", "first_end").repartition("key").sortWithinPartitions("key", "first_end")
            .select("key", "ends").mapInArrow(_digests, "key binary, ends string"))
    whole = parts.groupBy("key", "depth", "parent_key", "top", "size").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _FIGURES[1:]))
    below = (whole.where("depth > 0").groupBy("top").applyInPandas(
        _sum_up, "key binary, depth long, parent_key binary, top binary, size long, conv_id long, n_convs long, n_children long, "
                 "n_leaves long, saved_tokens long, leaves long, once long"))
    below = stored(below, "trie_boundary")
    # The root takes part of its figures from the boundary nodes of depth 1.
    first = below.where("depth = 1").selectExpr("parent_key as key", "0 as depth", "cast(null as long) as conv_id", "0 as n_convs", "1 as n_children",
                                                "0 as n_leaves", "0 as saved_tokens", "leaves", "once")
    root = (whole.where("depth = 0").withColumns({"leaves": F.lit(0), "once": F.lit(0)}).select(*first.columns).unionByName(first)
            .groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in (*_FIGURES[1:], "leaves", "once")))
            .withColumn("leaves", F.expr("if(n_children = 0, 1, leaves)")).withColumn("parent_key", F.lit(None).cast("binary")))
    edge = stored(below.select(*root.columns).unionByName(root).withColumn("n_leaves", F.expr("n_leaves + leaves")).withColumn("saved_tokens", F.expr("saved_tokens - once"))
                  .join(ends, "key", "left").select("key", "parent_key", "depth", *_FIGURES, "ends"), "trie_edge")

    inner = nodes.where("key is null").select("parent_key", "parent_conv_id", "depth", *_FIGURES, "ends")
    upper = edge.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("upper"))
    every = inner.unionByName(edge.drop("key").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return every.join(upper, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "upper").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
