"""Shared openings of conversations, by a trie of their turns in balanced parentheses.

Conversations sorted by the digests of their turns stand in the order in which a walk through the trie
meets them. Each batch of this order is a shard, whose part of the trie is written as parentheses: one
opens where the walk enters a node and closes where it leaves it. The excess of open over closed ones is
kept with the minimum of each block, so the closing parenthesis of every node is found by skipping
blocks. It bounds the node's subtree, and differences of cumulative arrays between both ends count
members, leaves and savings. Only the nodes on the border path of two shards lie in several of them;
their parts add up and are merged by key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickledger.session import checkpoint_root
from clickledger.sources.tables import save_table

STEP = 16  # bytes of a turn's digest
BLOCK = 64
_PARTS = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, first_end long, ends string")
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def shared_depth(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    at, end = 0, min(len(a), len(b))
    while at < end and a[at:at + STEP] == b[at:at + STEP]:
        at += STEP
    return at // STEP


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each open parenthesis closes: the first later place with a smaller excess."""
    blocks = -(-len(excess) // BLOCK)
    padded = np.full(blocks * BLOCK, excess[-1] - 1)
    padded[:len(excess)] = excess
    padded = padded.reshape(blocks, BLOCK)
    # A level holds the minimum of every two entries of the level before.
    levels = [padded.min(axis=1)]
    while len(levels[-1]) > 1:
        low = np.append(levels[-1], levels[-1][-1:]) if len(levels[-1]) % 2 else levels[-1]
        levels.append(low.reshape(-1, 2).min(axis=1))
    closes = np.empty(len(opens), np.int64)
    for start in range(0, len(opens), 4096):
        at = opens[start:start + 4096]
        own, below = at // BLOCK, excess[at][:, None]
        later = (padded[own] < below) & (np.arange(BLOCK) > (at % BLOCK)[:, None])
        found = later.any(axis=1)
        # Elsewhere: climb until a later neighbour falls below, then descend to its first such block.
        block, level = own.copy(), np.full(len(at), -1)
        far = ~found
        for i, low in enumerate(levels):
            beside = block + 1
            hit = far & (level < 0) & (block % 2 == 0) & (beside < len(low))
            hit[hit] = low[beside[hit]] < below[hit, 0]
            level[hit], block[hit] = i, beside[hit]
            rises = far & (level < 0)
            block[rises] //= 2
        for i in range(len(levels) - 1, 0, -1):
            down = far & (level == i)
            left = block[down] * 2
            block[down] = left + (levels[i - 1][left] >= below[down, 0])
            level[down] = i - 1
        later[far] = padded[block[far]] < below[far]
        closes[start:start + 4096] = block * BLOCK + later.argmax(axis=1)
    return closes


def _least(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The minimum of each non-empty range of ``values``."""
    table = [values]
    while 2 << len(table) - 1 <= len(values):
        half = 1 << len(table) - 1
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    power = np.frexp(ends - starts)[1] - 1
    out = np.empty(len(starts), values.dtype)
    for i in np.unique(power):
        some = power == i
        out[some] = np.minimum(table[i][starts[some]], table[i][ends[some] - (1 << i)])
    return out


def _keys(path: bytes, depth: int) -> list[bytes]:
    """Keys of the first nodes on a path, from the root to ``depth``."""
    running = hashlib.md5(usedforsecurity=False)
    keys = [running.digest()]
    for at in range(0, depth * STEP, STEP):
        running.update(path[at:at + STEP])
        keys.append(running.digest())
    return keys[:depth + 1]


def shard_nodes(ids: np.ndarray, paths: list[bytes], sizes: list[np.ndarray], before: int,
                after: int) -> dict[str, list]:
    """Every node of the conversations of one shard, sorted by path and id, as columns of parts.

    The first ``before`` levels of its first path also lie in the shard before, and the first ``after``
    levels of its last path in the one after it (-1: not even the root).
    """
    lengths = np.array([len(p) // STEP for p in paths])
    common = np.array([0] + [shared_depth(a, b) for a, b in zip(paths, paths[1:])])
    turns = np.empty((len(paths), 2), np.int64)
    turns[:, 0], turns[:, 1] = np.r_[0, lengths[:-1]] - common, lengths - common
    signs = np.tile([-1, 1], len(paths))
    brackets = np.r_[1, np.repeat(signs, turns.ravel()), np.full(lengths[-1] + 1, -1)]
    ends_at = np.cumsum(turns.sum(axis=1))

    opens = np.flatnonzero(brackets == 1)
    excess = np.cumsum(brackets)
    closes = find_close(excess, opens)
    depth, count = excess[opens] - 1, len(opens)
    parent, node = np.arange(count) - 1, 1
    way = np.zeros(lengths.max() + 1, np.int64)
    for shared, length in zip(common, lengths):
        if length > shared:
            parent[node] = way[shared]
            way[shared + 1:length + 1] = np.arange(node, node + length - shared)
            node += length - shared

    earlier, later = np.arange(count) <= before, np.zeros(count, bool)
    later[way[:after + 1]] = True
    code_points = np.concatenate([[0], *[s[c:] for s, c in zip(sizes, common)]]).astype(np.int64)

    def inside(at: np.ndarray, weights: np.ndarray | int) -> np.ndarray:
        """Sum of the weights placed between each node's parentheses."""
        placed = np.zeros(len(brackets) + 1, np.int64)
        np.add.at(placed, at + 1, weights)
        total = np.cumsum(placed)
        return total[closes] - total[opens]

    members = inside(ends_at, 1)
    first = np.searchsorted(ends_at, opens)
    conv = _least(ids, first, first + members)
    leaf = (brackets[opens + 1] == -1) & ~later
    saved = inside(opens, code_points * (members - ~earlier))
    children = np.bincount(parent[1:][~earlier[1:]], minlength=count)

    ending = np.bincount(np.searchsorted(opens, ends_at, "right") - 1, minlength=count)
    keys: list[bytes | None] = [None] * count
    for path, nodes in ((paths[0], np.arange(before + 1)), (paths[-1], way[:after + 1])):
        for n, key in zip(nodes, _keys(path, len(nodes) - 1) if len(nodes) else ()):
            keys[n] = key
    ends = [",".join(map(str, ids[f:f + n])) for f, n in zip(first, ending)]
    return {
        "key": keys, "parent_key": [None] + [keys[p] for p in parent[1:]], "depth": depth, "conv_id": conv,
        "parent_conv_id": [None] + [conv[p] if keys[p] is None else None for p in parent[1:]],
        "n_convs": members, "n_children": children, "n_leaves": inside(opens[leaf], 1), "saved_tokens": saved,
        "first_end": [ids[f] if n else None for f, n in zip(first, ending)],
        "ends": [hashlib.sha256(e.encode()).hexdigest() if k is None else e for k, e in zip(keys, ends)]}


def _builder(borders: dict[int, tuple[int, int]]):
    """Makes the shards of each partition, which shares ``borders`` with the ones before and after."""
    schema = to_arrow_schema(StructType.fromDDL(_PARTS))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before, border = None, -1, (-1, -1)

        def nodes(after: int) -> pa.RecordBatch:
            ids, paths, sizes = held
            return pa.RecordBatch.from_pydict(shard_nodes(ids, paths, sizes, before, after), schema)

        for batch in batches:
            if not batch.num_rows:
                continue
            paths = batch.column(1).to_pylist()
            if held is None:
                border = borders[batch.column(3)[0].as_py()]
                before = border[0]
            else:
                shared = shared_depth(held[1][-1], paths[0])
                yield nodes(shared)
                before = shared
            held = (batch.column(0).to_numpy(), paths,
                    [np.array(s, np.int64) for s in batch.column(2).to_pylist()])
        if held is not None:
            yield nodes(border[1])

    return build


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each key's ids, which arrive in order and in pieces."""
    current, running = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": [current], "ends": [running.hexdigest()]})

    for batch in batches:
        for key, ends in zip(batch.column(0), batch.column(1)):
            if key.as_py() != current:
                if running:
                    yield done()
                current, running = key.as_py(), hashlib.sha256()
            else:
                running.update(b",")
            running.update(ends.as_py().encode())
    if running:
        yield done()


def _paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path, sizes): the digests of a conversation's turns in order, and their code points."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    listed = (turns.where("conv_id is not null")
              .select("conv_id", F.struct(F.col("turn"), role.alias("role"), digest.alias("digest"),
                                          F.length(text).alias("size")).alias("x"))
              .groupBy("conv_id").agg(F.sort_array(F.collect_list("x")).alias("x")))
    return listed.select("conv_id", F.unhex(F.array_join("x.digest", "")).alias("path"), F.col("x.size").alias("sizes"))


def prefix_savings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    An opening is the sequence of the first turns of a conversation, from none (the root, which all share)
    to all. Returns one row per opening: ``conv_id`` (smallest conversation that starts with it), ``depth``
    (its turns), ``parent_conv_id`` (``conv_id`` of the opening one turn shorter; null for the root),
    ``n_convs`` (conversations that start with it), ``n_children`` (openings one turn longer), ``n_leaves``
    (openings that no conversation continues, from this one on), ``saved_tokens`` (code points that needn't
    be processed again if shared turns are processed once, from this opening on) and ``ends_sha256`` (of the
    ids of the conversations that end here, in ascending order and joined by commas).

    ``conversations`` (``conv_id``) may name conversations without any turn, which count for the root.
    A null role or text is empty. Turns are ordered by ``turn``, null first, then by role and a digest of
    the text; repeated rows are turns of their own. Rows without a ``conv_id`` are left out, other columns
    are ignored, and without conversations the result is empty. A task holds a conversation as 16 bytes and
    a number per turn.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    paths = _paths(turns)
    if conversations is not None:
        paths = (conversations.where("conv_id is not null").select("conv_id").distinct().join(paths, "conv_id", "left")
                 .select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"),
                         F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes")))
    # A checkpoint fixes the partitions and their order.
    walk = paths.orderBy("path", "conv_id").checkpoint().withColumn("shard", F.spark_partition_id())
    ends = walk.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard")
    borders, previous = {}, None
    for row in ends.toLocalIterator():
        shared = shared_depth(previous["last"], row["first"]) if previous else -1
        if previous:
            borders[previous["shard"]] = (borders[previous["shard"]][0], shared)
        borders[row["shard"]], previous = (shared, -1), row

    parts = save_table(walk.mapInArrow(_builder(borders), _PARTS), "trie_nodes")
    whole, split = parts.where("key is null"), parts.where("key is not null")
    hashed = (split.where("first_end is not null").select("key", "ends", "first_end")
              .repartition("key").sortWithinPartitions("key", "first_end").select("key", "ends")
              .mapInArrow(_hash_ends, "key binary, ends string"))
    merged = save_table(
        split.groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"),
                                 F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])
        .join(hashed, "key", "left")
        .withColumn("ends", F.coalesce("ends", F.lit(hashlib.sha256().hexdigest()))), "trie_borders")

    kept = ["parent_key", "depth", "conv_id", *SUMS, "ends"]
    below = (whole.where("parent_key is not null").select(kept).union(merged.select(kept))
             .join(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")),
                   "parent_key", "left"))
    result = ["conv_id", "depth", "parent_conv_id", *SUMS, F.col("ends").alias("ends_sha256")]
    return whole.where("parent_key is null").select(result).union(below.select(result))
