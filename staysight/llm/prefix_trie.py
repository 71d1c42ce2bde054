"""A trie of conversations by their common beginnings.

Conversations that start with the same turns share the work of reading them. Every distinct sequence of first
turns is a node; the trie tells how many conversations go through it and how many bytes its subtree saves.

A conversation becomes a path of fixed-size entries, one per turn. The distinct paths are sorted over all tasks and
cut into shards. Each shard writes its part of the trie as balanced parentheses in preorder: a node opens before its
subtree and closes after it. Blocks of this sequence keep their least excess of open parentheses, which leads from an
opening to its closing one. The two delimit a subtree; leaves and savings in it are differences of running sums.
Only nodes on a shard's first or last path can also occur in another shard. These spines are added up afterwards,
less what both sides of a cut have counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.llm.workspace import stored

ENTRY = 20  # bytes of a turn in a path: 16 of its digest, then its text's length
SHARD_TURNS = 400_000
EMPTY_SHA256 = hashlib.sha256().hexdigest()
NODE = ("shard bigint, node int, depth int, key binary, parent_key binary, parent_node int, conv_id bigint, "
        "parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
        "ends_sha256 string, first_path binary, last_path binary")


def turn_entry(role: Column, text: Column) -> Column:
    """Equal for equal turns only; ends in the text's number of bytes."""
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.unhex(F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0")))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path) from rows (conv_id, turn, entry); the turns of a conversation stream by one after another."""

    def join_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, entries = None, []
        for batch in batches:
            done = []
            for conv_id, rows in groupby(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), itemgetter(0)):
                if conv_id != open_id:
                    done.append((open_id, b"".join(entries)))
                    open_id, entries = conv_id, []
                entries.extend(entry for _, entry in rows)
            yield paths(done)
        yield paths([(open_id, b"".join(entries))])

    def paths(done: list[tuple]) -> pa.RecordBatch:
        done = [row for row in done if row[0] is not None]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in done], pa.int64()), pa.array([r[1] for r in done], pa.binary())],
                                          names=["conv_id", "path"])

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "entry").select("conv_id", "entry")
            .mapInArrow(join_turns, "conv_id bigint, path binary"))


def member_digests(members: DataFrame) -> DataFrame:
    """(end, ends_sha256) from rows (end, conv_id): the SHA-256 of each group's ids, ascending and joined by commas.

    The ids are sorted and joined on all tasks; only the joined pieces of a large group meet in one, where they are
    hashed as they stream by.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = [(end, [r[1] for r in rows]) for end, rows in
                      groupby(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), itemgetter(0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in pieces], pa.binary()), pa.array([p[1][0] for p in pieces], pa.int64()),
                 pa.array([",".join(map(str, p[1])) for p in pieces], pa.string())], names=["end", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_end, sha = None, None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                              names=["end", "ends_sha256"])

        for batch in batches:
            done = []
            for end, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if end == open_end:
                    sha.update(b"," + ids.encode())
                    continue
                if sha:
                    done.append((open_end, sha.hexdigest()))
                open_end, sha = end, hashlib.sha256(ids.encode())
            yield rows(done)
        yield rows([(open_end, sha.hexdigest())] if sha else [])

    pieces = members.repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id").mapInArrow(
        join_ids, "end binary, first bigint, ids string")
    return (pieces.repartition("end").sortWithinPartitions("end", "first").select("end", "ids")
            .mapInArrow(digest, "end binary, ends_sha256 string"))


def find_closing(excess: np.ndarray, openings: np.ndarray) -> np.ndarray:
    """Where each opening parenthesis closes: the next place with less excess than the opening has.

    ``least`` holds the least excess of blocks of 1, 2, 4, ... places. The search passes over whole blocks to the
    right until one goes low enough, then narrows that one down.
    """
    size = 1 << (len(excess) - 1).bit_length()
    least = np.full(2 * size, len(excess), np.int32)
    least[size:size + len(excess)] = excess
    level = size
    while level > 1:
        least[level // 2:level] = np.minimum(least[level:2 * level:2], least[level + 1:2 * level:2])
        level //= 2
    block, target, searching = size + openings, excess[openings] - 1, np.arange(len(openings))
    while len(searching):
        after = block[searching] + 1
        after //= after & -after  # the largest block that starts there
        block[searching] = after
        searching = searching[least[after] > target[searching]]
    while len(outer := np.flatnonzero(block < size)):
        half = 2 * block[outer]
        block[outer] = half + (least[half] > target[outer])
    return block - size


def least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of values[first..last] for each pair, from the minima of two overlapping windows."""
    found, level = np.empty(len(first), values.dtype), np.frexp(last - first + 1)[1] - 1
    for power in range(level.max() + 1):
        at, width = np.flatnonzero(level == power), 1 << power
        found[at] = np.minimum(values[first[at]], values[last[at] - width + 1])
        values = np.minimum(values[:-width], values[width:])
    return found


def common_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths have in common at the start."""
    turns = min(len(one), len(other)) // ENTRY
    a, b = (np.frombuffer(x, np.uint8, turns * ENTRY).reshape(-1, ENTRY) for x in (one, other))
    differ = (a != b).any(axis=1)
    return int(differ.argmax()) if differ.any() else turns


def text_bytes(path: bytes) -> np.ndarray:
    """The number of bytes of each turn's text."""
    return np.frombuffer(path, ">u4").reshape(-1, ENTRY // 4)[:, -1].astype(np.int64)


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest for each node on the path, the root's first."""
    sha = hashlib.sha256()
    keys = [sha.digest()]
    for start in range(0, len(path), ENTRY):
        sha.update(path[start:start + ENTRY])
        keys.append(sha.digest())
    return keys


def shard_trie(shard: int, paths: list[bytes], copies: np.ndarray, first_ids: np.ndarray, ends: list[str]) -> pa.RecordBatch:
    """The nodes of sorted, distinct paths, as far as this shard knows them.

    ``copies`` conversations with the smallest id ``first_ids`` follow each path. Nodes that may occur in other shards
    have a ``key``, and nodes below such a one have its number as ``parent_node``.
    """
    turns = np.array([len(path) // ENTRY for path in paths])
    of = np.repeat(np.arange(len(paths)), turns)
    place = np.arange(len(of)) - (np.cumsum(turns) - turns)[of]
    entries = np.frombuffer(b"".join(paths), ">u4").reshape(-1, ENTRY // 4)
    # Compare each entry with the one at the same depth of the path before.
    same = (of > 0) & (place < turns[of - 1])
    at = np.flatnonzero(same)
    same[at] = (entries[at] == entries[at - turns[of[at] - 1]]).all(axis=1)
    shared = turns.copy()
    np.minimum.at(shared, of[~same], place[~same])
    new = place >= shared[of]
    depth = np.r_[0, place[new] + 1]
    size, nodes = np.r_[0, entries[new, -1].astype(np.int64)], np.arange(len(depth))
    end_node = np.cumsum(turns - shared)

    # Before a path's own nodes open, those that only the path before has close.
    closed = np.cumsum(np.r_[0, turns[:-1]] - np.r_[0, shared[1:]])
    openings = nodes + np.r_[0, closed[of[new]]]
    steps = np.full(2 * len(nodes), -1, np.int8)
    steps[openings] = 1
    excess = np.cumsum(steps, dtype=np.int32)
    closings = find_closing(excess, openings)
    last = (closings + 1 + excess[closings]) // 2 - 1  # the last node that opened before the closing

    leaf_pairs = np.cumsum(np.r_[0, (steps[:-1] == 1) & (steps[1:] == -1)])
    members, smallest = np.zeros(len(nodes), np.int64), np.full(len(nodes), np.iinfo(np.int64).max)
    members[end_node], smallest[end_node] = copies, first_ids
    before = np.r_[0, np.cumsum(members)]
    n_convs = before[last + 1] - before[nodes]
    saved = np.r_[0, np.cumsum((n_convs - 1) * size)]
    first_id = least_between(smallest, nodes, last)

    # The parent is the last node before that is one level higher.
    by_depth = np.argsort(depth, kind="stable")
    order = depth[by_depth] * len(nodes) + by_depth
    parent = by_depth[np.searchsorted(order, (depth - 1) * len(nodes) + nodes)[1:] - 1]

    keys = np.full(len(nodes), None, object)
    keys[last == len(nodes) - 1] = prefix_keys(paths[-1])
    keys[:turns[0] + 1] = prefix_keys(paths[0])
    on_spine = np.array([key is not None for key in keys])
    parent_keys = np.r_[[None], keys[parent]]
    digests = np.full(len(nodes), None, object)
    digests[end_node] = ends
    edges = [None] * (len(nodes) - 1)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(nodes), shard)), pa.array(nodes, pa.int32()), pa.array(depth, pa.int32()), pa.array(keys, pa.binary()),
        pa.array(np.where(on_spine, parent_keys, None), pa.binary()),
        pa.array(np.r_[0, parent], pa.int32(), mask=np.r_[True, ~on_spine[parent]] | on_spine), pa.array(first_id),
        pa.array(np.r_[0, first_id[parent]], mask=nodes == 0), pa.array(n_convs),
        pa.array(np.bincount(parent, minlength=len(nodes))),
        pa.array(leaf_pairs[closings] - leaf_pairs[openings]), pa.array(saved[last + 1] - saved[nodes]),
        pa.array(digests, pa.string()), pa.array([paths[0], *edges], pa.binary()), pa.array([paths[-1], *edges], pa.binary())],
        names=[column.split()[0] for column in NODE.split(", ")])


def build_shards(paths: DataFrame, shard_turns: int) -> DataFrame:
    """The nodes of each shard of the distinct paths (path, n, first_id, ends_sha256); shards are numbered in order."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, size = TaskContext.get().partitionId() << 32, [], 0

        def built() -> Iterator[pa.RecordBatch]:
            columns = list(zip(*held))
            nodes = shard_trie(shard, list(columns[0]), np.array(columns[1]), np.array(columns[2]), list(columns[3]))
            for start in range(0, nodes.num_rows, 50_000):
                yield nodes.slice(start, 50_000)

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                held.append(row)
                size += len(row[0]) // ENTRY + 1
                if size >= shard_turns:
                    yield from built()
                    shard, held, size = shard + 1, [], 0
        if held:
            yield from built()

    return paths.repartitionByRange("path").sortWithinPartitions("path").select(
        "path", "n", "first_id", "ends_sha256").mapInArrow(build, NODE)


def counted_twice(shards: DataFrame) -> DataFrame:
    """What to add to the spine nodes for each cut between two shards, since both sides count the shared nodes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for last, following in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shared = common_turns(last, following)
                sizes = np.r_[0, text_bytes(last)[:shared]]
                children = np.where(np.arange(shared + 1) < shared, -1, 0)
                leaf = -1 if len(last) == shared * ENTRY else 0  # it goes on in the next shard
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prefix_keys(last[:shared * ENTRY]), pa.binary()), pa.array(children, pa.int64()),
                     pa.array(np.full(shared + 1, leaf), pa.int64()), pa.array(np.cumsum(sizes[::-1])[::-1])],
                    names=["key", "n_children", "n_leaves", "saved_tokens"])

    # One row per shard.
    cuts = shards.where(F.col("first_path").isNotNull()).select(
        "last_path", F.lead("first_path").over(Window.orderBy("shard")).alias("following")).where("following IS NOT NULL")
    return cuts.mapInArrow(compare, "key binary, n_children bigint, n_leaves bigint, saved_tokens bigint")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie over rows (conv_id, turn, role, text).

    Columns: conv_id (the smallest of the conversations through the node), depth, parent_conv_id (its parent's conv_id,
    null for the root), n_convs, n_children, n_leaves, saved_tokens (bytes of text that need no second reading in the
    subtree) and ends_sha256 (of the ids of conversations that end there).

    Turns are ordered by number, null first, then by digest. Null roles and texts are empty, repeated rows are turns of
    their own, and rows without a conv_id are left out. ``conversations`` may name more conversations by conv_id, which
    have no turns and end at the root. Without any conversation there are no nodes. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", turn_entry(role, text).alias("entry"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        rows = rows.unionByName(named.withColumn("entry", F.lit(b"")), allowMissingColumns=True)
    paths = stored(conversation_paths(rows.where("conv_id IS NOT NULL")).withColumn("end", F.unhex(F.sha2("path", 256))), "trie-paths")
    distinct = paths.groupBy("end", "path").agg(F.count("*").alias("n"), F.min("conv_id").alias("first_id"))
    shards = stored(build_shards(distinct.join(member_digests(paths.select("end", "conv_id")), "end"), shard_turns), "trie-shards")

    spine = shards.where("key IS NOT NULL")
    totals = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = stored(spine.unionByName(counted_twice(shards), allowMissingColumns=True).groupBy("key").agg(
        *(F.max(c).alias(c) for c in ("depth", "parent_key", "ends_sha256")), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in totals)), "trie-spines")
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    shared = merged.join(above, "parent_key", "left")
    # A node below a spine takes its parent's final conv_id by the parent's number in the shard.
    parents = spine.select("shard", F.col("node").alias("parent_node"), "key").join(
        merged.select("key", F.col("conv_id").alias("final_id")), "key").drop("key")
    own = shards.where("key IS NULL").join(parents, ["shard", "parent_node"], "left").withColumn(
        "parent_conv_id", F.coalesce("final_id", "parent_conv_id"))
    columns = ["conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", *totals,
               F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")]
    return own.select(*columns).unionByName(shared.select(*columns))
