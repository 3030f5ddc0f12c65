"""A prefix tree over conversations, built from locally sorted shards.

Every conversation is a path of turns, and equal beginnings are one node of the tree.
Paths are cut into ranges at *splitters* drawn from a sample of the paths.  In sorted order
the conversations below a node are neighbours, so a node lies whole inside one shard unless
it is on the path of a splitter.

1. The tree of all splitter paths, the *skeleton*, is broadcast.
2. Each shard is read once in sorted order with the open path on a stack.  It finishes every
   node outside the skeleton and leaves partial figures for those in it.
3. The partial figures of a skeleton node are reduced to one row, and sums over subtrees are
   carried up the skeleton.

Conversation ids take part in the sort, so copies of one conversation may lie in several shards,
however many there are.  The skeleton's size follows the number of shards and not their content.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens.session import written

#: Characters of one turn in a path: a 128-bit digest of its role and text.
WIDTH = 32
#: Turns that one shard should hold, and sampled paths for each shard (a million at most).
SHARD_TURNS, SAMPLED, MAX_SAMPLED = 500_000, 20, 1_000_000
OUT_ROWS = 20_000

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
WALKED = NODE + ", node int, parent_node int, size long, ends string, shard int"
NAMES = [column.split()[0] for column in WALKED.split(", ")]


def turn_paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, sizes): each conversation's turns in order, as digests and as UTF-8 text sizes.

    Turns are ordered by number (null first), then by role and text, so that copies of a
    number have a fixed order.  A null role or text counts as empty; rows without a
    conversation are left out.  A conversation's digests, not its texts, must fit into one row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256), 1, WIDTH)
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), role, text)
    numbered = conversations.where("conv_id is not null").select(
        "conv_id", F.row_number().over(order).alias("at"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    turns = F.array_sort(F.collect_list(F.struct("at", "digest", "size")))
    return written(numbered.groupBy("conv_id").agg(turns.alias("turns")).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.array_join("turns.digest", "").alias("path"),
        F.col("turns.size").alias("sizes")), "conversation-turns")


def with_shared_heads(paths: DataFrame, head: Column, first: Column, longest: int) -> DataFrame:
    """Paths whose first `head` turns are replaced by those of the conversation `first`.

    `head` is at most `longest`.  All turns of `first` are taken if it has fewer, none if it is absent.
    """
    wanted = paths.withColumns({"first": first, "head": head})
    heads = paths.select(F.col("conv_id").alias("first"), F.substring("path", 1, longest * WIDTH).alias("head_path"),
                         F.slice("sizes", 1, longest).alias("head_sizes"))
    joined = wanted.join(heads, "first", "left")
    letters = F.col("head") * WIDTH
    taken = F.coalesce(F.substring(F.col("head_path"), F.lit(1), letters), F.lit(""))
    rest = F.substring(F.col("path"), letters + 1, F.length("path"))
    sizes = F.concat(F.coalesce(F.slice("head_sizes", F.lit(1), F.col("head")), F.array().cast("array<long>")),
                     F.slice("sizes", F.col("head") + 1, F.greatest(F.size("sizes"), F.lit(1))))
    return joined.select("conv_id", F.concat(taken, rest).alias("path"), sizes.alias("sizes"))


@dataclass
class Skeleton:
    """The tree of all splitter paths; node 0 is the root, and parents come before children."""

    splitters: list[tuple[str, int]]
    children: dict[tuple[int, str], int] = field(default_factory=dict)
    parents: list[int] = field(default_factory=lambda: [-1])

    def __post_init__(self) -> None:
        for path, _ in self.splitters:
            node = 0
            for at in range(0, len(path), WIDTH):
                step = (node, path[at:at + WIDTH])
                if step not in self.children:
                    self.children[step] = len(self.parents)
                    self.parents.append(node)
                node = self.children[step]


def choose_splitters(paths: DataFrame, shards: int) -> list[tuple[str, int]]:
    """Up to `shards` - 1 sorted (path, conv_id) that cut the conversations into ranges of
    like size, from a sample of `SAMPLED` conversations for each shard."""
    if shards < 2:
        return []
    sample = paths.select("path", "conv_id").orderBy(F.xxhash64("conv_id"), "conv_id").limit(min(MAX_SAMPLED, shards * SAMPLED))
    rows = sorted((r.path, r.conv_id) for r in sample.collect())
    return sorted({rows[len(rows) * i // shards] for i in range(1, shards)}) if rows else []


def _deal(shared: Broadcast):
    """Add the number of the shard whose range holds a path."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = shared.value.splitters
        for batch in batches:
            keys = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True)
            yield batch.append_column("shard", pa.array([bisect_right(cuts, key) for key in keys], pa.int32()))

    return run


class _Open:
    """A node on the open path: figures of its finished children and of conversations that end here."""

    __slots__ = ("turn", "node", "size", "first", "convs", "kids", "leaves", "saved", "ends", "rows")

    def __init__(self, turn: str, node: int | None, size: int) -> None:
        self.turn, self.node, self.size, self.first = turn, node, size, None
        self.convs = self.kids = self.leaves = self.saved = 0
        self.ends, self.rows = [], []

    def add(self, first: int, convs: int) -> None:
        self.first = first if self.first is None else min(first, self.first)
        self.convs += convs


def _walk(shared: Broadcast):
    """Finish the nodes of each shard from its conversations in sorted order.  Only the open
    path and the finished children of its nodes are held."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, path, shard, out = shared.value.children, [], None, []

        def close() -> None:
            one, depth = path.pop(), len(path)
            ends = ",".join(map(str, one.ends))
            for row in one.rows:
                row[2] = one.first
            out.extend(one.rows)
            if one.node is not None:  # a part of a skeleton node
                out.append([one.first, depth, None, one.convs, one.kids, one.leaves, one.saved, None,
                            one.node, None, one.size, ends, shard])
            else:
                saved, leaves = one.saved + (one.convs - 1) * one.size, one.leaves if one.kids else 1
                row = [one.first, depth, None, one.convs, one.kids, leaves, saved,
                       hashlib.sha256(ends.encode()).hexdigest(), None, path[-1].node, None, None, None]
                above = path[-1]
                above.kids, above.leaves, above.saved = above.kids + 1, above.leaves + leaves, above.saved + saved
                (out if above.node is not None else above.rows).append(row)
            if path:
                path[-1].add(one.first, one.convs)

        for batch in batches:
            for number, conv, turns, sizes in zip(*(batch[c].to_pylist() for c in ("shard", "conv_id", "path", "sizes")), strict=True):
                same = 0
                if number == shard:
                    while same < min(len(sizes), len(path) - 1) and path[same + 1].turn == turns[same * WIDTH:(same + 1) * WIDTH]:
                        same += 1
                while len(path) > (same + 1 if number == shard else 0):
                    close()
                if number != shard:
                    shard, path = number, [_Open("", 0, 0)]
                for at in range(same, len(sizes)):
                    turn, above = turns[at * WIDTH:(at + 1) * WIDTH], path[-1].node
                    path.append(_Open(turn, None if above is None else steps.get((above, turn)), sizes[at]))
                path[-1].add(conv, 1)
                path[-1].ends.append(conv)
                while len(out) >= OUT_ROWS:
                    yield _batch(out[:OUT_ROWS])
                    del out[:OUT_ROWS]
        while path:
            close()
        yield _batch(out)

    return run


def _batch(rows: list[list]) -> pa.RecordBatch:
    types = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[column.split()[1]] for column in WALKED.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in types]
    return pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, types, strict=True)], NAMES)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each skeleton node's ends, from its parts in the order of their shards."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for number, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if number == node:
                digest.update(b",")
            else:
                done += [(node, digest.hexdigest())] if node is not None else []
                node, digest = number, hashlib.sha256()
            digest.update(ends.encode())
        yield pa.record_batch({"node": pa.array([n for n, _ in done], pa.int32()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if node is not None:
        yield pa.record_batch({"node": pa.array([node], pa.int32()), "ends_sha256": [digest.hexdigest()]})


def _skeleton_rows(parts: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """Complete figures of the skeleton's nodes: one reduced row each, then sums from the leaves up."""
    sums = {r.node: r for r in parts.groupBy("node").agg(
        F.min("conv_id").alias("first"), F.max("depth").alias("depth"), F.max("size").alias("size"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))).collect()}
    total = {n: [r.n_children, r.n_leaves, r.saved_tokens + (r.n_convs - 1) * r.size] for n, r in sums.items()}
    for node in sorted(total, reverse=True):
        kids, leaves, saved = total[node]
        total[node][1] = leaves = leaves if kids else 1
        above = total.get(skeleton.parents[node])
        if above:
            above[0], above[1], above[2] = above[0] + 1, above[1] + leaves, above[2] + saved
    return [(n, r.first, r.depth, sums[skeleton.parents[n]].first if n else None, r.n_convs, *total[n]) for n, r in sums.items()]


def prefix_tree(paths: DataFrame, shards: int | None = None) -> DataFrame:
    """The prefix tree of conversations (conv_id, path, sizes), as `turn_paths` gives them.

    Returns one row for each node; no conversations give no rows, and one without turns ends
    at the root.  `conv_id` is the smallest conversation that starts with the node's turns,
    `depth` their number, `parent_conv_id` the parent's conv_id (null at the root), `n_convs`
    the conversations that start with them, `n_children` and `n_leaves` the children and the
    childless nodes of the subtree, `saved_tokens` the bytes that sharing the subtree's turns
    saves, and `ends_sha256` the digest of the ids that end here, in order and comma-joined.
    """
    spark = paths.sparkSession
    paths = written(paths, "conversation-paths")
    if shards is None:
        turns = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
        shards = max(spark.sparkContext.defaultParallelism, math.ceil(turns / SHARD_TURNS))
    skeleton = Skeleton(choose_splitters(paths, shards))
    shared = spark.sparkContext.broadcast(skeleton)
    nodes = written(paths.mapInArrow(_deal(shared), "conv_id long, path string, sizes array<long>, shard int")
                    .repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
                    .mapInArrow(_walk(shared), WALKED), "conversation-nodes")

    parts = nodes.where("node is not null")
    rows = _skeleton_rows(parts, skeleton)
    above = spark.createDataFrame(rows, "node int, conv_id long, depth long, parent_conv_id long, n_convs long, "
                                        "n_children long, n_leaves long, saved_tokens long")
    ends = (parts.where("ends <> ''").select("node", "shard", "ends").repartition("node")
            .sortWithinPartitions("node", "shard").mapInArrow(_digest_ends, "node int, ends_sha256 string"))
    names = NAMES[:8]
    top = above.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    # The skeleton is as small as its splitters' paths, so this side may be broadcast.
    parents = F.broadcast(above.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("above")))
    local = nodes.where("node is null").join(parents, "parent_node", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return top.select(*names).unionByName(local.select(*names))
