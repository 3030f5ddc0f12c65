"""The prefix tree against a plain one over made-up conversations."""

import collections
import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from shoplens.llm import prefix_tree, queries

SCHEMA = "conv_id long, turn int, role string, text string, path string, node int"


def _conversations():
    """Made-up turns: shared beginnings, one conversation held very often, copies and nulls."""
    pick, rows = random.Random(5), []
    for conv in range(120):
        if conv in (7, 15):
            continue  # the conversations 16 to 19 have no first member
        texts = ["same", "talk", "here"] if conv % 3 == 0 else [pick.choice("abc") for _ in range(pick.randint(1, 12))]
        rows += [(conv, i, ("user", "assistant")[i % 2], t, "x", 1) for i, t in enumerate(texts)]
    rows += [(3, None, None, None, "x", 1), (3, None, "user", None, "x", 1), (8, 0, "user", "é🙂", "x", 1), (8, 0, "user", "é🙂", "x", 1)]
    return rows + [(200, 0, "user", "a" * 100_000, "x", 1)] + [(201, i, "user", "long", "x", 1) for i in range(3000)]


def _plain(rows):
    turns = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 9
        path = tuple(turns.get(c - c % 5, [])[:h] + own[h:])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    stats = {}
    for path in sorted(members, key=len, reverse=True):
        kids, leaves, saved = stats.get(path, (0, 0, 0))
        leaves = leaves if kids else 1
        saved += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        stats[path] = kids, leaves, saved
        if path:
            k, n, s = stats.get(path[:-1], (0, 0, 0))
            stats[path[:-1]] = k + 1, n + leaves, s + saved
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), *stats[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items())


def _tree(spark, rows, shards):
    frame = spark.createDataFrame(rows, SCHEMA)
    conv = F.col("conv_id")
    paths = prefix_tree.with_shared_heads(prefix_tree.turn_paths(frame), (F.crc32(conv.cast("string").cast("binary")) % 9).cast("int"),
                                          conv - conv % 5, 8)
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_tree.prefix_tree(paths, shards).collect())


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_tree_equals_plain_tree(spark, shards):
    rows = _conversations()
    assert _tree(spark, rows, shards) == _plain(rows)


def test_no_conversations(spark):
    assert _tree(spark, [], 4) == [] == _tree(spark, [(None, 1, "user", "text", "x", 1)], 4)


def test_tree_of_odd_tables(spark, odd_dir):
    rows = [(r.conv_id, r.turn, r.role, r.text) for r in spark.read.parquet(f"{odd_dir}/conversations.parquet").collect()]
    found = queries.conversation_tree(spark, odd_dir).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == _plain(rows)
