"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two texts link when their sets of distinct five-word shingles overlap by at
least three quarters.  The join filters candidates by adaptive multi-match
prefixes:

1. Shingles are ordered from rare to frequent, by a count sketch of fixed size
   over the whole corpus.  Similar sets of n shingles must share at least
   `level` shingles among their first n - ceil(3n/4) + level.
2. Each text picks its own level.  Where its prefix holds frequent shingles, a
   longer prefix that asks for more shared shingles costs less than verifying
   the candidates of a short one.  Two texts are compared if they share as many
   prefix shingles as the lower of their levels.
3. Each set has a parity bitmap of fixed size: every shingle flips one bit.  Two bitmaps differ in
   at most as many bits as the sets differ in shingles, which rules out most candidates that are no
   links before any text moves, and never a link.
4. The other candidates are verified on their whole shingle sets.

Texts with equal sets are one node of the graph, however many copies there are.
Large groups of near copies are not expanded into all pairs: each list of texts
that share a shingle is first compared with its leader, one of a few for each group; later only texts that
are still in different components are compared, inside tasks, so that no pair that is ruled out becomes a row.  No link between components is
missed, so the components are those of the complete link graph.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.value_filter import build_filter, may_hold
from shoplens.llm.words import Words, mix, runs, split_words
from shoplens.session import enable_checkpoints, scratch_path

SHINGLE = 5
#: Slots of the count sketch, and slots that travel in one row.
SKETCH, SKETCH_ROW = 1 << 20, 1 << 10
MAX_LEVEL = 8
#: Cost of verifying one candidate, in posting rows.
VERIFY_COST = 20.0
#: A usual text's size, and how much text one block of pairs should hold.
TEXT_BYTES, BLOCK_BYTES = 8192, 8 << 20
#: Texts of one family of copies that are verified in one block.
FAMILY = 2_000
#: Texts that lead a list of texts with a shared shingle, for any one group of copies.
LEADERS = 8
#: Texts in one part of a list that is compared in parts, and about how much a row of it holds besides shingles.
LIST, ROW_BYTES = 4_000, 128
MEETINGS_SCHEMA = "a long, b long, size_a long, size_b long, shared long"
#: Longs in the parity bitmap of a shingle set.
MARKS = [f"m{i}" for i in range(8)]
NODES_SCHEMA = f"doc_id long, n_shingles long, node long, marks struct<{', '.join(f'{m}: long' for m in MARKS)}>"


def shingle_set(words: Words, grams: np.ndarray, first: int, end: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of one text; a text of fewer than
    five words is one shingle, a text without words has none."""
    if end - first >= SHINGLE:
        return np.unique(grams[first:end - SHINGLE + 1])
    return runs(words.hashes[first:end], end - first) if end > first else np.zeros(0, np.uint64)


def _sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for words in split_words(column, lower=True):
        grams = runs(words.hashes, SHINGLE)
        for row, first, end in words.rows():
            yield row, shingle_set(words, grams, first, end)


def _node(shingles: np.ndarray) -> int:
    """One id for all texts with the same set."""
    return int(mix(np.array([np.add.reduce(mix(shingles + np.uint64(1)))]))[0].view(np.int64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SKETCH, np.int64)
    for batch in batches:
        for _, shingles in _sets(batch["text"]):
            np.add.at(counts, (shingles % np.uint64(SKETCH)).astype(np.int64), 1)
    yield _sketch_rows(np.arange(SKETCH // SKETCH_ROW), counts)


def _sketch_rows(rows: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    parts = [zlib.compress(part.tobytes(), 1) for part in counts.reshape(len(rows), SKETCH_ROW)]
    return pa.record_batch({"row": rows.astype(np.int32), "counts": pa.array(parts, pa.binary())})


def _add_up(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(zlib.decompress(part), np.int64) for part in rows["counts"].to_pylist())
    return pa.Table.from_batches([_sketch_rows(np.array(rows["row"][:1]), total)])


def frequency_sketch(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimates from a count sketch of fixed size, by its slots: how far the frequency of their
    shingles exceeds an even spread beyond doubt (0 for ordinary ones), and their rank from rare to
    frequent.  A rank may err, since it only orders shingles, so it also counts small deviations."""
    schema = "row int, counts binary"
    rows = docs.select("text").mapInArrow(_sketch, schema).groupBy("row").applyInArrow(_add_up, schema).collect()
    counts = np.zeros((SKETCH // SKETCH_ROW, SKETCH_ROW))
    for row, part in rows:
        counts[row] = np.frombuffer(zlib.decompress(part), np.int64)
    counts = counts.ravel()
    usual = np.median(counts)
    spread = math.sqrt(usual + 1)
    above = np.maximum(0, counts - usual - spread)
    return np.maximum(0, counts - usual - 5 * spread).astype(np.float32), np.ceil(np.log2(above + 1)).astype(np.int8)


def prefix(shingles: np.ndarray, excess: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, int]:
    """A text's prefix shingles and its level, chosen by estimated cost."""
    n = len(shingles)
    slots = (shingles % np.uint64(SKETCH)).astype(np.int64)
    order = np.lexsort((shingles, rank[slots]))
    needed = -(-3 * n // 4)
    levels = np.arange(1, min(MAX_LEVEL, needed) + 1)
    partners = np.cumsum(excess[slots[order]])[n - needed + levels - 1]
    level = int(levels[np.argmin(levels + partners + VERIFY_COST * partners / levels)])
    return shingles[order[:n - needed + level]], level


def _postings(excess: np.ndarray, rank: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, nodes, sizes, held = [], [], [], 0
            for _, shingles in _sets(batch["text"]):
                if len(shingles):
                    chosen, level = prefix(shingles, excess, rank)
                    tokens.append(chosen)
                    nodes.append(np.full(len(chosen), _node(shingles)))
                    sizes.append(np.full(len(chosen), len(shingles) * 16 + level))
                    held += len(chosen)
                if held > 200_000:
                    yield _posting_batch(tokens, nodes, sizes)
                    tokens, nodes, sizes, held = [], [], [], 0
            if held:
                yield _posting_batch(tokens, nodes, sizes)

    return run


def _posting_batch(tokens: list, nodes: list, sizes: list) -> pa.RecordBatch:
    return pa.record_batch({"token": np.concatenate(tokens).view(np.int64), "node": np.concatenate(nodes),
                            "size": np.concatenate(sizes)})


def _marks(shingles: np.ndarray) -> np.ndarray:
    """The parity bitmap of a set: each shingle flips one bit."""
    bits = 64 * len(MARKS)
    flips = np.bincount((mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(flips.astype(np.uint8) & 1).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), _node(s) if len(s) else None, _marks(s)) for _, s in _sets(batch["text"])]
        marks = np.array([m for _, _, m in found], np.int64).reshape(-1, len(MARKS))
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array([n for n, _, _ in found], pa.int64()),
                               "node": pa.array([x for _, x, _ in found], pa.int64()),
                               "marks": pa.StructArray.from_arrays([pa.array(m) for m in marks.T.copy()], MARKS)})


def _may_link(size_a: Column, marks_a: Column, size_b: Column, marks_b: Column) -> Column:
    """Whether two sets can overlap by three quarters: they then differ in at most a seventh of
    the shingles of both, so their bitmaps differ in no more bits."""
    differ = sum((F.bit_count(marks_a[m].bitwiseXOR(marks_b[m])) for m in MARKS), F.lit(0))
    return differ * 7 <= F.floor(size_a / 16) + F.floor(size_b / 16)


def _arrays(column: pa.ChunkedArray) -> Callable[[int], np.ndarray]:
    """The array in each row of a list column."""
    lists = column.combine_chunks()
    starts, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    return lambda row: values[starts[row]:starts[row + 1]]


def _meet(rows: pa.Table) -> pa.Table:
    """The pairs within each list of one block that are in different groups and may be links by
    their sizes and bitmaps, with the number of prefix shingles that they share.  A pair that meets
    in several lists is given only in the one that holds the smallest of these shingles."""
    rows = rows.sort_by("list").combine_chunks()
    place, part, across, node, size, group = (rows[c].to_numpy() for c in ("list", "part", "across", "node", "size", "group"))
    marks = np.stack([rows["marks"].combine_chunks().field(m).to_numpy() for m in MARKS], 1).view(np.uint64)
    ends, n = np.searchsorted(place, place, "right"), size // 16
    found, left, step = [np.zeros((2, 0), np.int64)], np.arange(len(place)), 1
    while len(left := left[left + step < ends[left]]):  # each row and the one that stands `step` rows later
        a, b = left, left + step
        fit = ((group[a] != group[b]) & ((part[a] != part[b]) == across[a])
               & (np.minimum(n[a], n[b]) * 100 >= np.maximum(n[a], n[b]) * 75))
        a, b = a[fit], b[fit]
        fit = np.bitwise_count(marks[a] ^ marks[b]).sum(1, dtype=np.int64) * 7 <= n[a] + n[b]
        found.append(np.stack([a[fit], b[fit]]))
        step += 1
    a, b = np.concatenate(found, 1)
    a, b = np.where(node[a] < node[b], (a, b), (b, a))
    here, prefixes = _arrays(rows["tokens"]), _arrays(rows["prefix"])
    shared = np.zeros(len(a), np.int64)
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        both = np.intersect1d(prefixes(x), prefixes(y), True)
        if len(both) and (here(x) == both[0]).any():
            shared[k] = len(both)
    return pa.table({"a": node[a], "b": node[b], "size_a": size[a], "size_b": size[b], "shared": shared}).filter(
        pa.array(shared > 0))


def _rule_out(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """The pairs (a, b) whose bitmaps allow a link."""
    for end in "a", "b":
        pairs = pairs.join(marks.select(F.col("node").alias(end), F.col("marks").alias(f"marks_{end}")), end)
    return pairs.where(_may_link(*(F.col(c) for c in ("size_a", "marks_a", "size_b", "marks_b")))).select("a", "b")


def _linked(pairs: pa.Table, texts: pa.Table) -> pa.Table:
    """The pairs of one block whose shingle sets overlap by three quarters or more."""
    column = pa.array([zlib.decompress(text.as_buffer()) for text in texts["packed"]], pa.large_binary()).view(pa.large_string())
    known = {_node(shingles): shingles for _, shingles in _sets(column) if len(shingles)}
    keep = []
    for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True):
        x, y = known[a], known[b]
        if len(x) > len(y):
            x, y = y, x
        at = np.searchsorted(y, x)
        at[at == len(y)] = 0
        both = int(np.count_nonzero(y[at] == x))
        keep.append(100 * both >= 75 * (len(x) + len(y) - both))
    return pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _written(frame: DataFrame) -> DataFrame:
    """The frame as a Parquet table in the shared folder: far smaller than a checkpoint of its rows."""
    path = scratch_path(frame.sparkSession, "near-duplicates")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _only(wanted: np.ndarray):
    """Rows whose doc_id may be wanted, with their texts compressed, so that the join does not
    shuffle every text and the others take less room on disk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted, batch["doc_id"].to_numpy(zero_copy_only=False))))
            packed = [zlib.compress(text.as_buffer(), 1) if text.is_valid else None for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "packed": pa.array(packed, pa.binary())})

    return run


def _deal_by_leader(pairs: DataFrame) -> DataFrame:
    """Pairs (a leads b) in blocks that hold all pairs of b and mostly those of its family,
    so that a text is needed in one or two of them.  Large families are split."""
    pairs = pairs.checkpoint()
    blocks = max(16, math.ceil(pairs.count() * TEXT_BYTES / BLOCK_BYTES))
    family = pairs.groupBy("b").agg(F.min("a").alias("family"))
    parts = family.groupBy("family").agg(F.ceil(F.count("*") / FAMILY).alias("parts"))
    place = F.xxhash64("family", F.pmod(F.xxhash64("b"), F.col("parts")))
    homes = family.join(parts, "family").select("b", F.pmod(place, F.lit(blocks)).alias("block"))
    return pairs.join(homes, "b").select("a", "b", "block").checkpoint()


def _deal_by_ends(pairs: DataFrame) -> DataFrame:
    """Pairs in blocks by both ends: a text is needed once in each of a few blocks and not
    once for each of its pairs."""
    pairs = pairs.checkpoint()
    side = max(4, math.ceil(math.sqrt(pairs.count() * TEXT_BYTES / BLOCK_BYTES)))
    block = F.pmod(F.xxhash64("a"), F.lit(side)) * side + F.pmod(F.xxhash64("b"), F.lit(side))
    return pairs.select("a", "b", block.alias("block"))


def _verify(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links among candidate pairs, block by block."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node"), "block").groupBy("node").agg(F.collect_set("block").alias("homes"))
    one = nodes.join(wanted, "node").groupBy("node").agg(F.min(F.struct("doc_id", "homes")).alias("one")).select("one.*")
    one = _written(one)  # Spark sees the table's size and need not shuffle the texts to join a small one
    near = docs.mapInArrow(_only(build_filter(one, "doc_id")), "doc_id long, packed binary")
    texts = near.join(one, "doc_id").select("packed", F.explode("homes").alias("home"))
    return pairs.groupBy("block").cogroup(texts.groupBy("home")).applyInArrow(_linked, "a long, b long")


def _of_like_size(pairs: DataFrame) -> DataFrame:
    """Pairs whose set sizes allow a link."""
    small, large = (f(F.col("size_a"), F.col("size_b")) for f in (F.least, F.greatest))
    return pairs.where(F.floor(small / 16) * 100 >= F.floor(large / 16) * 75)


def _enough_shared(pairs: DataFrame) -> DataFrame:
    """Pairs that share enough prefix shingles for a link: as many as the lower of their
    levels, and as many as the rest of the sets cannot make up for."""
    sizes = [F.floor(F.col(c) / 16) for c in ("size_a", "size_b")]
    levels = [F.col(c) % 16 for c in ("size_a", "size_b")]
    rest = F.greatest(*(F.ceil(n * 3 / 4) - level for n, level in zip(sizes, levels, strict=True)))
    needed = F.greatest(F.least(*levels), F.ceil((sizes[0] + sizes[1]) * 3 / 7) - rest)
    return pairs.where(F.col("shared") >= needed).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of near-duplicate texts.

    `docs` has a unique `doc_id` and a `text`; other columns are ignored, and rows without
    an id link with nothing.  Returns
    one row for each document: doc_id, n_shingles (0 for a null, empty or blank
    text, which links with nothing) and component_id, the smallest doc_id that can
    be reached by links.
    """
    enable_checkpoints(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    nodes = _written(docs.mapInArrow(_describe, NODES_SCHEMA))
    marks = nodes.where("node is not null").select("node", "marks").dropDuplicates(["node"])
    docs = docs.where("doc_id is not null")
    postings = (docs.select("text").mapInArrow(_postings(*frequency_sketch(docs)), "token long, node long, size long")
                .repartition("token"))
    lot = F.xxhash64("node", F.pmod("token", F.lit(LEADERS)))
    lists = (postings.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                           F.min(F.struct(lot.alias("lot"), "node", "size")).alias("lead"))
             .where("low < high").select("token", F.col("lead.node").alias("leader"), F.col("lead.size").alias("leader_size")))
    shared = _written(postings.join(lists, "token").distinct())
    stars = shared.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b"),
                                                  F.col("leader_size").alias("size_a"), F.col("size").alias("size_b"))
    links = _verify(_deal_by_leader(_rule_out(_of_like_size(stars).distinct(), marks)), docs, nodes).checkpoint()
    groups = connected_components(links).checkpoint()

    rest = _between_groups(shared, groups, marks)
    links = links.union(_verify(_deal_by_ends(_enough_shared(rest)), docs, nodes)).checkpoint()
    groups = connected_components(links)
    out = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    first = out.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return out.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def _between_groups(shared: DataFrame, groups: DataFrame, marks: DataFrame) -> DataFrame:
    """Pairs of texts that share prefix shingles, are in different groups and may be links.

    Lists of texts with a shared shingle that have one leader hold much the same texts.  They are
    compared as one list, in which each text stands once, and only pairs that may be links leave it,
    each once, however many lists it meets in: every text brings all of its prefix shingles along.
    Long lists are cut into parts, and each two parts are compared in a place of their own.

    Rows get wide here, so they are dealt out by text once, for all that is known of a text, and
    once more to the place where they are compared."""
    token, text = Window.partitionBy("token"), Window.partitionBy("node")
    members = (shared.select("token", "leader", "node", "size").join(groups, "node", "left")
               .withColumn("group", F.coalesce("component", "node")).drop("component"))
    mixed = (members.withColumns({"x": F.min("group").over(token), "y": F.max("group").over(token)})
             .where("x < y").drop("x", "y"))  # most shingles stay within one group
    lists = _written(mixed.repartition("node").groupBy("leader", "node", "size", "group").agg(F.collect_list("token").alias("tokens"))
                     .withColumn("prefix", F.flatten(F.collect_list("tokens").over(text))).join(marks, "node"))
    parts = lists.groupBy("leader").agg(F.ceil(F.count("*") / LIST).alias("parts")).where("parts > 1")  # few: long lists only
    held = lists.agg(F.sum((F.size("tokens") + F.size("prefix")) * 8 + ROW_BYTES)).first()[0] or 0
    part, other = F.pmod(F.xxhash64("node"), F.col("parts")), F.col("other")
    placed = (lists.join(F.broadcast(parts), "leader", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumns({"part": part, "list": F.xxhash64("leader", F.least(part, other), F.greatest(part, other))}))
    block = F.pmod("list", F.lit(max(16, math.ceil(held / BLOCK_BYTES)))).alias("block")
    return placed.select(block, "list", "part", (part != other).alias("across"), "node", "size", "group", "marks",
                         "tokens", "prefix").groupBy("block").applyInArrow(_meet, MEETINGS_SCHEMA)
