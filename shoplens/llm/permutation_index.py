"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order of distance: vectors that are close to
each other see the pivots in nearly the same order.  The index is dealt into blocks of a fixed
number of vectors.  Each block posts its vectors in one inverted file, which lists for every
pivot the vectors that name it and at which place.  A query adds up the lists of its own pivots,
which gives its footrule distance to all vectors of the block.  The nearest share of them by that
distance is ranked again by true distance.

Blocks and slices of the queries meet in one task each, so that memory follows their fixed sizes.
Equal vectors are one entry of the index, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shoplens.session import written

#: Pivots are this many distinct vectors of the table, drawn by their hash; each vector names the nearest half.
PIVOTS, NAMED = 128, 64
#: Vectors in a block, and queries that it meets in one task.
BLOCK, SLICE = 8192, 4096
#: Share of a block that is ranked by true distance.
RERANKED = 0.2
SCRATCH = "permutation-index"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length as one matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    far = (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :NAMED].astype(np.int16)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors that can be compared: finite, not zero, and of the table's most common length."""
    sound = vectors.where("vec_id is not null").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    usual = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return sound.where(F.size("embedding") == (usual[0].n if usual else 0)).select("vec_id", "embedding")


def build_index(vectors: DataFrame, copies: int) -> DataFrame:
    """One row for each distinct vector: (embedding, ids, pivots).

    `ids` holds the smallest `copies` ids of equal vectors, enough for any answer of that length;
    only that many from each task are shuffled.
    """
    first = Window.partitionBy("embedding").orderBy("vec_id")
    entries = (vectors.withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= copies)
               .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    entries = written(entries, SCRATCH)
    drawn = entries.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(PIVOTS).collect()
    pivots = np.array([row.embedding for row in drawn], np.float64)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                named = nearest_pivots(_matrix(batch["embedding"]).astype(np.float64), pivots)
                yield batch.append_column("pivots", pa.array(list(named), pa.list_(pa.int16())))

    schema = f"embedding {entries.schema['embedding'].dataType.simpleString()}, ids array<long>, pivots array<short>"
    return written(entries.mapInArrow(name, schema), SCRATCH)


class InvertedFile:
    """For every pivot, the vectors of a block that name it and the place at which they do."""

    def __init__(self, named: np.ndarray) -> None:
        self.size, self.places = named.shape
        order = np.argsort(named, axis=None, kind="stable")
        self.rows, self.place = order // self.places, order % self.places
        self.starts = np.searchsorted(named.ravel()[order], np.arange(PIVOTS + 1))

    def footrule(self, pivots: np.ndarray) -> np.ndarray:
        """Footrule distance of each vector to a query; a pivot that one side does not name
        counts as standing behind all that it does."""
        distance = np.full(self.size, self.places * (self.places + 1))
        for place, pivot in enumerate(pivots.tolist()):
            posted = slice(self.starts[pivot], self.starts[pivot + 1])
            distance[self.rows[posted]] -= 2 * (self.places - np.maximum(place, self.place[posted]))
        return distance


def _search(neighbours: int):
    """The nearest vectors of one block for each query of one slice."""
    def run(block: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "ids": [], "score": []}
        if len(block) and len(queries):
            vectors, asked = (_matrix(t["embedding"]).astype(np.float64) for t in (block, queries))
            posted, named = InvertedFile(_matrix(block["pivots"])), _matrix(queries["pivots"])
            ids = block["ids"].to_pylist()
            smallest = np.array([i[0] for i in ids])
            tried = min(len(ids), max(neighbours + 1, math.ceil(RERANKED * len(ids))))
            for number, query in enumerate(queries["query_id"].to_pylist()):
                near = np.argpartition(posted.footrule(named[number]), tried - 1)[:tried]
                score = np.sqrt(((vectors[near] - asked[number]) ** 2).sum(1))
                best = np.lexsort((smallest[near], score))[:neighbours + 1]
                found["query_id"] += [query] * len(best)
                found["ids"] += [ids[i] for i in near[best]]
                found["score"] += score[best].tolist()
        types = pa.int64(), pa.list_(pa.int64()), pa.float64()
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(found.items(), types, strict=True)})

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 10) -> DataFrame:
    """The nearest vectors found for each query, by Euclidean distance.

    `vectors` has a unique `vec_id` and an `embedding`; `queries` holds the `vec_id` of those that
    are looked up against all others.  Vectors that are null, zero, of an unusual length or that
    hold null or non-finite numbers take no part.  Returns (query_id, rank, vec_id, score): rank
    counts from 1, ties go to the smaller id, and there are fewer rows only if there are fewer vectors.
    """
    vectors = usable_vectors(vectors)
    index = build_index(vectors, neighbours + 1)
    entries = index.count()
    asked = written(queries.select("vec_id").distinct().join(vectors, "vec_id").join(index, "embedding")
                    .select(F.col("vec_id").alias("query_id"), "embedding", "pivots"), SCRATCH)
    blocks, slices = (max(1, math.ceil(n / size)) for n, size in ((entries, BLOCK), (asked.count(), SLICE)))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    placed = index.withColumn("block", F.pmod(F.xxhash64("embedding"), F.lit(blocks)).cast("int")).withColumn("slice", every(slices))
    sent = asked.withColumn("slice", F.pmod(F.xxhash64("query_id"), F.lit(slices)).cast("int")).withColumn("block", every(blocks))
    found = placed.groupBy("block", "slice").cogroup(sent.groupBy("block", "slice")).applyInArrow(
        _search(neighbours), "query_id long, ids array<long>, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
