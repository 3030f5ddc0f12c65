"""Removal of passages that repeat anywhere in the corpus, by counting windows of words.

All windows of 35 words that share their smallest 12-word hash, the anchor, are counted
together.  Equal windows have equal anchors, so only windows whose anchor occurs twice or
more need to be hashed and counted.  A factor is a run of windows that occur elsewhere.
Every window is looked up itself, so each word inside any repeated window is found and no
other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shoplens.llm.words import Words, full_runs, runs, split_words
from shoplens.session import enable_checkpoints

WINDOW, ANCHOR = 35, 12
SPREAD = WINDOW - ANCHOR + 1
#: Windows in one index row.
BLOCK = 48


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) over each `size` consecutive values."""
    span, out = 1, values
    while span * 2 <= size:
        out, span = pick(out[:-span], out[span:]), span * 2
    rest = size - span
    return pick(out[:len(out) - rest], out[rest:]) if rest else out


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, their anchors, and the hashes of all 12-word runs."""
    grams = runs(words.hashes, ANCHOR)
    if len(words.hashes) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), grams
    windows = full_runs(words.offsets, WINDOW)
    return windows, _slide(grams, SPREAD, np.minimum)[windows], grams


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of each text and how often they occur in it."""
    for batch in batches:
        for words in split_words(batch["text"]):
            windows, anchors, grams = _anchors(words)
            if not len(windows):
                continue
            owner = words.owner()
            # A run is an anchor if one of the windows that hold it has its hash as the smallest.
            least = np.zeros(len(words.hashes) - WINDOW + 1, np.uint64)
            least[windows] = anchors
            padded = np.concatenate([np.zeros(SPREAD - 1, np.uint64), least, np.zeros(SPREAD - 1, np.uint64)])
            at = np.flatnonzero(_slide(padded, SPREAD, np.maximum) == grams)
            pairs = np.stack([owner[at], grams[at].view(np.int64)], 1)
            pairs, n = np.unique(pairs, axis=0, return_counts=True)
            yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(words.first + pairs[:, 0])),
                                   "anchor": pairs[:, 1], "n": n})


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows under each shared anchor of a text, in rows of up to BLOCK windows."""
    for batch in batches:
        shared = batch["anchors"]
        for words in split_words(batch["text"]):
            windows, anchors, _ = _anchors(words)
            if not len(windows):
                continue
            hashes, texts = runs(words.hashes, WINDOW)[windows].view(np.int64), words.owner()[windows]
            anchors = anchors.view(np.int64)
            cut = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (texts[1:] != texts[:-1])])
            known = {i: set(shared[words.first + i].as_py()) for i in np.unique(texts).tolist()}
            starts, ends = [], []
            for a, b, i, anchor in zip(cut.tolist(), [*cut[1:].tolist(), len(windows)], texts[cut].tolist(),
                                       anchors[cut].tolist(), strict=True):
                if anchor in known[i]:
                    starts += range(a, b, BLOCK)
                    ends += [min(b, k + BLOCK) for k in range(a, b, BLOCK)]
            if not starts:
                continue
            first, size = np.array(starts), np.array(ends) - np.array(starts)
            offsets = np.concatenate([[0], np.cumsum(size)])
            flat = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - first, size)
            yield pa.record_batch({
                "anchor": anchors[first], "doc_id": batch["doc_id"].take(pa.array(words.first + texts[first])),
                "start": windows[first] - words.offsets[texts[first]],
                "hashes": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[flat]))})


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words under the repeated windows of each text."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, factors in zip(batch["text"], batch["factors"], strict=True):
            words = (text.as_py() or "").encode().split()
            gone = 0
            if factors.is_valid:
                edge = np.zeros(len(words) + 1, np.int64)
                for factor in factors.as_py():
                    edge[min(len(words), factor["start"])] += 1
                    edge[min(len(words), factor["start"] + factor["length"])] -= 1
                keep = np.cumsum(edge[:-1]) == 0
                gone = len(words) - int(keep.sum())
                counts.append(len(words))
                words = list(compress(words, keep.tolist()))
            else:
                counts.append(len(words))
            removed.append(gone)
            kept.append(b" ".join(words).decode())
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(counts, pa.int64()),
                               "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})


def find_factors(docs: DataFrame) -> DataFrame:
    """Factors of at least WINDOW words that each text copies from elsewhere in the corpus
    (itself included): doc_id, start and length in words, source_id, a text that has them.
    Factors of one text may overlap."""
    enable_checkpoints(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    anchors = docs.mapInArrow(_anchor_rows, "doc_id long, anchor long, n long")
    shared = anchors.groupBy("anchor").agg(F.sum("n").alias("total")).where("total > 1")
    wanted = (anchors.join(shared, "anchor").groupBy("doc_id")
              .agg(F.collect_list("anchor").alias("anchors")))
    index = docs.join(wanted, "doc_id").mapInArrow(
        _index_rows, "anchor long, doc_id long, start long, hashes array<long>")
    windows = index.repartition("anchor").select("anchor", "doc_id", "start", F.posexplode("hashes").alias("at", "hash"))
    same = Window.partitionBy("anchor", "hash")
    found = windows.withColumns({"n": F.count("*").over(same), "source_id": F.min("doc_id").over(same)}).where("n > 1")
    # Consecutive repeated windows of a row with one source are one factor.
    run = (F.col("at") - F.row_number().over(Window.partitionBy("anchor", "doc_id", "start", "source_id").orderBy("at")))
    return (found.withColumn("run", run).groupBy("anchor", "doc_id", "start", "source_id", "run")
            .agg(F.min("at").alias("first"), F.count("*").alias("n"))
            .select("doc_id", (F.col("start") + F.col("first")).alias("start"), (F.col("n") + WINDOW - 1).alias("length"), "source_id"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts without their repeated passages.

    `docs` has a unique doc_id and text (null: no words); words are compared unchanged.
    Returns doc_id, n_words, n_removed and kept: the words that are in no window of
    WINDOW words found elsewhere too, joined by one space.
    """
    factors = find_factors(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("factors"))
    return docs.select("doc_id", "text").join(factors, "doc_id", "left").mapInArrow(
        _cut_out, "doc_id long, n_words long, n_removed long, kept string")
