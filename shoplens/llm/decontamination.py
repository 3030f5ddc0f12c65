"""Benchmark decontamination by spaced seeds.

A seed hashes the words of a short window at the positions its mask keeps, so a
window still matches when ignored positions hold substituted words.  Training
and test seeds meet in a hash join.  Each hit is then verified: the words around
it are compared position by position, and the overlap counts if enough of them
agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.value_filter import build_filter, may_hold
from shoplens.llm.words import U64, Words, mix, split_words

#: Positions that each mask keeps; the other positions of its window may differ.
MASKS = ["11101011", "11010111", "1101100111", "1110010111"]
#: Words compared on either side of a hit's first word.
REACH = 32
MIN_OVERLAP = 12
MIN_AGREEMENT = 0.75


def _seeds(words: Words, mask: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of one mask and the first word of each window that lies in one text."""
    kept = [i for i, c in enumerate(MASKS[mask]) if c == "1"]
    span, n = len(MASKS[mask]), len(words.hashes)
    if n < span:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    total = np.full(n - span + 1, U64(mask + 1))
    for i in kept:
        total = mix(total) + words.hashes[i:n - span + 1 + i]
    owner = words.owner()
    inside = np.flatnonzero(owner[:n - span + 1] == owner[span - 1:])
    return mix(total[inside]), inside


def _around(words: Words, at: np.ndarray) -> list[bytes]:
    """The words from REACH before to REACH after each position, as 32-bit codes; 0
    stands for positions outside the text."""
    owner = words.owner()
    spots = at[:, None] + np.arange(-REACH, REACH)
    safe = np.clip(spots, 0, len(owner) - 1)
    codes = (words.hashes[safe] >> U64(33)).astype(np.uint32) + np.uint32(1)
    codes[(spots != safe) | (owner[safe] != owner[at][:, None])] = 0
    return [x.tobytes() for x in codes]


def _windows(name: str, wanted: np.ndarray | None):
    """Seeds of the texts of a table with `name` as its id; only those in the `wanted` filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[name]
            for words in split_words(batch["text"], lower=True, punctuation=False):
                owner = words.owner()
                for mask in range(len(MASKS)):
                    seeds, at = _seeds(words, mask)
                    if wanted is not None:
                        hit = may_hold(wanted, seeds)
                        seeds, at = seeds[hit], at[hit]
                    for k in range(0, len(at), 4_000):
                        part = at[k:k + 4_000]
                        yield pa.record_batch({
                            "seed": seeds[k:k + 4_000].view(np.int64), name: ids.take(pa.array(words.first + owner[part])),
                            "at": part - words.offsets[owner[part]], "around": pa.array(_around(words, part), pa.binary())})

    return run


def _agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps hits whose surroundings agree well enough, with the overlap's length."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ours, theirs = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, 2 * REACH)
                        for c in ("around", "item_around"))
        both, same = (ours > 0) & (theirs > 0), (ours == theirs) & (ours > 0)
        best, agreed = np.zeros(len(ours), np.int64), np.zeros(len(ours), np.int64)
        for row in np.flatnonzero(same.sum(1) >= MIN_OVERLAP * MIN_AGREEMENT):
            best[row], agreed[row] = _overlap(same[row], both[row])
        keep = pa.array(best > 0)
        yield pa.record_batch({"doc_id": batch["doc_id"], "item_id": batch["item_id"], "n_aligned": best,
                               "n_equal": agreed, "first_word": batch["at"]}).filter(keep)


def _overlap(same: np.ndarray, both: np.ndarray) -> tuple[int, int]:
    """Longest stretch around the hit that begins and ends with equal words and agrees
    in MIN_AGREEMENT of its positions; (0, 0) if it is shorter than MIN_OVERLAP."""
    spots = np.flatnonzero(same)
    count = np.arange(len(spots))
    length = spots[None, :] - spots[:, None] + 1
    equal = count[None, :] - count[:, None] + 1
    fits = (length >= MIN_OVERLAP) & (equal >= MIN_AGREEMENT * length) & (spots[:, None] <= REACH) & (spots[None, :] >= REACH)
    if not fits.any():
        return 0, 0
    k = int(np.argmax(np.where(fits, length, 0)))
    return int(length.flat[k]), int(equal.flat[k])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with some words substituted or none.

    `docs` has doc_id and text, `benchmark` item_id and text.  Returns one row for each
    (doc_id, item_id): n_aligned and n_equal, the words of the longest verified overlap
    around one hit (up to twice REACH) and how many of them are equal, and first_word,
    where a hit lies.  Case and ASCII punctuation do not matter.  Texts shorter than
    MIN_OVERLAP words, null ones included, never match; equal items are all reported.
    """
    form = "seed long, {0} long, at long, around binary"
    items = benchmark.select("item_id", "text").where("text is not null").mapInArrow(
        _windows("item_id", None), form.format("item_id"))
    wanted = build_filter(items, "seed")
    ours = docs.select("doc_id", "text").mapInArrow(_windows("doc_id", wanted), form.format("doc_id"))
    hits = ours.join(items.select("seed", "item_id", F.col("around").alias("item_around")), "seed")
    found = hits.select("doc_id", "item_id", "at", "around", "item_around").mapInArrow(
        _agree, "doc_id long, item_id long, n_aligned long, n_equal long, first_word long")
    best = F.max(F.struct("n_aligned", "n_equal", (-F.col("first_word")).alias("back")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.n_aligned", "best.n_equal", (-F.col("best.back")).alias("first_word"))
