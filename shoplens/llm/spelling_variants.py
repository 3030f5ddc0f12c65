"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Neighbours are found with two tries over the vocabulary, one of the words and one of
the words read backwards.  A node's number is a 64-bit fingerprint of the letters that
lead to it, so all tasks give a node the same number without sharing a table.  A pair
(prefix node, suffix node) then stands for a word with a gap between the two:

* A word has one *split* pair for each place between its letters, and one *skip* pair
  for each letter, which the pair leaves out.
* Words with a common skip pair differ by that one replaced letter.
* A word whose skip pair is another word's split pair has one letter more than it.

So one grouping of integer pairs gives all neighbours.  A pair's words differ in a single
letter, so a group holds at most one word for each letter of the alphabet and one more,
however large the vocabulary is.  Nothing has to be compared across groups.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.words import mix
from shoplens.session import written

RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Shortest and rarest words that take part.
MIN_LETTERS, MIN_COUNT = 5, 3
#: One in so many distinct runs of a document loses a letter.
DAMAGE = 97
#: Texts above this many characters are read run by run, shorter ones at once.
LONG_TEXT = 1 << 20
HELD_WORDS, SLICE_LETTERS = 200_000, 200_000
#: Kinds of pairs: a split, a skipped letter, and a skipped letter that equals the one before it.
SPLIT, SKIP, SKIP_AGAIN = 0, 1, 2

SCRATCH = "spelling-variants"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def damaged_runs(doc_id: int, text: str | None) -> Iterator[tuple[str, int]]:
    """Each distinct run of letters of a text with its count.  A-Z are lower-cased; every
    run whose checksum with the document's id is a multiple of `DAMAGE` loses one letter."""
    text = (text or "").encode().lower().decode()
    found = RUN.findall(text) if len(text) < LONG_TEXT else (m[0] for m in RUN.finditer(text))
    start = zlib.crc32(b"%d:" % doc_id)
    for run, n in Counter(found).items():
        check = zlib.crc32(run.encode(), start)
        if check % DAMAGE == 0:
            cut = check % len(run)
            run = run[:cut] + run[cut + 1:]
        yield run, n


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            for run, n in damaged_runs(doc_id.as_py(), text.as_py()):
                if len(run) >= MIN_LETTERS:
                    counts[run] += n
            if len(counts) > HELD_WORDS:
                yield pa.record_batch({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    yield pa.record_batch({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) for the words of a corpus that are long and frequent enough."""
    return (docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT))


def node_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of some words: (prefix node, suffix node, index of the word, kind)."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(codes)) - (ends - sizes)[word]
    powers = np.multiply.accumulate(np.full(int(sizes.max()) + 1, _BASE))
    letters = mix(codes)
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers[at])])
            for at in (place, sizes[word] - 1 - place)]

    whole, start, end = np.arange(len(words)), (ends - sizes)[word], ends[word]
    before = mix(sums[0][:-1] - sums[0][start])
    behind, rest = mix(sums[1][end] - sums[1][:-1]), mix(sums[1][end] - sums[1][1:])
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (place[1:] > 0)
    prefix = np.concatenate([before, before, mix(sums[0][ends] - sums[0][ends - sizes])])
    suffix = np.concatenate([rest, behind, mix(np.zeros(len(words), np.uint64))])
    kind = np.concatenate([np.where(again, SKIP_AGAIN, SKIP), np.full(len(codes) + len(words), SPLIT)])
    return prefix.view(np.int64), suffix.view(np.int64), np.concatenate([word, word, whole]), kind


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, ranks = batch["word"].to_pylist(), batch["rank"].to_numpy(zero_copy_only=False)
        first = 0
        while first < len(words):
            end, letters = first, 0
            while end < len(words) and (end == first or letters + len(words[end]) <= SLICE_LETTERS):
                letters += len(words[end])
                end += 1
            prefix, suffix, word, kind = node_pairs(words[first:end])
            yield pa.record_batch({"prefix": prefix, "suffix": suffix, "rank": ranks[first:end][word],
                                   "kind": kind.astype(np.int8)})
            first = end


def near_words(ranked: DataFrame) -> DataFrame:
    """How many words are one letter away from a word, and the first of them in rank.

    `ranked` has (word, rank).  Returns (rank, n_near, best) for words with a neighbour.
    Each neighbour is counted once: a removed letter among equal ones is taken to be the first.
    """
    entry = F.struct("rank", "kind")
    groups = (ranked.mapInArrow(_pairs, "prefix long, suffix long, rank long, kind byte")
              .groupBy("prefix", "suffix").agg(F.collect_list(entry).alias("words")).where(F.size("words") > 1))

    def near(one, two):
        return (one["rank"] != two["rank"]) & (
            F.when(one["kind"] == SPLIT, two["kind"] == SKIP).when(two["kind"] == SPLIT, one["kind"] == SKIP)
            .otherwise(F.lit(True)))

    def others(one):
        return F.transform(F.filter("words", lambda two: near(one, two)), lambda two: two["rank"])

    found = F.transform("words", lambda one: F.struct(one["rank"].alias("rank"), others(one).alias("near")))
    return (groups.select(F.explode(found).alias("one")).where(F.size("one.near") > 0)
            .groupBy("one.rank").agg(F.sum(F.size("one.near")).alias("n_near"), F.min(F.array_min("one.near")).alias("best")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: (rank, root) from (rank, form).

    Each step doubles how far a word looks ahead.  A form is at least twice as frequent as
    its word, so chains are short and never turn back.
    """
    ahead = forms.select("rank", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("rank").alias("root"), F.col("root").alias("next"))
        step = written(ahead.join(further, "root", "left").select("rank", F.coalesce("next", "root").alias("root"), "next"), SCRATCH)
        ahead = step.drop("next")
        if step.where("next is not null").isEmpty():
            return ahead


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of a corpus with their more frequent variants.

    `docs` has `doc_id` and `text`; other columns are ignored, a null text has no words and
    rows without an id are left out.  Returns one row for each word: `word`; `form`, its most
    frequent neighbour (ties: the first in code-point order) if that is at least twice as
    frequent as the word, else null; `root`, where following forms ends, the word itself
    without one; `n`, `n_near` and `form_n`, the counts of the word, its neighbours and its form.
    """
    # Ids rise with the sort order, so the most frequent neighbour is the one with the smallest rank.
    ranked = written(word_counts(docs).orderBy(F.desc("n"), "word").withColumn("rank", F.monotonically_increasing_id()), SCRATCH)
    near = written(near_words(ranked.select("word", "rank")), SCRATCH)
    best = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    words = written(ranked.join(near.join(best, "best"), "rank", "left")
                     .withColumn("has_form", F.coalesce(F.col("form_n") >= 2 * F.col("n"), F.lit(False))), SCRATCH)
    roots = follow_forms(words.where("has_form").select("rank", F.col("best").alias("form")))
    last = roots.join(ranked.select(F.col("rank").alias("root"), F.col("word").alias("last")), "root").select("rank", "last")
    return words.join(last, "rank", "left").select(
        "word", F.when(F.col("has_form"), F.col("form")).alias("form"), F.coalesce("last", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("has_form"), F.col("form_n")).alias("form_n"))
