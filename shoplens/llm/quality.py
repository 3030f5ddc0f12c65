"""Quality rules: text statistics and a learned decision list.

`text_statistics` measures whole texts.  `learn_rules` fits an ordered list of
threshold conjunctions for poor texts by sequential covering: each rule grows on
one part of the labelled rows, condition by condition, is pruned on the other part,
and the rows it covers are taken out before the next rule is sought.
`keep_expression` turns the list into one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shoplens.llm.words import U64, Words, full_runs, mix, runs, split_words
from shoplens.session import enable_checkpoints

MIN_WORDS = 50
#: Labelled rows used for learning, taken in the order of a hash of their id.
MAX_LABELLED = 20_000
MAX_RULES = 12
MIN_PRECISION = 0.9
MIN_COVERED = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_digits", "n_upper", "longest_word"]
#: What rules may test, as SQL over the counts.
FEATURES = {
    "n_words": "n_words",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "digits_per_word": "n_digits / greatest(n_words, 1)",
    "upper_per_word": "n_upper / greatest(n_words, 1)",
    "longest_word": "longest_word",
}

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_UPPER = np.isin(np.arange(256), range(65, 91))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated(words: Words, size: int) -> np.ndarray:
    """Marks words inside a window of `size` words that its text holds twice or more."""
    first = full_runs(words.offsets, size)
    keys = mix(runs(words.hashes, size)[first] + mix(words.owner()[first].astype(U64)))
    _, group, counts = np.unique(keys, return_inverse=True, return_counts=True)
    twice = first[counts[group] > 1]
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + size, -1)
    return np.cumsum(edge[:-1]) > 0


def _measure(words: Words) -> dict[str, np.ndarray]:
    data, texts, offsets = words.data, words.texts, words.offsets
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = letters[words.ends] - letters[words.starts]
    owner = words.owner()
    longest = np.zeros(len(texts) - 1, np.int64)
    np.maximum.at(longest, owner, chars)
    distinct = np.unique(mix(words.hashes + mix(owner.astype(U64))), return_index=True)[1]
    raw, dup, lines = data.tobytes(), [], []
    for a, b in zip(texts[:-1].tolist(), texts[1:].tolist(), strict=True):
        full = [x for x in raw[a:b].split(b"\n") if x and not x.isspace()]
        lines.append(len(full))
        dup.append(len(full) - len(set(full)))
    return {
        "n_words": np.diff(offsets), "word_chars": _per_text(chars, offsets), "n_symbols": _per_text(_SYMBOL[data], texts),
        "n_dup_lines": np.array(dup), "n_repeat_words": _per_text(_repeated(words, 3), offsets), "n_lines": np.array(lines),
        "n_distinct_words": np.bincount(owner[distinct], minlength=len(texts) - 1),
        "n_digits": _per_text(_DIGIT[data], texts), "n_upper": _per_text(_UPPER[data], texts), "longest_word": longest,
    }


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch["text"]):
            found = {k: v.astype(np.int64) for k, v in _measure(words).items()}
            yield pa.record_batch({"doc_id": batch["doc_id"].slice(words.first, len(words.texts) - 1)} | found)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, the counts in COUNTS and the ratios in FEATURES for each whole text.
    A null or empty text has zero for all of them."""
    counts = docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))
    return counts.withColumns({k: F.expr(v) for k, v in FEATURES.items() if k != v})


def _best_condition(rows: pd.DataFrame, bad: np.ndarray, rule: list[Condition]) -> Condition | None:
    """The condition that adds most information about poor texts (FOIL's gain)."""
    before, best, gain = np.log2(bad.mean()), None, 1e-6
    for feature in FEATURES:
        values = rows[feature].to_numpy()
        order = np.argsort(values, kind="stable")
        ordered, hits = values[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(ordered[1:] > ordered[:-1])
        if not len(cuts):
            continue
        for above in (False, True):
            covered = len(rows) - cuts - 1 if above else cuts + 1
            found = hits[-1] - hits[cuts] if above else hits[cuts]
            with np.errstate(divide="ignore", invalid="ignore"):
                gains = np.where((found > 0) & (covered >= MIN_COVERED), found * (np.log2(found / covered) - before), 0)
            k = int(np.argmax(gains))
            if gains[k] > gain:
                gain, best = gains[k], Condition(feature, above, float((ordered[cuts[k]] + ordered[cuts[k] + 1]) / 2))
    return best


def _covers(rule: list[Condition], rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(rows), bool), *(c.holds(rows) for c in rule)])


def _grow(rows: pd.DataFrame, bad: np.ndarray) -> list[Condition]:
    rule: list[Condition] = []
    while bad.any() and not bad.all() and len(rule) < 6:
        condition = _best_condition(rows, bad, rule)
        if condition is None:
            break
        inside = condition.holds(rows)
        rule, rows, bad = [*rule, condition], rows[inside], bad[inside]
    return rule


def _prune(rule: list[Condition], rows: pd.DataFrame, bad: np.ndarray) -> list[Condition]:
    """Drop the last conditions as long as the rule does better on rows it did not grow on."""
    def worth(r: list[Condition]) -> float:
        inside = _covers(r, rows)
        return (2 * bad[inside].sum() - inside.sum()) / max(1, inside.sum())

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=[])


def learn_rules(rows: pd.DataFrame) -> list[list[Condition]]:
    """An ordered list of rules for poor texts, from rows with FEATURES and `quality`
    (0: poor).  Rules of a precision under MIN_PRECISION on held-back rows end the list."""
    rules: list[list[Condition]] = []
    rows = rows.sample(frac=1, random_state=7).reset_index(drop=True)
    held = np.arange(len(rows)) % 3 == 0
    while len(rules) < MAX_RULES:
        bad = rows["quality"].to_numpy() == 0
        rule = _prune(_grow(rows[~held], bad[~held]), rows[held], bad[held])
        inside = _covers(rule, rows)
        checked = inside & held
        if not rule or inside.sum() < MIN_COVERED or bad[inside].mean() < MIN_PRECISION or \
                checked.any() and bad[checked].mean() < MIN_PRECISION:
            break
        rules.append(rule)
        rows, held = rows[~inside], held[~inside]
    return rules


def keep_expression(rules: list[list[Condition]]) -> Column:
    """False where a rule of the list holds, else true."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        test = rule[0].column()
        for condition in rule[1:]:
            test = test & condition.column()
        verdict = verdict.when(test, F.lit(False))
    return verdict.otherwise(F.lit(True))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for each document.

    `docs` has doc_id and text, `labels` doc_id and quality (0 poor, 1 good; null is
    ignored).  `base_failed`: fewer than MIN_WORDS words, or over half of them inside
    repeated three-word windows.  `kept`: not base_failed, and no learned rule holds.
    Without labelled rows there are no learned rules.
    """
    enable_checkpoints(docs.sparkSession)
    found = text_statistics(docs).withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > 50 * n_words")).checkpoint()
    known = found.where("not base_failed").join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED).select(*FEATURES, "quality").coalesce(1).toPandas()
    return found.withColumn("kept", ~F.col("base_failed") & keep_expression(learn_rules(sample)))
