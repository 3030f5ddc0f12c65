"""Personal data: patterns, and terms that give protected entities away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern; each is a
protected entity.  Removing them is not enough where words around them reveal them, so
the corpus is asked how strongly a term points to an entity: the information a term
gives about an entity (pointwise mutual information, from co-occurrence counts) is
compared with the information that the entity itself carries.  Terms that disclose over
half of it are generalised, terms that disclose nearly all of it are removed, wherever in
the corpus they stand.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.value_filter import build_filter, may_hold
from shoplens.llm.words import split_words
from shoplens.session import enable_checkpoints

KINDS = ["email", "ip", "card", "phone"]
#: Words on either side of an entity whose co-occurrence with it is counted.
CONTEXT = 12
#: Texts that each term is taken to occur in besides those counted, with the entity at its
#: average rate: estimates from few texts are drawn towards no disclosure.
UNSEEN = 5
GENERALISE, REMOVE = 0.5, 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Walks from one @ to the next, which keeps long unbroken runs linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_patterns(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each pattern match, by kind and then start, in code points."""
    if not text:
        return []
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 16 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def spans_text(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_patterns(x.as_py()) for x in batch["text"]]
        columns = {"doc_id": batch["doc_id"]}
        columns |= {f"n_{k}": pa.array([sum(s[0] == k for s in f) for f in found], pa.int64()) for k in KINDS}
        columns["base_spans"] = pa.array([spans_text(f) for f in found], pa.string())
        yield pa.record_batch(columns)


def _entity(text: str, span: tuple[str, int, int]) -> int:
    value = text[span[1]:span[2]].lower() if span[0] in ("email", "ip") else _NOT_DIGIT.sub("", text[span[1]:span[2]])
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms around each entity, and an id of the context."""
    for batch in batches:
        rows = []
        for i, value in enumerate(batch["text"]):
            text = value.as_py()
            spans = find_patterns(text)
            if not spans:
                continue
            words = next(split_words(pa.array([text]), lower=True, punctuation=False))
            at = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            starts, ends = at[words.starts], at[words.ends]
            free = np.ones(len(starts), bool)
            for _, a, b in spans:
                free[(ends > a) & (starts < b)] = False
            for span in spans:
                before, after = np.searchsorted(starts, span[1]), np.searchsorted(starts, span[2])
                near = np.r_[max(0, before - CONTEXT):before, after:after + CONTEXT]
                near = near[near < len(starts)]
                near = near[free[near]]
                context = int(np.add.reduce(words.hashes[near]).view(np.int64)) if len(near) else 0
                rows += [(batch["doc_id"][i].as_py(), _entity(text, span), context, h)
                         for h in set(words.hashes[near].view(np.int64).tolist())]
        names = ["doc_id", "entity", "context", "term"]
        yield pa.record_batch([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)], names)


def _term_counts(wanted: np.ndarray):
    """In how many texts each wanted term occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"], lower=True, punctuation=False):
                near = may_hold(wanted, words.hashes)
                terms, which = np.unique(words.hashes[near].view(np.int64), return_inverse=True)
                pairs = np.unique(words.owner()[near] * len(terms) + which)
                yield pa.record_batch({"term": terms, "n": np.bincount(pairs % max(1, len(terms)), minlength=len(terms))})

    return run


def _occurrences(wanted: np.ndarray):
    """Where wanted terms stand outside of pattern matches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"], lower=True, punctuation=False):
                hits = np.flatnonzero(may_hold(wanted, words.hashes))
                rows = words.owner()[hits]
                at = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                begin = at[words.texts[rows]]
                starts, ends = at[words.starts[hits]] - begin, at[words.ends[hits]] - begin
                free = np.ones(len(hits), bool)
                for row in np.unique(rows).tolist():
                    one = slice(*np.searchsorted(rows, [row, row + 1]))
                    for _, a, b in find_patterns(batch["text"][words.first + row].as_py()):
                        free[one] &= (ends[one] <= a) | (starts[one] >= b)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array(words.first + rows[free])),
                    "term": words.hashes[hits[free]].view(np.int64), "start": starts[free], "end": ends[free]})

    return run


def estimate_disclosure(near: DataFrame, docs: DataFrame) -> DataFrame:
    """entity, term and share: how much of the entity's information the term gives.

    Contexts with the same words count once, so copies do not make a term look telling.
    Few meetings may be chance or near copies, so a term may stand elsewhere in at most as
    many texts as the square of the number of contexts that it shares with the entity.
    """
    seen = near.groupBy("entity").agg(F.countDistinct("context").alias("n_entity"))
    both = near.groupBy("entity", "term").agg(
        F.countDistinct("context").alias("n_both"), F.countDistinct("doc_id").alias("n_texts")).checkpoint()
    counts = (docs.select("text").mapInArrow(_term_counts(build_filter(both, "term")), "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n_term")))
    total = docs.count()
    rate = F.col("n_entity") / total
    given = (F.col("n_both") + UNSEEN * rate) / (F.col("n_both") + F.col("n_elsewhere") + UNSEEN)
    return (both.join(seen, "entity").join(counts, "term").withColumn("n_elsewhere", F.col("n_term") - F.col("n_texts"))
            .where("n_elsewhere <= n_both * n_both")
            .select("entity", "term", (F.log2(given / rate) / F.greatest(-F.log2(rate), F.lit(1e-9))).alias("share")))


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """All occurrences of terms that disclose an entity, near it or not: doc_id, start, end, action."""
    enable_checkpoints(docs.sparkSession)
    near = docs.select("doc_id", "text").mapInArrow(
        _contexts, "doc_id long, entity long, context long, term long").checkpoint()
    telling = (estimate_disclosure(near, docs).where(F.col("share") >= GENERALISE)
               .groupBy("term").agg(F.max("share").alias("share")).checkpoint())
    found = docs.select("doc_id", "text").mapInArrow(
        _occurrences(build_filter(telling, "term")), "doc_id long, term long, start long, end long")
    return found.join(telling, "term").select(
        "doc_id", "start", "end", F.when(F.col("share") >= REMOVE, "remove").otherwise("generalise").alias("action"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of each document.

    `docs` has a unique doc_id and text (null: empty).  Returns doc_id, the number of
    matches of each kind, base_sha256 (of the pattern spans, written kind:start:end and
    joined by commas) and spans (pattern spans, then disclosing terms as generalise and
    remove spans, each kind by start).  Offsets are code points, ends exclusive.
    """
    base = docs.select("doc_id", "text").mapInArrow(
        _describe, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string")
    one = F.struct("action", "start", F.concat_ws(":", "action", "start", "end").alias("span"))
    terms = disclosing_terms(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(one))["span"].alias("terms"))
    return base.join(terms, "doc_id", "left").select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base_spans", 256).alias("base_sha256"),
        F.concat_ws(",", F.nullif("base_spans", F.lit("")), "terms").alias("spans"))


def mask_text(text: str | None, spans: str | None) -> str | None:
    """`text` with every span masked: a tag for patterns and generalised terms, nothing
    for removed ones.  Where spans overlap, their union gets the first one's mask."""
    if not text or not spans:
        return text
    cuts = sorted((int(a), -int(b), kind) for kind, a, b in (s.split(":") for s in spans.split(",")))
    parts, done = [], 0
    for start, end, kind in cuts:
        if start >= done:
            parts += [text[done:start], {"remove": "", "generalise": "[TERM]"}.get(kind, f"[{kind.upper()}]")]
        done = max(done, -end)
    return "".join([*parts, text[done:]])


def _masked(spans: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [mask_text(t.as_py(), s.as_py()) for t, s in zip(batch["text"], batch[spans], strict=True)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(text, pa.string())).drop_columns([spans])

    return run


def sanitise(docs: DataFrame) -> DataFrame:
    """`docs` with personal data and disclosing terms masked in `text`; other columns stay."""
    name = "spans"
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    spans = find_personal_data(docs).where("spans <> ''").select("doc_id", F.col("spans").alias(name))
    joined = docs.join(spans, "doc_id", "left").select(*docs.columns, name)
    return joined.mapInArrow(_masked(name), docs.schema)
