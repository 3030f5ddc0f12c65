"""Spelling variants against a plain version."""

import collections
import random
import re
import zlib

import pytest

from shoplens.llm.spelling_variants import spelling_variants

from tests.llm.corpus import documents, texts


def _plain(rows):
    counts = collections.Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    shorter = {w: {w[:i] + w[i + 1:] for i in range(len(w))} for w in n}
    gaps = collections.defaultdict(set)
    for w in n:
        for i in range(len(w)):
            gaps[w[:i], w[i + 1:]].add(w)
    near = {w: {v for i in range(len(w)) for v in gaps[w[:i], w[i + 1:]]} - {w} | (shorter[w] & n.keys()) for w in n}
    for w in n:
        for v in shorter[w] & n.keys():
            near[v].add(w)
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in form.items()}
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = form[w], root, n[w], len(near[w]), n.get(form[w])
    return out


def _found(spark, rows):
    return {r.word: tuple(r)[1:] for r in spelling_variants(documents(spark, rows)).collect()}


def test_made_up_words(spark):
    pick = random.Random(2)
    words = ["".join(pick.choice("abÉé") for _ in range(pick.randint(4, 8))) for _ in range(400)]
    text = [pick.choice(words[:1 + int(len(words) * pick.random() ** 3)]) for _ in range(20_000)]
    rows = [(i, pick.choice([" ", ", ", "1"]).join(text[i * 50:i * 50 + 50])) for i in range(400)] + texts()
    rows += [(1000 + i, "x" * 30_000 + " " + "x" * 29_999 + "y" * (i % 2)) for i in range(8)]
    expected = _plain([r for r in rows if r[0] < 1000])
    found = _found(spark, rows)
    assert {w: v for w, v in found.items() if len(w) < 20_000} == expected
    assert sum(v[0] is not None for v in expected.values()) > 30 and any(v[0] != v[1] for v in expected.values() if v[0])
    long = {(len(w), w[-1]): v for w, v in found.items() if len(w) > 20_000}
    assert long[30_000, "x"][3] == 2 and long[29_999, "x"][1] == "x" * 30_000


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "word words")]])
def test_no_words(spark, rows):
    assert _found(spark, rows) == {}


def test_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()} == _plain([(r.doc_id, r.text) for r in docs.collect()])
