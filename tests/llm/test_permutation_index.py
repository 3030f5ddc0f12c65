"""Neighbours from the permutation index against a full comparison."""

import numpy as np

from shoplens.llm import permutation_index
from shoplens.llm.permutation_index import InvertedFile, nearest_neighbours, nearest_pivots

SCHEMA = "vec_id long, embedding array<float>, ids int, rank int"


def _full(rows, asked, k=10):
    sound = {i: np.array(v, np.float32).astype(float) for i, v, *_ in rows
             if v is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in sorted(asked & sound.keys()):
        near = sorted((float(np.sqrt(((v - sound[q]) ** 2).sum())), i) for i, v in sound.items() if i != q)
        out[q] = near[:k]
    return out


def _found(spark, rows, asked):
    frame = spark.createDataFrame(rows, SCHEMA)
    out = {}
    for r in nearest_neighbours(frame, frame.where(frame.vec_id.isin(list(asked)))).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


def _same(found, expected):
    assert found.keys() == expected.keys()
    for q in found:
        assert [i for _, i in found[q]] == [i for _, i in expected[q]]
        assert np.allclose([s for s, _ in found[q]], [s for s, _ in expected[q]], atol=1e-12)


def test_recall_and_copies(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "BLOCK", 500)
    monkeypatch.setattr(permutation_index, "SLICE", 12)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + draw.normal(size=16) * .4).tolist(), 1, 1) for i in range(2000)]
    rows += [(i, [1.0] * 16, 1, 1) for i in range(2000, 3000)]  # one very common vector
    asked = set(range(0, 3000, 100))
    found, expected = _found(spark, rows, asked), _full(rows, asked)
    hits = sum(len({i for _, i in found[q]} & {i for _, i in expected[q]}) for q in expected)
    assert hits >= 0.95 * 10 * len(expected)
    _same({q: found[q] for q in found if q >= 2000}, {q: expected[q] for q in expected if q >= 2000})


def test_odd_vectors_and_few_rows(spark):
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]
    rows = [(100 * i, v, 1, 1) for i, v in enumerate(odd)]
    assert _found(spark, [], set(range(9))) == _found(spark, rows[:5], {0, 100, 400}) == {}
    rows += [(1000 + i, [float(i % 4)] + [1.0] * 15, 1, 1) for i in range(8)]
    asked = {0, 100, 200, 300, 400, 500, 600, 1000, 1003}
    _same(_found(spark, rows, asked), _full(rows, asked))


def test_footrule_distance():
    draw = np.random.default_rng(1)
    named = nearest_pivots(draw.normal(size=(50, 8)), draw.normal(size=(128, 8)))
    places = [{p: at for at, p in enumerate(row)} for row in named.tolist()]
    expected = [sum(abs(places[0].get(p, 64) - other.get(p, 64)) for p in places[0].keys() | other.keys()) for other in places]
    assert InvertedFile(named).footrule(named[0]).tolist() == expected
