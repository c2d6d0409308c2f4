"""Nearest vectors against a full comparison."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerwatch.llm import neighbours


def exact(vectors, query_id, count):
    query = vectors[query_id]
    scores = sorted((-float(np.dot(v, query)), k) for k, v in vectors.items() if k != query_id)
    return {k for _, k in scores[:count]}


@pytest.mark.parametrize("scaled", [False, True])
def test_recall(spark, monkeypatch, scaled):
    monkeypatch.setattr(neighbours, "VECTORS_PER_BLOCK", 2500)
    pick = np.random.default_rng(0)
    data = pick.normal(size=(6000, 64))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    data *= pick.uniform(0.5, 2, (6000, 1)) if scaled else 1
    vectors = {k: v.astype(np.float32).astype(float) for k, v in enumerate(data)}
    df = spark.createDataFrame([(k, v.tolist()) for k, v in vectors.items()], "vec_id long, embedding array<float>")
    got = neighbours.nearest_vectors(df, df.where("vec_id % 50 = 0")).collect()
    assert len(got) == 120 * 20
    nearest = {k: exact(vectors, k, 20) for k in range(0, 6000, 50)}
    hits = sum(r.vec_id in nearest[r.query_id] for r in got)
    assert hits / len(got) >= 0.9
    for r in got[:200]:
        assert r.score == pytest.approx(float(np.dot(vectors[r.query_id], vectors[r.vec_id])), abs=1e-12)


def test_few_vectors_ties_and_unusable_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [-1.0, 0.5]), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [nan, 1.0]),
            (8, [inf, 1.0]), (9, []), (None, [1.0, 1.0]), (10, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    got = neighbours.nearest_vectors(df, df).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got if r.query_id < 2] == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (1, 1, 0), (1, 2, 2), (1, 3, 3)]
    assert {r.query_id for r in got} == {0, 1, 2, 3}
    assert neighbours.nearest_vectors(df.limit(0), df).collect() == []
    assert neighbours.nearest_vectors(df, df.limit(0)).collect() == []


def test_repeated_rows_take_no_other_vectors_place(spark):
    pick = np.random.default_rng(3)
    rows = [(k, pick.normal(size=8).tolist()) for k in range(40)]
    df = spark.createDataFrame([*rows, *rows[:1] * 5, *rows[7:8] * 30], "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(df, df.where("vec_id = 0")).orderBy("rank").collect()
    vectors = {k: np.array(v) for k, v in rows}
    assert {r.vec_id for r in got} == exact(vectors, 0, 20) and [r.rank for r in got] == list(range(1, 21))
