"""Mixing sources: targets against step-by-step sharing, and what is taken against the targets."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from ledgerwatch.llm import mixing


def shared_out(sizes, weights, most):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, float(sum(sizes.values())), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not above:
            return target | {s: unit * weight[s] for s in open_}
        for s in above:
            target[s] = float(most * sizes[s])
            left -= target[s]
        open_ -= above
    return target


def documents(pick):
    rows = [(i, " ".join(["w"] * pick.randint(0, 30)), pick.choice(["a", "a", "a", "a", "a", "b", "B", "é", None])) for i in range(3000)]
    return [*rows, (3000, None, "a"), (3001, "x " * 900, "tiny"), (None, "no id", "b"), (7, "two\nwords", "empty"), (8, "", "blank"), *rows[:3]]


@pytest.mark.parametrize(("limit", "bits"), [(0, 12), (1 << 23, 4)])
def test_targets_and_taken(spark, monkeypatch, limit, bits):
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(mixing, "_BUCKET_BITS", bits)
    rows = documents(random.Random(2))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, size int").repartition(7)
    got = mixing.mixed_sizes(docs).collect()
    assert len(got) == len(rows)
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += count(text)
    targets = shared_out(sizes, (5, 2, 1), 3)
    by_id = {i: (text, source) for i, text, source in rows if i not in (7, 8)}
    taken = defaultdict(int)
    for r in got:
        if r.doc_id in by_id:
            text, source = by_id[r.doc_id]
            assert (r.size, r.source_size) == (count(text), sizes[source])
            assert r.target == pytest.approx(targets[source])
            assert r.taken <= 3 * r.size
            taken[source] += r.taken
    for source in ("a", "B", "é", None):
        assert abs(taken[source] - targets[source]) <= 60, source
    assert sorted(map(str, mixing.mixed_sizes(docs).collect())) == sorted(map(str, got))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sum(count(r.text) for r in mixed.collect()) == sum(r.taken for r in got)


def test_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mixed_sizes(docs).collect() == []
    blank = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert [(r.size, r.target, r.taken) for r in mixing.mixed_sizes(blank).collect()] == [(0, 0.0, 0)] * 2
