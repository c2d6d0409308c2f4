"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, values string, size string"


def plain(rows, every):
    usable = {}
    for i, v, label, *_ in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label, [math.floor(x * 256) for x in v])
        usable[i] = min(usable.get(i, row), row)
    found = []
    for anchor, (label, v) in usable.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != anchor and len(w) == len(v))
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            inside = [(i, -s) for s, i, other in scored if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            found += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(inside[:3], 1)]
    return sorted(found)


def rows(number, seed, labels=4):
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 0.4) for _ in range(6)] for _ in range(labels + 2)]
    made = [(i, [c + pick.gauss(0, 0.3) for c in pick.choice(centres)], pick.randrange(labels), "x", "y") for i in range(number)]
    same = [(number + i, [0.5] * 6, i % labels, "x", "y") for i in range(80)]
    none = [(5000 + i, [0.0] * 6, i % 3, "x", "y") for i in range(12)]
    odd = [(6000, None, 1), (6010, [0.1, None, 0.0, 0.0, 0.0, 0.0], 1), (6020, [float("nan")] * 6, 1), (6030, [float("inf")] * 6, 1), (6040, [0.2] * 6, None),
           (None, [0.2] * 6, 1), (6050, [0.3, 0.1], 1), (6060, [0.2, 0.4], 1), (6070, [0.2, 0.3], 2), (6080, [], 2), (7000, [9000.0] * 6, 1), (7010, [8000.0] * 6, 1), (7020, [7000.0] * 6, 2)]
    return [*made, *same, *none, *[(*r, "x", "y") for r in odd], made[3], made[10], (20, [0.9] * 6, 0, "x", "y")]


def mine(spark, data, every=10):
    vectors = spark.createDataFrame(data, SCHEMA).repartition(5)
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("bytes_per_pass", [64_000_000, 800])
def test_matches_all_pairs(spark, monkeypatch, bytes_per_pass):
    monkeypatch.setattr(hard_negatives, "BYTES_PER_PASS", bytes_per_pass)
    monkeypatch.setattr(hard_negatives, "VECTORS_AT_ONCE", 16)
    data = rows(300 if bytes_per_pass > 800 else 60, 4)
    want = plain(data, 10 if bytes_per_pass > 800 else 40)
    assert len(want) > 30
    assert mine(spark, data, 10 if bytes_per_pass > 800 else 40) == want


def test_empty_table_and_no_anchor(spark):
    assert mine(spark, []) == []
    assert mine(spark, [(1, [0.5], 1, "", ""), (2, [0.5], 2, "", "")]) == []


def test_large_components_stay_exact(spark):
    data = [(0, [4000.3, 9000.1], 1, "", ""), (1, [9000.7, 9000.9], 1, "", ""), (2, [8000.1, 7000.3], 2, "", ""), (3, [1e300, 1.0], 2, "", "")]
    assert mine(spark, data) == plain(data[:3], 10) != []
