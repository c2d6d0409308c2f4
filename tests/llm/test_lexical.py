"""Ranked search against scores computed word by word."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from ledgerwatch.llm import lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string"


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, count):
    counted = [(d, Counter(terms(t))) for d, t in docs]
    texts, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scored = []
        for doc, c in counted:
            n = sum(c.values())
            length = 75 + 25 * n * texts // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * length))
                        for t in terms(text) if c[t])
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:count], 1)]
    return sorted(found)


def search(spark, docs, items, count=5):
    docs = spark.createDataFrame([(d, t, "x") for d, t in docs], SCHEMA).repartition(3)
    return sorted(map(tuple, lexical.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), count).collect()))


def rows(seed=5, number=300):
    pick = random.Random(seed)
    names = [f"w{int(pick.paretovariate(0.6)) % 400}" for _ in range(2000)] + ["É", "é", "中文", "Don", "don"]
    docs = [(i, " ".join(pick.choices(names, k=pick.choice([0, 1, 5, 40, 300])))) for i in range(number)]
    copies = [(number + i, docs[i % 7][1]) for i in range(60)]
    items = [(i, " ".join(pick.choices(names, k=pick.randint(0, 30)))) for i in range(25)]
    return [*docs, *copies, (9000, None), (9001, ""), (9002, "--- !"), (None, docs[0][1]), docs[3], (9003, "w1 " * 30_000)], [*items, (90, None), (91, "w1 w1, W1")]


def test_matches_plain_scores(spark):
    docs, items = rows()
    assert search(spark, docs, items) == plain(docs, items, 5)


def test_same_result_with_crowded_sketches_and_many_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical, "SKETCH", 3)
    monkeypatch.setattr(lexical, "QUERIES_PER_PASS", 10)
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", 4)
    monkeypatch.setattr(lexical, "SCORED_AT_ONCE", 2)
    docs, items = rows(8, 120)
    assert search(spark, docs, items) == plain(docs, items, 5)


def test_others_must_reach_the_lowest_kept_score():
    best = lexical.Best(queries=2, count=2)
    best.add(np.array([0, 0, 0, 1]), np.array([5, 6, 7, 5]), np.array([500, 900, 500, 0]))
    assert best.lowest.tolist() == [500, 1]
    assert best.doc.tolist() == [6, 5]


def test_empty_tables_and_repeated_items(spark):
    assert search(spark, [], [(1, "a")]) == []
    assert search(spark, [(1, "a b")], []) == []
    got = search(spark, [(1, "a b"), (2, "c")], [(1, "b"), (1, "a"), (None, "a")])
    assert got == plain([(1, "a b"), (2, "c")], [(1, "a")], 5)
