"""Benchmark passages against a plain search for every window in every text."""

from __future__ import annotations

import random
import re

import pytest

from ledgerwatch.llm import contamination

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(text, items, window):
    own, hit, found, longest = words(text), set(), set(), 0
    for item_id, item in items:
        w = words(item)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for p in range(len(own) - size + 1):
                if own[p:p + size] == w[i:i + size]:
                    hit |= set(range(p, p + size))
                    found.add(item_id)
                    n = size
                    while p + n < len(own) and i + n < len(w) and own[p + n] == w[i + n]:
                        n += 1
                    longest = max(longest, n)
    return len(own), len(hit), sorted(found), longest, sorted(hit)


def rows_and_items():
    pick = random.Random(3)
    word = lambda: pick.choice(["a", "B", "c", "dd", "é", "x1", "of", "the"])
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate([3, 9, 10, 11, 25, 40, 0, 12])]
    items += [(8, None), (9, items[4][1]), (10, "of the")]
    texts = [None, "", "...", "of", "OF - the"]
    for _ in range(60):
        item = pick.choice(items)[1] or ""
        w = item.split()
        cut = pick.randint(0, len(w))
        texts.append(", ".join([word() for _ in range(pick.randint(0, 30))] + w[cut // 2:cut + 9] + [word() for _ in range(pick.randint(0, 9))]))
    texts += [" ".join(word() for _ in range(3000)), texts[-1], texts[-1]]
    return texts, items


@pytest.mark.parametrize("block", [1 << 25, 200])
def test_matches_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    texts, items = rows_and_items()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*items, (None, "a B")], "item_id long, text string")
    for r in contamination.find_contamination(docs, bench, 10).collect():
        c = r.contamination
        assert (c.n_words, c.n_hit, c["items"], c.longest, c.hit_words) == plain_search(texts[r.doc_id], items, 10), r.doc_id
        for p in c.places:
            own, item = words(texts[r.doc_id]), words(dict(items)[p.item_id])
            part = own[p.first_word:p.first_word + p.words]
            assert any(item[i:i + p.words] == part for i in range(len(item)))


def test_items_of_the_same_words_are_searched_once(spark):
    docs = spark.createDataFrame([(1, "the " * 20_000)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, "The" if k % 2 else "the.") for k in range(300)], "item_id long, text string")
    found = contamination.find_contamination(docs, bench).first().contamination
    assert (found["items"], found.n_hit, len(found.places)) == (list(range(300)), 20_000, 20_000)


def test_removal_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "five"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Two, three")], "item_id long, text string")
    assert {r.doc_id for r in contamination.remove_contaminated(docs, bench).collect()} == {2, 3}
    assert contamination.remove_contaminated(docs, bench.limit(0)).count() == 3
    assert contamination.find_contamination(docs.limit(0), bench).collect() == []
