"""Similar documents against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from ledgerwatch.llm.similar_sets import similar_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(text) for i, text in rows}
    label = {i: i for i in sets}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                label[b] = a
    return {i: (len(sets[i]), top(i)) for i in sets}


def changed(words, rate, pick):
    return [pick.choice("pqrst") * 3 if pick.random() < rate else w for w in words]


def test_matches_all_pairs(spark):
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=3))
    passage = [word() for _ in range(60)]
    rows = [None, "", " \t\n", "one", "ONE", "one two three", "one two three four five", "é À ß x y z", "É À ß x y z"]
    for _ in range(60):
        base = [word() for _ in range(pick.randint(5, 120))]
        rows += [" ".join(base)] * pick.randint(1, 2)
        rows += [" ".join(changed(base, pick.choice([0.01, 0.03, 0.06]), pick)) for _ in range(pick.randint(0, 5))]
    # Documents made up mostly of one passage, near the threshold, and a chain of drifting copies.
    rows += [" ".join(passage + [word() for _ in range(pick.randint(0, 25))]) for _ in range(60)]
    drift = [word() for _ in range(100)]
    for k in range(40):
        drift[k * 2] = word()
        rows.append(" ".join(drift))
    rows = list(enumerate(rows))
    pick.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, n string, set_id long")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == brute_force(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(docs).collect() == []
