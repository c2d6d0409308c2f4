"""Token counts against a plain search for the best segmentation of each word."""

from __future__ import annotations

import random

from ledgerwatch.llm.token_counts import SPACE, default_vocabulary, with_token_counts


def plain_count(word, scores):
    data = (SPACE + word).encode()
    pieces = {p.encode(): s for p, s in scores.items()}
    longest, unknown = max(map(len, pieces)), min(scores.values()) - 10_000
    best = [(0, 0)]
    for end in range(1, len(data) + 1):
        ways = [(best[end - 1][0] + unknown, best[end - 1][1] - 1)]
        for start in range(max(0, end - longest), end):
            if data[start:end] in pieces:
                ways.append((best[start][0] + pieces[data[start:end]], best[start][1] - 1))
        best.append(max(ways))
    return -best[-1][1]


def check(spark, texts, scores):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = with_token_counts(docs, scores).collect()
    assert len(got) == len(texts)
    for r in got:
        words = (texts[r.doc_id] or "").split()
        assert (r.tokens.n_words, r.tokens.n_tokens) == (len(words), sum(plain_count(w, scores) for w in words))


def test_matches_plain_segmentation(spark):
    pick = random.Random(9)
    scores = {SPACE: -900, "a": -700, "b": -800, "ab": -1500, "aba": -1600, SPACE + "a": -1000, "é": -900, "bab": -1500, "aaaa": -2000}
    texts = [None, "", " ", *(" ".join("".join(pick.choices("aabé中", k=pick.randint(1, 12))) for _ in range(pick.randint(0, 9))) for _ in range(300))]
    check(spark, [*texts, "ab" * 3000], scores)


def test_real_vocabulary_and_empty_table(spark):
    scores = default_vocabulary()
    check(spark, ["The quick brown fox", "internationalization of naïve tokenizers"], scores)
    assert with_token_counts(spark.createDataFrame([], "text string"), scores).collect() == []
