"""License phrases and notices against a plain scan of every text."""

from __future__ import annotations

import math
import random
import re
import textwrap

from ledgerwatch.llm.licenses import CONTAINMENT, NOTICES, PHRASES, ROOM, find_licenses

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_scan(text):
    own, places, base = words(text), [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(own)) if own[i:i + len(p)] == p]
        places += at
        base |= {label} if at else set()
    labels, score = set(base), 0.0
    for notice, label in NOTICES.items():
        n, run = set(notice.split()), math.ceil(ROOM * len(notice.split()))
        if len(n & set(own)) < CONTAINMENT * len(n):
            continue
        share = max(len(n & set(own[i:i + run])) for i in range(max(1, len(own) - run + 1))) / len(n)
        if share >= CONTAINMENT:
            labels.add(label)
            score = max(score, share)
    return (len(own), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), round(score, 9))


def test_matches_plain_scan(spark):
    pick = random.Random(4)
    parts = [*PHRASES, *NOTICES, "Apache License, Version 2.0", "CC BY-NC 4.0", "sunder the mit license", "under the MIT licenses",
             "under the mit\nlicense", "éunder the mit license", "cc by nc cc by nc", "license", "the", "of", "ſ K", "\n", "—", "2"]
    texts = [None, "", "\n", *parts]
    for _ in range(400):
        chosen = pick.choices(parts, k=pick.randint(1, 6))
        cut = [" ".join(w for w in p.split(" ") if pick.random() > 0.04) for p in chosen]
        texts.append(pick.choice([" ", ", ", "\n", ". "]).join(c.upper() if pick.random() < 0.2 else c for c in cut))
    texts.append("the mit " * 40_000 + PHRASES.copy().popitem()[0])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = find_licenses(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (*r[1:7], round(r.score, 9)) == plain_scan(texts[r.doc_id]), texts[r.doc_id][:200]


def test_wrapped_notices_and_scattered_words(spark):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed",
        "gpl": "This work by its authors is licensed under the GNU General Public License, version 3"}
    rows = [("some text before\n" + "\n".join(f" * {line}" for line in textwrap.wrap(n, width)), label)
            for label, n in notices.items() for width in (20, 45, 70, 1000)]
    rows += [("Released under the terms of the\nMIT license", "mit"),
             (" and so on ".join(["the report was released", "under review", "at mit", "without a license"] * 50), "")]
    got = find_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(got, key=lambda r: r.doc_id)] == [label for _, label in rows]


def test_characters_beyond_16_bits_dont_shift_places(spark):
    texts = ["\U0001F600" * 10 + " under the MIT license", "\U0001F600 " * 10 + "Under-the mit \U0001F600 license, under the MIT license. cc by nc"]
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.first_word, r.last_word, r.n_base) for r in got] == [(1, 1, 1), (15, 19, 2)]


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
