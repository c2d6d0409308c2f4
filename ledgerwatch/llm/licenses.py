"""License notices in texts: exact phrases, and runs of words that contain most of a notice's words.

The second part is a set-similarity join between the runs of words of all texts
and a list of notices. A run is somewhat longer than the notice, begins at any
word and goes on across line breaks, as notices are often wrapped. It matches
when it has at least a given share of the notice's distinct words. The notices'
words are ordered by how many documents have them, rarest first. A matching run
must have one of a notice's first few words, so an index of those alone finds
the places around which runs are compared.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Notices as licensors publish them, and the license's label.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
}
CONTAINMENT = 0.9
#: Words of a run for each word of the notice: room for a few others between them, as in "under the terms of the".
ROOM = 1.5

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _phrase_pattern(phrases: list[str]) -> str:
    """Matches before each place where a phrase's words stand, in either case of a-z."""
    inner = "|".join(_GAP.join(p.split()) for p in phrases)
    return f"(?i)(?<!{_WORD})(?=(?:{inner})(?!{_WORD}))"


def _all_words(text: Column) -> Column:
    """All words of a text in lower case, with empty strings where it begins or ends otherwise."""
    return F.split(F.lower(text), _GAP)


def _words_before(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{_WORD}+")).cast("long")


def word_order(docs: DataFrame, notices: dict[str, str]) -> list[str]:
    """The distinct words of the notices, from the one that fewest texts have to the most common."""
    words = sorted({w for n in notices for w in n.split()})
    found = F.array_intersect(_all_words(F.col("text")), F.array(*map(F.lit, words)))
    counts = {r.word: r["count"] for r in docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()}
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def _notice_matches(text: Column, own: Column, order: list[str], notices: dict[str, str], share: float) -> Column:
    """array<struct<label, score>> of the notices that runs of words in `text` contain; `own` has the text's words that are in notices."""
    sets = [(sorted(set(n.split()), key=order.index), label, math.ceil(ROOM * len(n.split()))) for n, label in notices.items()]
    least = [math.ceil(share * len(words)) for words, _, _ in sets]
    index: dict[str, list[int]] = {}
    for k, (words, _, _) in enumerate(sets):
        for word in words[:len(words) - least[k] + 1]:
            index.setdefault(word, []).append(k + 1)
    none = F.array().cast("array<struct<label:string,score:double>>")
    if not index:
        return none
    literal = lambda words: F.array(*map(F.lit, words))
    lists = F.create_map(*[x for word, entries in sorted(index.items()) for x in (F.lit(word), literal(entries))])
    table = F.array(*[F.struct(literal(words).alias("words"), F.lit(label).alias("label"), F.lit(run).alias("run"), F.lit(n).alias("least"))
                      for (words, label, run), n in zip(sets, least, strict=True)])
    shared = lambda words, notice: F.size(F.array_intersect(words, notice["words"]))

    def of_words(words: Column) -> Column:
        places = F.filter(F.transform(words, lambda w, at: F.struct(at.alias("at"), F.try_element_at(lists, w).alias("entries"))),
                          lambda p: p["entries"].isNotNull())
        # All runs that hold the word at a place lie in the words near it.
        near = F.flatten(F.transform(places, lambda p: F.transform(
            F.transform(p["entries"], lambda k: F.element_at(table, k)), lambda notice: F.struct(
                notice.alias("notice"), F.slice(words, F.greatest(F.lit(1), p["at"] + 2 - notice["run"]), 2 * notice["run"] - 1).alias("words")))))
        near = F.filter(near, lambda c: shared(c["words"], c["notice"]) >= c["notice"]["least"])
        best = F.transform(near, lambda c: F.struct(c["notice"].alias("notice"), F.array_max(F.transform(
            F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(c["words"]) - c["notice"]["run"] + 1)),
            lambda start: shared(F.slice(c["words"], start, c["notice"]["run"]), c["notice"]))).alias("shared")))
        return F.transform(F.filter(best, lambda c: c["shared"] >= c["notice"]["least"]), lambda c: F.struct(
            c["notice"]["label"].alias("label"), (c["shared"] / F.size(c["notice"]["words"])).alias("score")))

    words = F.array_remove(F.split(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), _GAP), "")
    # Few texts have enough of a notice's words at all.
    enough = [F.size(F.array_intersect(own, literal(words))) >= n for (words, _, _), n in zip(sets, least, strict=True)]
    return F.when(reduce(or_, enough), F.transform(F.array(words), of_words)[0]).otherwise(none)


def find_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  share: float = CONTAINMENT) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with the licenses that its text names.

    n_words counts words: runs of a-z in either case, 0-9 and characters beyond
    ASCII. n_base counts the places of all `phrases`, first_word and last_word
    are the smallest and largest word number at which one starts, from 0, or
    null. base_labels and labels are sorted and joined with commas: those of the
    phrases, and those with the `notices` of which some run of words, ROOM times
    as long, has at least `share` of the distinct words. score is the largest such
    share, or 0. A null text is empty: it has no words and no labels.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    text, every = F.col("text"), F.lit(_phrase_pattern(list(phrases)))
    counts = {}
    for phrase, label in phrases.items():
        counts.setdefault(label, []).append(phrase)
    matches = _notice_matches(text, F.col("own"), word_order(docs, notices), notices, share)
    wanted = sorted({w for p in [*phrases, *notices] for w in p.split()})
    literal = lambda words: F.array(*map(F.lit, words))
    # Most texts lack the words of every phrase and notice, and are done with here.
    found = docs.select("doc_id", "text", _all_words(text).alias("words")).select(
        "doc_id", "text", F.size(F.array_remove("words", "")).cast("long").alias("n_words"), F.array_intersect("words", literal(wanted)).alias("own"))
    complete = [F.size(F.array_except(literal(p.split()), F.col("own"))) == 0 for p in phrases]
    found = found.select(
        "doc_id", "text", "n_words", F.when(reduce(or_, complete, F.lit(False)), F.regexp_like(text, every)).otherwise(False).alias("named"),
        matches.alias("notices"))
    places = sum((F.regexp_count(text, F.lit(_phrase_pattern([p]))) for p in phrases), F.lit(0))
    labels = F.array_compact(F.array(*[F.when(F.regexp_like(text, F.lit(_phrase_pattern(p))), F.lit(label)) for label, p in counts.items()]))
    none = F.array().cast("array<string>")
    found = found.select(
        "doc_id", "n_words", F.when(F.col("named"), places).otherwise(0).cast("long").alias("n_base"),
        F.when(F.col("named"), _words_before(F.regexp_extract(text, "(?s)^(.*?)" + _phrase_pattern(list(phrases)), 1))).alias("first_word"),
        F.when(F.col("named"), _words_before(F.regexp_extract(text, "(?s)^(.*)" + _phrase_pattern(list(phrases)), 1))).alias("last_word"),
        F.when(F.col("named"), F.array_sort(labels)).otherwise(none).alias("base"), "notices")
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat("base", "notices.label"))), ",").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"))
