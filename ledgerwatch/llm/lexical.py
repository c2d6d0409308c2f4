"""Ranked search of whole texts by the words of a list of queries.

Scores follow BM25 in whole numbers, so that they don't depend on the order in
which they are summed. Each document's impacts (what a term adds for its
frequency and the document's length) are folded into a short sketch: every term
has one coordinate by its hash, and a coordinate keeps the largest impact of its
terms. One matrix product of sketches and queries then bounds all scores from
above. A task scores documents exactly in descending order of their bounds,
until no bound reaches the lowest score that a query has kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.llm.bytetext import ALPHANUMERIC, look_up, text_slices, words

#: Coordinates of a sketch. More make the bounds tighter and the product dearer.
SKETCH = 512
#: Queries that one pass over the documents takes on: by number, and by bytes of their text.
QUERIES_PER_PASS, BYTES_PER_PASS = 8192, 16_000_000
#: Queries whose bounds are computed at once, and documents of each that are scored before its lowest score is looked at again.
QUERIES_AT_ONCE, SCORED_AT_ONCE = 512, 32


class Queries:
    """Queries as numbered terms with their number of occurrences."""

    def __init__(self, texts: list[str | None]):
        hashes, query, row = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for data, offsets in text_slices(pa.array(texts, pa.string())):
            found, first = words(data, offsets, ALPHANUMERIC)
            hashes.append(found)
            query.append(np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(first)))
            row += len(offsets) - 1
        self.number = row
        self.vocabulary, term = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs, self.times = np.unique(np.concatenate(query) * max(len(self.vocabulary), 1) + term, return_counts=True)
        self.query, self.term = np.divmod(pairs, max(len(self.vocabulary), 1))
        self.first = np.searchsorted(self.query, np.arange(row + 1))

    def occurrences(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of words of each text; then, for each of its terms that some query has, text * vocabulary size + term, ascending, and frequency."""
        hashes, first = words(data, offsets, ALPHANUMERIC)
        size = np.diff(first)
        term, known = look_up(self.vocabulary, hashes)
        text = np.repeat(np.arange(len(size)), size)
        return size, *np.unique(text[known] * len(self.vocabulary) + term[known], return_counts=True)


def _statistics(queries: Queries):
    """Per task: in how many texts each term is (by its number), how many texts have words (-1), and how many words (-2)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, texts, total = np.zeros(len(queries.vocabulary), np.int64), 0, 0
        for batch in batches:
            for data, offsets in text_slices(batch.column("text")):
                size, pairs, _ = queries.occurrences(data, offsets)
                holding += np.bincount(pairs % max(len(holding), 1), minlength=len(holding))
                texts, total = texts + int((size > 0).sum()), total + int(size.sum())
        some = np.flatnonzero(holding)
        yield pa.record_batch([pa.array(np.append(some, [-1, -2])), pa.array(np.append(holding[some], [texts, total]))], names=["what", "number"])
    return run


class Best:
    """The best documents that a task has found for each query."""

    def __init__(self, queries: int, count: int):
        self.count = count
        self.query, self.doc, self.score = np.zeros((3, 0), np.int64)
        self.lowest = np.ones(queries, np.int64)

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        """Take in scored documents; `lowest` becomes the score that others must reach."""
        query, doc, score = (np.concatenate(x) for x in ((self.query, query), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, query))
        order = order[score[order] > 0]
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.count]
        self.lowest[query[rank == self.count - 1]] = score[order[rank == self.count - 1]]
        self.query, self.doc, self.score = query[rank < self.count], doc[kept], score[kept]


def _search(queries: Queries, item_ids: np.ndarray, weights: np.ndarray, texts: int, total: int, count: int):
    """Each task's best `count` documents of every query."""
    terms = max(len(queries.vocabulary), 1)
    coordinate = (queries.vocabulary % np.uint64(SKETCH)).astype(np.int64)
    value = queries.times * weights[queries.term]
    #: What a query gives for each coordinate.
    lookup = np.zeros((SKETCH, queries.number))
    np.add.at(lookup, (coordinate[queries.term], queries.query), value)

    def scores(pairs: np.ndarray, impacts: np.ndarray, doc: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact scores of the given documents for the given queries."""
        size = queries.first[query + 1] - queries.first[query]
        row = np.repeat(np.arange(len(doc)), size)
        entry = np.arange(len(row)) + np.repeat(queries.first[query] - (np.cumsum(size) - size), size)
        at, known = look_up(pairs, doc[row] * terms + queries.term[entry])
        result = np.zeros(len(doc), np.int64)
        np.add.at(result, row[known], value[entry[known]] * impacts[at[known]])
        return result

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries.number, count)
        for batch in batches:
            ids, begin = batch.column("doc_id").to_numpy(zero_copy_only=False), 0
            for data, offsets in text_slices(batch.column("text")):
                size, pairs, times = queries.occurrences(data, offsets)
                length = 75 + 25 * size * texts // total if total else size
                impacts = 1_000_000_000 * times // (1000 * times + 12 * length[pairs // terms])
                own, begin = ids[begin:begin + len(size)], begin + len(size)
                for row in range(0, len(size), 1024):
                    low, high = np.searchsorted(pairs, [row * terms, (row + 1024) * terms])
                    sketch = np.zeros((min(1024, len(size) - row), SKETCH))
                    np.maximum.at(sketch, (pairs[low:high] // terms - row, coordinate[pairs[low:high] % terms]), impacts[low:high])
                    for first in range(0, queries.number, QUERIES_AT_ONCE):
                        bounds = sketch @ lookup[:, first:first + QUERIES_AT_ONCE]
                        query, doc = np.nonzero((bounds >= best.lowest[first:first + QUERIES_AT_ONCE]).T)
                        bound = bounds[doc, query]
                        order = np.lexsort((-bound, query))
                        query, doc, bound = query[order] + first, doc[order] + row, bound[order]
                        rank = np.arange(len(query)) - np.searchsorted(query, query)
                        while len(query):
                            now = rank < SCORED_AT_ONCE
                            best.add(query[now], own[doc[now]], scores(pairs, impacts, doc[now], query[now]))
                            left = ~now & (bound >= best.lowest[query])
                            query, doc, bound, rank = query[left], doc[left], bound[left], rank[left] - SCORED_AT_ONCE
        yield pa.record_batch([pa.array(item_ids[best.query]), pa.array(best.doc), pa.array(best.score)], names=["item_id", "doc_id", "score"])
    return run


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the `count` documents of `docs` that score highest for each of `items`.

    `docs` has doc_id and text, `items` item_id and text; other columns are
    ignored. Terms are runs of a-z (A-Z lower-cased), 0-9 and characters beyond
    ASCII, in whole texts. An item's term counts as often as it stands there.
    Only scores above 0 are returned, equal ones by ascending doc_id; ranks begin
    at 1. Null and empty texts have no terms and match nothing. Each row of `docs`
    is a document, also one that repeats another; a row without doc_id counts in
    the statistics, but isn't returned. Of rows of `items` that share an item_id,
    the one with the smallest text counts; those without item_id are left out.

    Items are taken in passes of bounded size, each with two scans of the documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min(F.col("text").cast("string")).alias("text"))
    size = items.agg(F.count(F.lit(1)).alias("number"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    passes = max(-(-size.number // QUERIES_PER_PASS), -(-size.bytes // BYTES_PER_PASS), 1)
    found = None
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow()
        queries = Queries(block.column("text").to_pylist())
        counted = docs.select("text").mapInArrow(_statistics(queries), "what long, number long").groupBy("what").agg(F.sum("number").alias("number")).toArrow()
        numbers = dict(zip(counted.column("what").to_pylist(), counted.column("number").to_pylist(), strict=True))
        texts, total = numbers.get(-1, 0), numbers.get(-2, 0)
        weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * numbers.get(t, 0) + 1))) for t in range(len(queries.vocabulary))], np.int64)
        search = _search(queries, block.column("item_id").to_numpy(), weights, texts, total, count)
        part = docs.where("doc_id IS NOT NULL").mapInArrow(search, "item_id long, doc_id long, score long")
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
