"""Passages of benchmark items in training texts, found through suffix arrays.

Each task sorts the suffixes of its texts, some megabytes at a time (a shard),
and binary-searches every suffix of every benchmark item in them. A suffix's
neighbours in the array give its longest verbatim match, and the range of
suffixes that begin with its first words gives every place of that window.
Only places followed by enough words that occur in some item are sorted, since
no match can begin elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.bytetext import ALPHANUMERIC, expand, list_array, mix, text_slices, words
from ledgerwatch.session import new_run_dir

WINDOW = 10
#: Benchmark text that one pass over the documents holds in each task.
BLOCK_BYTES = 32_000_000

_PLACES = "array<struct<item_id:bigint,first_word:bigint,words:bigint>>"
MATCHES = f"struct<n_words:bigint,n_hit:bigint,items:array<bigint>,longest:bigint,places:{_PLACES},hit_words:array<bigint>>"


class Shard:
    """The sorted suffixes of some texts, in numbered words; 0 stands for a word no item has."""

    def __init__(self, numbers: np.ndarray, ends: np.ndarray, shortest: int, longest: int):
        """`ends`: for each word, the end of its text. Suffixes compare by up to `longest` words."""
        stops = np.append(np.flatnonzero(numbers == 0), len(numbers))
        places = np.arange(len(numbers))
        self.reach = np.minimum(stops[np.searchsorted(stops, places)], ends) - places
        self.words = np.append(numbers, 0)
        suffixes = np.flatnonzero(self.reach >= shortest)
        # Doubling: sorted by their first k words, suffixes are sorted by 2k through the order of what follows.
        run = expand(*_runs(suffixes, self.reach))
        rank, k = np.zeros(len(numbers) + 1, np.int64), 1
        rank[run] = self.words[run]
        while k < longest and len(run):
            after = np.where(self.reach[run] > k, rank[np.minimum(run + k, len(numbers))], 0)
            _, order = np.unique(rank[run] * (rank.max() + 1) + after, return_inverse=True)
            rank[run] = order + 1
            k *= 2
        self.suffixes = suffixes[np.argsort(rank[suffixes], kind="stable")]

    def compare(self, at: np.ndarray, wanted: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words each suffix shares with its row of `wanted`, and whether it sorts before the row's first `lengths`."""
        place = self.suffixes[np.minimum(at, len(self.suffixes) - 1)]
        shared, live = np.zeros(len(at), np.int64), np.arange(len(at))
        before = np.zeros(len(at), bool)
        for k in range(wanted.shape[1]):
            live = live[lengths[live] > k]
            if not len(live):
                break
            own = np.where(self.reach[place[live]] > k, self.words[np.minimum(place[live] + k, len(self.words) - 1)], 0)
            before[live] = own < wanted[live, k]
            live = live[own == wanted[live, k]]
            shared[live] = k + 1
        return shared, before

    def search(self, wanted: np.ndarray, lengths: np.ndarray, after: bool = False) -> np.ndarray:
        """For each row, the first suffix that doesn't sort before its first `lengths` words, or the first beyond them."""
        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(self.suffixes))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            shared, before = self.compare(middle, wanted, lengths)
            before |= after & (shared == lengths)
            low = np.where(open_ & before, middle + 1, low)
            high = np.where(open_ & ~before, middle, high)
        return low


def _runs(suffixes: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches that the suffixes cover with what follows them."""
    if not len(suffixes):
        return suffixes, suffixes
    new = np.append(True, (np.diff(suffixes) > 1) | (reach[suffixes[1:]] != reach[suffixes[:-1]] - 1))
    return suffixes[new], reach[suffixes[new]]


class Benchmark:
    """The items' suffixes as numbered words, ready to be searched for."""

    def __init__(self, item_ids: list[int], texts: list[str | None], window: int):
        hashes, first = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for data, offsets in text_slices(pa.array(texts, pa.string())):
            h, f = words(data, offsets, ALPHANUMERIC)
            first.append(f[1:] + sum(map(len, hashes)))
            hashes.append(h)
        hashes, first = np.concatenate(hashes), np.concatenate(first)
        # Items of the same words are one; self.ids has all their ids from self.ids_from on.
        count = np.diff(first)
        place = np.arange(len(hashes)) - np.repeat(first[:-1], count)
        sums = np.append(np.uint64(0), np.cumsum(mix(hashes ^ mix(place.astype(np.uint64) + np.uint64(1)))))
        self.ids_from, ids, kept = _equal(mix(sums[first[1:]] - sums[first[:-1]] + count.astype(np.uint64)))
        self.ids = np.array(item_ids, np.int64)[ids]
        hashes, count = hashes[expand(first[kept], count[kept])], count[kept]
        first = np.append(0, np.cumsum(count))
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        item = np.repeat(np.arange(len(count)), count)
        self.left = first[1:][item] - np.arange(len(hashes))
        self.items = item
        self.longest = int(count.max(initial=0))
        self.window = np.minimum(count, window)[item]
        self.shortest = int(self.window.min(initial=window))
        self.numbers = np.append(numbers + 1, np.zeros(self.longest, np.int64))
        # Suffixes that begin with the same window are searched for once.
        whole = np.flatnonzero(self.left >= self.window)
        begins = self.window[whole].astype(np.uint64)
        for k in range(window):
            begins = np.where(self.window[whole] > k, mix(begins + self.numbers[np.minimum(whole + k, len(self.numbers) - 1)].astype(np.uint64)), begins)
        self.same_from, same, distinct = _equal(begins)
        self.same, self.windows = whole[same], whole[distinct]

    def number(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def rows(self, suffixes: np.ndarray, width: int) -> np.ndarray:
        return self.numbers[suffixes[:, None] + np.arange(width)]


def _equal(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each group of equal keys begins in the second array, which has their indices, and the first index of each group."""
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])[:len(keys)])
    return np.append(new, len(keys)), order, order[new]


_NO_MATCHES = pa.array([], pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())), ("longest", pa.int64()),
    ("places", pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("words", pa.int64())]))),
    ("hit_words", pa.list_(pa.int64()))]))


def _matches(benchmark: Benchmark, column: pa.Array) -> pa.Array:
    parts = []
    for data, offsets in text_slices(column):
        hashes, first = words(data, offsets, ALPHANUMERIC)
        count, rows = np.diff(first), len(offsets) - 1
        text = np.repeat(np.arange(rows), count)
        hit = np.zeros(len(hashes) + 1, np.int64)
        found = [np.zeros((0, 4), np.int64)]
        best = np.zeros(rows, np.int64)
        if len(benchmark.items) and len(hashes):
            shard = Shard(benchmark.number(hashes), first[1:][text], benchmark.shortest, benchmark.longest)
            for k in range(0, len(benchmark.windows) if len(shard.suffixes) else 0, 65536):
                suffix = benchmark.windows[k:k + 65536]
                size = benchmark.window[suffix]
                wanted = benchmark.rows(suffix, int(size.max()))
                low, high = shard.search(wanted, size), shard.search(wanted, size, after=True)
                every, number = expand(low, high - low), np.repeat(np.arange(k, k + len(suffix)), high - low)
                place = shard.suffixes[every]
                np.add.at(hit, place, 1)
                np.add.at(hit, place + benchmark.window[benchmark.windows[number]], -1)
                begin, alike = benchmark.same_from[number], np.diff(benchmark.same_from)[number]
                source, every, place = benchmark.same[expand(begin, alike)], np.repeat(every, alike), np.repeat(place, alike)
                shared, _ = shard.compare(every, benchmark.rows(source, benchmark.longest), benchmark.left[source])
                found.append(np.stack([text[place], benchmark.items[source], place - first[text[place]], shared], axis=1))
        found = np.concatenate(found)
        np.maximum.at(best, found[:, 0], found[:, 3])
        # Of the places that follow from a longer match one word earlier, only the first is kept.
        found = np.unique(found, axis=0)
        end = found[:, 2] + found[:, 3]
        order = np.lexsort((found[:, 2], end, found[:, 1], found[:, 0]))
        found, end = found[order], end[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1) | (end[1:] != end[:-1])
        found = found[new]
        pairs = np.unique(found[:, :2], axis=0)
        begin, equal = benchmark.ids_from[pairs[:, 1]], np.diff(benchmark.ids_from)[pairs[:, 1]]
        pairs = np.unique(np.stack([np.repeat(pairs[:, 0], equal), benchmark.ids[expand(begin, equal)]], axis=1), axis=0)
        found[:, 1] = benchmark.ids[benchmark.ids_from[found[:, 1]]]
        covered = np.flatnonzero(np.cumsum(hit)[:-1] > 0)
        of = text[covered]
        places = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], names=["item_id", "first_word", "words"])
        parts.append(pa.StructArray.from_arrays([
            pa.array(count.astype(np.int64)), pa.array(np.bincount(of, minlength=rows).astype(np.int64)),
            list_array(pairs[:, 1], np.bincount(pairs[:, 0], minlength=rows)), pa.array(best),
            list_array(places, np.bincount(found[:, 0], minlength=rows)),
            list_array(covered - first[of], np.bincount(of, minlength=rows))],
            names=["n_words", "n_hit", "items", "longest", "places", "hit_words"]))
    return pa.chunked_array(parts).combine_chunks() if parts else _NO_MATCHES


def _finder(benchmark: Benchmark):
    @F.arrow_udf(MATCHES)
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield _matches(benchmark, column)
    return find


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, column: str = "contamination") -> DataFrame:
    """`docs` with one more column that tells what its text shares with the benchmark `items`.

    `docs` needs text, `items` item_id and text; other columns of `docs` are kept
    as they are, whatever their names, except one named `column`. Words are
    runs of a-z (A-Z lower-cased), 0-9 and characters beyond ASCII. A window is
    `window` consecutive words of an item, or all words of a shorter item. The
    new column is a struct: n_words, n_hit (words inside a window's
    occurrence), items (ids of items with such windows, ascending), longest
    (words of the longest verbatim match), places (item_id, first_word and words
    of each maximal match that holds a window; of items with the same words, one is named) and hit_words. Null and empty
    texts have no words, and match nothing; an item without words matches
    nothing; a null item_id is left out. The benchmark is taken in blocks of
    bounded size, each searched in a pass of its own.
    """
    spark = docs.sparkSession
    items = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    run, parts = new_run_dir(spark, "contamination"), []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow() if blocks > 1 else items.toArrow()
        find = _finder(Benchmark(block.column("item_id").to_pylist(), block.column("text").to_pylist(), window))
        parts.append(f"_matches_{k}")
        docs = docs.withColumn(parts[-1], find(F.col("text").cast("string")))
        if blocks > 1:
            docs.write.parquet(f"{run}/{k}")
            docs = spark.read.parquet(f"{run}/{k}")
    if blocks == 1:
        return docs.withColumn(column, F.col(parts[0])).drop(*parts)
    joined = lambda field: F.flatten(F.array(*[F.col(f"{p}.{field}") for p in parts]))
    hit = F.array_distinct(joined("hit_words"))
    return docs.withColumn(column, F.struct(
        F.col(f"{parts[0]}.n_words").alias("n_words"), F.size(hit).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(joined("items"))).alias("items"), F.greatest(*[F.col(f"{p}.longest") for p in parts]).alias("longest"),
        joined("places").alias("places"), F.array_sort(hit).alias("hit_words"))).drop(*parts)


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of `docs` that hold no window of any benchmark item, with their own columns."""
    return find_contamination(docs, items, window, "_contamination").where("_contamination.n_hit = 0").drop("_contamination")
