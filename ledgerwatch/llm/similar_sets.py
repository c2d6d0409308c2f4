"""Groups of documents whose sets of word shingles are similar, found exactly.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Each shingle gets a place in one global order, common ones last. A
pair that links must share a shingle among the first few of both sets (the
prefix), so only prefixes are shuffled into index lists. Most shingles stand in
one text alone; a table of hashes (`CELL_BITS`) tells which may stand in several,
and only those are listed. Three relations
between sets then spare most comparisons:

* An entry of a list is skipped when the sizes of the two sets, and what can
  still follow the shared shingle's positions, rule the threshold out; a pair,
  when the shingles that its prefixes share and all that can follow them do.
* Equal sets are one entry, and lists with equal members one list.
* A set that is almost equal to an already compared one takes over its
  answers: what both share with a third set differs by no more than the few
  shingles in which they differ. Only undecided pairs are compared in full.

A first round compares every set with one leader of its lists, which joins
large groups of near copies without comparing them among each other. Later
rounds take up the lists that still hold several components, with more leaders
each time (`LEADERS_GROWTH`), until every member of every list was one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.llm.bytetext import NOT_SPACE, expand, list_array, mix, text_slices, words
from ledgerwatch.operators.graph import connected_components
from ledgerwatch.session import Scratch, broadcast_if_small

#: Shingles that get a place by frequency in the global order; the order of all others is that
#: of their hashes. Results are the same for any order; this bounds what tasks keep in memory.
COMMON_SHINGLES = 1 << 18
#: Leaders of each list in the second round, and how many times as many each later round has.
FIRST_LEADERS, LEADERS_GROWTH = 16, 16
#: The table of hashes that several prefixes share has 2**CELL_BITS cells of one bit. A cell may stand for
#: several shingles, so that some are listed in vain.
CELL_BITS = 27
#: A task reports shingles that so many of its documents share.
SHARED_IN_TASK = 4
#: Lists of sets or pairs up to this size go to every task; longer ones are joined by shuffling the texts.
BROADCAST_BYTES = 32_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles of `size` words, ascending, and their text's index.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    hashes, first = words(data, offsets, NOT_SPACE)
    count = np.diff(first)
    number = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    start, text = expand(first[:-1], number), np.repeat(np.arange(len(count)), number)
    length = np.minimum(count, size)[text]
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    sums = length.astype(np.uint64)
    for k in range(size):
        sums += np.where(length > k, mix(padded[start + k] + np.uint64(k)), np.uint64(0))
        sums *= np.uint64(0x9E3779B97F4A7C15)
    return distinct(mix(sums), text)


def distinct(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, text by text."""
    order = np.argsort(values)
    narrow = text[order].astype(np.uint16 if len(text) == 0 or text.max() < 1 << 16 else np.int64)
    order = order[np.argsort(narrow, kind="stable")]
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], text[new]


def _profiles(size: int):
    """Per document its set's size and identity; besides, shingles that many of the task's documents share."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int64()), ("n", pa.int64()), ("set_id", pa.int64()),
                        ("shingle", pa.int64()), ("hits", pa.int64())])

    def shared(seen: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(seen)
        seen.clear()
        values.sort()
        # Few values are so frequent; only they are copied.
        often = np.unique(values[SHARED_IN_TASK - 1:][values[SHARED_IN_TASK - 1:] == values[:len(values) - SHARED_IN_TASK + 1]])
        hits = np.searchsorted(values, often, side="right") - np.searchsorted(values, often)
        none = pa.nulls(len(often), pa.int64())
        return pa.record_batch([none, none, none, none, pa.array(often.view(np.int64)), pa.array(hits)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[np.ndarray] = []
        for batch in batches:
            row = 0
            for data, offsets in text_slices(batch.column("text")):
                values, text = shingle_sets(data, offsets, size)
                rows = len(offsets) - 1
                number = np.bincount(text, minlength=rows)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(1)))])
                ends = np.cumsum(number)
                identity = mix(sums[ends] - sums[ends - number] + number.astype(np.uint64))
                none = pa.nulls(rows, pa.int64())
                yield pa.record_batch([batch.column("doc_id").slice(row, rows), batch.column("text_id").slice(row, rows), pa.array(number.astype(np.int64)),
                                       pa.array(identity.view(np.int64)), none, none], schema=schema)
                row += rows
                seen.append(values)
                if sum(map(len, seen)) > 4_000_000:
                    yield shared(seen)
        if seen:
            yield shared(seen)
    return run


class Prefixes:
    """The first shingles of sets in the global order: enough that linked sets share one."""

    def __init__(self, size: int, percent: int, common: np.ndarray):
        self.size, self.percent = size, percent
        self.by_hash = np.argsort(common)
        self.ordered = common[self.by_hash]

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Size and identity of each text's set, how many shingles its prefix has, and the places of all these."""
        values, text = shingle_sets(data, offsets, self.size)
        number = np.bincount(text, minlength=len(offsets) - 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(1)))])
        ends = np.cumsum(number)
        identity = mix(sums[ends] - sums[ends - number] + number.astype(np.uint64))
        place = values >> np.uint64(1)
        if len(self.ordered):
            at = np.minimum(np.searchsorted(self.ordered, values), len(self.ordered) - 1)
            known = self.ordered[at] == values
            place[known] = self.by_hash[at[known]].astype(np.uint64) + np.uint64(1 << 63)
        place, _ = distinct(place, text)
        kept = np.where(number > 0, number - -(-self.percent * number // 100) + 1, 0)
        return number, identity, kept, place[expand(ends - number, kept)]

    def cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The table's cells that prefixes fall into, and whether several do."""
        for batch in batches:
            for data, offsets in text_slices(batch.column("text")):
                cell, hits = np.unique(_cell(self.of(data, offsets)[3]), return_counts=True)
                yield pa.record_batch([pa.array(cell.astype(np.int32)), pa.array(np.minimum(hits, 2).astype(np.int8))], names=["cell", "hits"])

    def entries(self, shared: np.ndarray):
        """A function that lists each text's prefix shingles in the table `shared`, with their position in the set."""
        @F.arrow_udf("struct<n:bigint,set_id:bigint,shingles:array<struct<at:int,shingle:bigint>>>")
        def prefixes(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in texts:
                parts = []
                for data, offsets in text_slices(column):
                    number, identity, kept, place = self.of(data, offsets)
                    cell = _cell(place)
                    listed = (shared[cell >> 6] >> (cell & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
                    at = (np.arange(len(place)) - np.repeat(np.cumsum(kept) - kept, kept))[listed]
                    number_listed = np.diff(np.append(0, np.cumsum(listed))[np.append(0, np.cumsum(kept))])
                    shingle = (place[listed] ^ np.uint64(1 << 63)).view(np.int64)
                    taken = pa.StructArray.from_arrays([pa.array(at.astype(np.int32)), pa.array(shingle)], names=["at", "shingle"])
                    parts.append(pa.StructArray.from_arrays(
                        [pa.array(number.astype(np.int64)), pa.array(identity.view(np.int64)), list_array(taken, number_listed)],
                        names=["n", "set_id", "shingles"]))
                yield pa.chunked_array(parts).combine_chunks() if parts else pa.array([], pa.struct(
                    [("n", pa.int64()), ("set_id", pa.int64()), ("shingles", pa.list_(pa.struct([("at", pa.int32()), ("shingle", pa.int64())])))]))
        return prefixes


def _cell(place: np.ndarray) -> np.ndarray:
    return (mix(place) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _shared_cells(docs: DataFrame, prefixes: Prefixes) -> np.ndarray:
    """The table as 64-bit words: a bit is set if the prefixes of several texts fall into its cell."""
    cells = docs.select("text").mapInArrow(prefixes.cells, "cell int, hits byte").groupBy("cell").agg(F.sum("hits").alias("hits")).where("hits > 1")
    bits = (cells.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cell & 63)")).alias("bits"))).toArrow()
    table = np.zeros(1 << CELL_BITS - 6, np.uint64)
    table[bits.column("word").to_numpy()] = bits.column("bits").to_numpy().view(np.uint64)
    return table


def _overlaps(size: int):
    @F.arrow_udf("bigint")
    def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        """The number of shingles that the texts of each row share."""
        shared = []
        step = 256
        for row in range(0, len(left), step):
            values, text = [], []
            for column in (left, right):
                at = row
                for data, offsets in text_slices(column.slice(row, step)):
                    v, t = shingle_sets(data, offsets, size)
                    values.append(v)
                    text.append(t + at - row)
                    at += len(offsets) - 1
            values, text = np.concatenate(values), np.concatenate(text)
            order = np.lexsort((values, text))
            values, text = values[order], text[order]
            twice = (values[1:] == values[:-1]) & (text[1:] == text[:-1])
            shared.append(np.bincount(text[1:][twice], minlength=min(step, len(left) - row)))
        return pa.array(np.concatenate(shared).astype(np.int64) if shared else np.zeros(0, np.int64))
    return overlap


def _most_common(counted: DataFrame) -> np.ndarray:
    """Up to COMMON_SHINGLES of the most frequent of the `counted` shingles, the most frequent last.

    Only as many leave the tasks: a histogram over steps of frequency tells from which step on they fit.
    """
    step = F.floor(F.log2("hits") * 16) * 16 + F.pmod("shingle", F.lit(16))
    steps = counted.groupBy(step.alias("step")).count().orderBy(F.desc("step")).toArrow()
    fits = np.cumsum(steps.column("count").to_numpy()) <= COMMON_SHINGLES
    if not fits.any():
        return np.zeros(0, np.uint64)
    lowest = int(steps.column("step").to_numpy()[fits][-1])
    taken = counted.where(step >= lowest).select("shingle", "hits").toArrow()
    shingles, hits = (taken.column(c).to_numpy() for c in ("shingle", "hits"))
    return shingles[np.lexsort((shingles, hits))].view(np.uint64)


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    `docs` needs doc_id and text; other columns are ignored. Words are split at
    ASCII white space with A-Z lower-cased, and a set holds the distinct runs
    of `size` words. Sets link when their Jaccard similarity is `percent`
    hundredths or more. component_id is the smallest doc_id that links reach.
    A null, empty or blank text has an empty set and is its own component. Every
    row is returned, also one that repeats another's doc_id; a null doc_id
    stays null and names no component.
    """
    scratch = Scratch(docs.sparkSession, "similar-documents")
    stored = scratch.store
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "text_id", F.xxhash64("text"))

    rest = lambda n: F.ceil(F.col(n) * percent / 100) - 1
    reaches = lambda shared, n, m: (100 + percent) * shared >= percent * (n + m)
    profiles = stored(docs.mapInArrow(_profiles(size), "doc_id long, text_id long, n long, set_id long, shingle long, hits long"), "profiles")
    sets = profiles.where(F.col("n").isNotNull()).select("doc_id", "text_id", "n", "set_id")
    common = _most_common(stored(profiles.where(F.col("n").isNull()).groupBy("shingle").agg(F.sum("hits").alias("hits")), "shared"))

    # Index lists of two or more sets; `lead` is the member that the first round compares with.
    prefixes = Prefixes(size, percent, common)
    entries = (docs.select(prefixes.entries(_shared_cells(docs, prefixes))("text").alias("p"))
               .select("p.set_id", "p.n", F.inline("p.shingles"))
               # Stated here so that both uses of the entries share one shuffle.
               .where(F.col("shingle").isNotNull()).repartition("shingle"))
    # Lists with the same members hold the same pairs, whose first shared shingle is the first of these
    # lists or lies in another one: the first is enough.
    same = [F.count(F.lit(1)).alias("members"), *(F.sum(F.hash("set_id", F.lit(k)).cast("long")).alias(f"sum_{k}") for k in (0, 1))]
    leads = (entries.groupBy("shingle").agg(F.min(F.struct("set_id", "n", "at")).alias("lead"), F.max("set_id").alias("last"), *same)
             .where(F.col("last") != F.col("lead.set_id"))
             .groupBy("members", "sum_0", "sum_1").agg(F.min(F.struct("shingle", "lead")).alias("first"), F.count(F.lit(1)).alias("weight"))
             .select("first.*", "weight"))
    lists = stored(entries.join(leads, "shingle").distinct(), "lists")
    members = lists.select("set_id").distinct()
    place = F.struct(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text_id").alias("place")
    # For each listed set, one document that has it.
    chosen = stored(sets.join(members, "set_id", "left_semi").groupBy("set_id").agg(F.min(place).alias("place")), "chosen")

    def possible(left: str, right: str) -> Column:
        """Whether sizes and positions leave room for enough shared shingles."""
        n, m = F.col(f"{left}.n"), F.col(f"{right}.n")
        return reaches(F.least(n - F.col(f"{left}.at"), m - F.col(f"{right}.at")), n, m)

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        """Pairs (a, b, na, nb) with the number of shingles that their texts share."""
        pairs = stored(pairs, f"{name}-pairs")
        needed = chosen.join(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "set_id")
        needed = broadcast_if_small(stored(needed, f"{name}-sets"), BROADCAST_BYTES)
        texts = stored(docs.select("text", place).join(needed, "place").select("set_id", "text"), f"{name}-texts")
        pairs = broadcast_if_small(pairs, BROADCAST_BYTES)
        side = lambda k: texts.withColumnRenamed("text", f"text_{k}").join(pairs, F.col("set_id") == F.col(k)).drop("set_id")
        both = side("a").join(side("b").select("a", "b", "text_b"), ["a", "b"])
        found = stored(both.select("a", "b", "na", "nb", _overlaps(size)("text_a", "text_b").alias("shared")).distinct(), name)
        scratch.remove(f"{name}-pairs", f"{name}-sets", f"{name}-texts")
        return found

    entry = F.struct("set_id", "n", "at").alias("entry")
    first = (lists.select(entry, "lead", "weight").where((F.col("entry.set_id") != F.col("lead.set_id")) & possible("entry", "lead"))
             .groupBy(F.col("entry.set_id").alias("b"), F.col("entry.n").alias("nb"), F.col("lead.set_id").alias("a"),
                      F.col("lead.n").alias("na")).agg(F.sum("weight").alias("shared"))
             # A leader that shares too little here may still share more in other lists, which later rounds find out.
             .where(reaches(F.col("shared") + F.greatest(rest("na"), rest("nb")), F.col("na"), F.col("nb")))
             .groupBy("b", "nb").agg(F.max(F.struct("shared", "a", "na")).alias("best")).select("best.a", "b", "best.na", "nb"))
    known = compared(first, "compared-1")
    open_lists = lists.select("shingle", "set_id", "n", "at", "weight")
    before, leaders, turn = 0, FIRST_LEADERS, 1
    while True:
        links = known.where(reaches(F.col("shared"), F.col("na"), F.col("nb")))
        groups = stored(connected_components(links.select("a", "b")), f"groups-{turn}")
        named = groups.select(F.col("node").alias("set_id"), F.col("label"))
        labelled = open_lists.join(named, "set_id", "left").withColumn(
            "label", F.coalesce("label", "set_id"))
        mixed = (labelled.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                 .where("low != high").select("shingle"))
        turn += 1
        ranked = stored(labelled.join(mixed, "shingle").withColumn(
            "rank", F.row_number().over(Window.partitionBy("shingle").orderBy("set_id"))), f"open-{turn}")
        if ranked.where(F.col("rank") > before).isEmpty():
            break
        # A list of one component stays so.
        open_lists = ranked.select("shingle", "set_id", "n", "at", "weight")
        one, two = ranked.where(F.col("rank") <= leaders).alias("x"), ranked.alias("y")
        open_pairs = (one.join(two, F.col("x.shingle") == F.col("y.shingle"))
                      .where((F.col("x.label") != F.col("y.label")) & possible("x", "y")
                             # Of two leaders, one meets the other.
                             & ((F.col("y.rank") > leaders) | (F.col("x.set_id") < F.col("y.set_id"))))
                      .select(F.least(F.struct("x.set_id", "x.n"), F.struct("y.set_id", "y.n")).alias("p"),
                              F.greatest(F.struct("x.set_id", "x.n"), F.struct("y.set_id", "y.n")).alias("q")).distinct()
                      .select(F.col("p.set_id").alias("a"), F.col("q.set_id").alias("b"),
                              F.col("p.n").alias("na"), F.col("q.n").alias("nb")))
        # Sets of different components share only open lists; a set is in no more of them than its prefix has shingles.
        own = ranked.groupBy("set_id").agg(F.collect_list(F.struct("shingle", "weight")).alias("own"))
        met = F.aggregate(F.array_intersect("own_a", "own_b"), F.lit(0).cast("long"), lambda total, x: total + x["weight"])
        open_pairs = (open_pairs.join(own.select(F.col("set_id").alias("a"), F.col("own").alias("own_a")), "a")
                      .join(own.select(F.col("set_id").alias("b"), F.col("own").alias("own_b")), "b")
                      # What two sets share beyond their prefixes lies in the rest of the one whose prefix ends first.
                      .where(reaches(met + F.greatest(rest("na"), rest("nb")), F.col("na"), F.col("nb")))
                      .select("a", "b", "na", "nb"))
        both_ways = known.select("a", "b", "na", "nb", "shared").union(
            known.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("nb").alias("na"), F.col("na").alias("nb"), "shared"))
        open_pairs = open_pairs.join(both_ways.select("a", "b"), ["a", "b"], "left_anti")
        derived = stored(_derived(open_pairs, both_ways), f"derived-{turn}")
        reached = derived.where(reaches(F.col("at_least"), F.col("na"), F.col("nb")))
        undecided = derived.where(~reaches(F.col("at_least"), F.col("na"), F.col("nb"))
                                  & reaches(F.col("at_most"), F.col("na"), F.col("nb")))
        new = compared(undecided.select("a", "b", "na", "nb"), f"compared-{turn}")
        known = stored(known.union(new).union(reached.select("a", "b", "na", "nb", F.col("at_least").alias("shared"))), f"known-{turn}")
        before, leaders = leaders, leaders * LEADERS_GROWTH

    members = sets.join(named, "set_id", "left").select("doc_id", "n", F.coalesce("label", "set_id").alias("label"))
    lowest = members.where("n > 0").groupBy("label").agg(F.min("doc_id").alias("lowest"))
    # A set without shingles links with nothing, not even with another such set.
    found = stored(members.join(lowest, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("lowest", "doc_id").alias("component_id")), "components")
    scratch.remove(*scratch.stored - {"components"})
    return found


def _derived(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Bounds for what each pair shares, taken from the set most like its first one.

    If x is like a, then a and b share what x and b share, give or take the
    shingles in which a and x differ. Without such a set, the bounds are open.
    """
    alike = (known.groupBy("a").agg(F.max(F.struct(F.col("shared") / (F.col("na") + F.col("nb")), F.col("b").alias("x"),
                                                   F.col("nb").alias("nx"), "shared")).alias("best"))
             .select("a", "best.x", "best.nx", F.col("best.shared").alias("ax")))
    answers = known.select(F.col("a").alias("x"), "b", F.col("shared").alias("xb"))
    return (pairs.join(alike, "a", "left").join(answers, ["x", "b"], "left")
            .select("a", "b", "na", "nb",
                    F.coalesce(F.greatest(F.lit(0), F.col("xb") - (F.col("nx") - F.col("ax"))), F.lit(0)).alias("at_least"),
                    F.least("na", "nb", F.coalesce(F.col("xb") + F.col("na") - F.col("ax"), "na")).alias("at_most")))
