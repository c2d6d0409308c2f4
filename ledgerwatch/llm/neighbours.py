"""Nearest vectors by counting collisions on single projections.

Vectors are projected on random directions, and each projection is kept as a
sorted array, with every vector's place in it. Around a query's own projections, a
window opens in every array and widens step by step (virtual rehashing: no table is
built anew). A vector whose places lie in enough windows is a candidate. Windows
stop at the first step with enough candidates, and their exact scores decide.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.llm.vectors import finite, one_per_id

#: Vectors and queries that one task compares. A place in a sorted array fits in 16 bits.
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 8192
PROJECTIONS = 64
#: A candidate lies in this share of all windows; windows widen by STEP until a block has so many candidates besides those wanted.
COLLISIONS, STEP, CANDIDATES = 0.8, 1.1, 500
_RESULT = "query_id long, vec_id long, score double"


def _directions(size: int, number: int = PROJECTIONS) -> np.ndarray:
    """Random directions, at right angles to each other as far as the dimensions allow."""
    pick = np.random.default_rng(size)
    parts = [np.linalg.qr(pick.normal(size=(size, size)))[0] for _ in range(-(-number // size))]
    return np.concatenate(parts, axis=1)[:, :number]


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, count: int,
                 longest: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, inner product) of each query's best `count` found vectors other than itself.

    Vectors get one more component that makes all as long as `longest`, so that the nearest have the largest product.
    """
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    directions = _directions(vectors.shape[1] + 1)
    projected = (np.column_stack([vectors, rest]) @ directions).T
    order = np.argsort(projected, axis=1)
    lines = np.take_along_axis(projected, order, axis=1)
    places = np.empty(order.shape, np.uint16)
    np.put_along_axis(places, order, np.arange(len(ids), dtype=np.uint16)[None], axis=1)
    # A query's length doesn't change its order of vectors.
    centres = (queries * (longest / np.linalg.norm(queries, axis=1, keepdims=True)) @ directions[:-1]).T
    needed, enough = math.ceil(COLLISIONS * PROJECTIONS), min(count + 1 + CANDIDATES, len(ids))
    steps: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def windows(step: int) -> tuple[np.ndarray, np.ndarray]:
        """First place and number of places of all queries' windows after `step` steps."""
        if step not in steps:
            width = longest / math.sqrt(len(directions)) * STEP ** step
            low, high = (np.stack([np.searchsorted(x, c + side * width) for x, c in zip(lines, centres, strict=True)]) for side in (-1, 1))
            steps[step] = low.T.astype(np.uint16), (high - low).T.astype(np.uint16)
        return steps[step]

    collisions, inside, shifted = np.zeros(len(ids), np.uint8), np.zeros(len(ids), bool), np.zeros(len(ids), np.uint16)

    def candidates(query: int, step: int) -> np.ndarray:
        collisions[:] = 0
        for line, low, size in zip(places, *(x[query] for x in windows(step)), strict=True):
            # Places before the window wrap around to large numbers.
            np.subtract(line, low, out=shifted)
            np.less(shifted, size, out=inside)
            np.add(collisions, inside.view(np.uint8), out=collisions)
        return np.flatnonzero(collisions >= needed)

    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    step = 0
    for number, (query, own) in enumerate(zip(queries, query_ids, strict=True)):
        # More steps never lose a candidate, so the first step with enough can be sought from where the last query stopped.
        some = candidates(number, step)
        while len(some) >= enough and len(fewer := candidates(number, step - 1)) >= enough:
            some, step = fewer, step - 1
        while len(some) < enough:
            step += 1
            some = candidates(number, step)
        some = some[ids[some] != own]
        score = vectors[some] @ query
        best = np.lexsort((ids[some], -score))[:count]
        found.append((np.full(len(best), own), ids[some[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the `count` vectors found nearest to each query by inner product.

    Both tables have vec_id and embedding; other columns are ignored. A query
    isn't compared with the vector of its own vec_id. Ties go to the smaller
    vec_id. Vectors that are null, all zero, or hold null or non-finite numbers
    take no part, nor do rows with a null vec_id; of rows that share a vec_id, the
    one with the smallest vector counts. Vectors of different lengths aren't
    compared. The search is approximate; a block of few vectors is searched whole.
    """
    def usable(df: DataFrame) -> DataFrame:
        double = F.col("embedding").cast("array<double>")
        return one_per_id(df.select(F.col("vec_id").cast("long").alias("vec_id"), double.alias("embedding"))
                          .where(F.col("vec_id").isNotNull() & finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)))

    vectors, queries = usable(vectors), usable(queries)
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    sizes = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(square).alias("square")).first()
    blocks = -(-sizes.n // VECTORS_PER_BLOCK) or 1
    turns = -(-queries.count() // QUERIES_PER_BLOCK) or 1
    longest = math.sqrt(sizes.square or 1.0)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    # Every block of vectors meets every block of queries.
    kind = F.size("embedding").alias("length")
    left = vectors.select("vec_id", "embedding", kind, block(blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    right = queries.select("vec_id", "embedding", kind, block(turns).alias("turn"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def compare(own: pa.Table, asked: pa.Table) -> pa.Table:
        names = [x.split()[0] for x in _RESULT.split(", ")]
        if not len(own) or not len(asked):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        matrix = lambda t: t.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(t), -1)
        found = search_block(matrix(own), own.column("vec_id").to_numpy(), matrix(asked), asked.column("vec_id").to_numpy(), count, longest)
        return pa.table([pa.array(x) for x in found], names=names)

    keys = ["length", "block", "turn"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, _RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
