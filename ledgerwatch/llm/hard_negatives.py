"""Hard negatives for contrastive training: rows of another label that score almost as high as an anchor's positives.

Tasks score blocks of anchors against their share of the vectors by matrix
products and pass on only what can still matter. What they pass on is shuffled by
anchor and sorted within each partition by descending score, positives first and
then by id (a secondary sort). One pass over a sorted partition opens a window at
each positive and emits the negatives that fall into it; it holds the open
windows of one anchor and never its candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.llm.vectors import finite, one_per_id
from ledgerwatch.session import new_run_dir

#: Components are counted in steps of 1 / SCALE, so that scores are whole numbers.
SCALE = 256
#: Anchors that one pass over the vectors takes on, in bytes of their vectors.
BYTES_PER_PASS = 64_000_000
#: Anchors and vectors that are multiplied at once.
ANCHORS_AT_ONCE, VECTORS_AT_ONCE = 512, 2048
#: One of so many vectors is searched ahead, which tells how high a negative must score to matter.
AHEAD = 32
_NONE = -(1 << 62)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, exact: as doubles where these hold every sum."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 1 << 53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def highest(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, id, score) of each row's `count` highest scores above _NONE, ties by smaller id."""
    if scores.shape[1] > count:
        least = np.partition(scores, scores.shape[1] - count, axis=1)[:, -count]
    else:
        least = np.full(len(scores), _NONE)
    row, column = np.nonzero((scores >= least[:, None]) & (scores > _NONE))
    found, score = ids[column], scores[row, column]
    order = np.lexsort((found, -score, row))
    row = row[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], found[order][kept], score[order][kept]


class Anchors:
    """A block of anchors, each with windows of scores: one for any row of its own label, or those of its positives for others."""

    def __init__(self, table: pa.Table):
        self.ids, self.labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
        self.sizes = table.column("size").to_numpy()
        values = table.column("values").combine_chunks()
        self.values, self.begin = values.flatten().to_numpy(), np.cumsum(self.sizes) - self.sizes
        self.own_label = True
        self.low, self.high = np.full((len(self.ids), 1), _NONE + 1), np.full((len(self.ids), 1), 1 << 62)

    def of_size(self, size: int) -> Iterator[np.ndarray]:
        """Numbers of the anchors with so many components, some at a time."""
        every = np.flatnonzero(self.sizes == size)
        for k in range(0, len(every), ANCHORS_AT_ONCE):
            yield every[k:k + ANCHORS_AT_ONCE]


def _candidates(anchors: Anchors, count: int):
    """Each task's `count` best rows for every window of every anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = anchors.low.shape[1]
        # By window and anchor: the best rows until now, and the score that others must reach.
        best = np.zeros((0, 3), np.int64)
        low = anchors.low.copy()
        for batch in batches:
            ids, labels, sizes = (batch.column(c).to_numpy() for c in ("vec_id", "label", "size"))
            values, begin = batch.column("values").flatten().to_numpy(), np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                every = np.flatnonzero(sizes == size)
                for k in range(0, len(every), VECTORS_AT_ONCE):
                    rows = every[k:k + VECTORS_AT_ONCE]
                    right = values[begin[rows][:, None] + np.arange(size)]
                    for some in anchors.of_size(size):
                        scores = _products(anchors.values[anchors.begin[some][:, None] + np.arange(size)], right)
                        fits = (anchors.labels[some][:, None] == labels[rows]) == anchors.own_label
                        fits &= anchors.ids[some][:, None] != ids[rows]
                        found = [best]
                        for w in range(windows):
                            inside = fits & (scores >= low[some, w][:, None]) & (scores <= anchors.high[some, w][:, None])
                            some_rows = np.flatnonzero(inside.any(axis=1))
                            row, vector, score = highest(np.where(inside[some_rows], scores[some_rows], _NONE), ids[rows], count)
                            found.append(np.stack([some[some_rows[row]] * windows + w, vector, score], axis=1))
                        best = np.concatenate(found)
                        best = best[np.lexsort((best[:, 1], -best[:, 2], best[:, 0]))]
                        rank = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
                        last = best[rank == count - 1]
                        low[last[:, 0] // windows, last[:, 0] % windows] = last[:, 2]
                        best = best[rank < count]
        yield pa.record_batch([pa.array(anchors.ids[best[:, 0] // windows]), pa.array(best[:, 0] % windows), pa.array(best[:, 1]), pa.array(best[:, 2])],
                              names=["anchor_id", "window", "vec_id", "score"])
    return run


_FOUND = "anchor_id long, window long, vec_id long, score long"


def _in_windows(positives: int, negatives: int, low: int, high: int):
    """The negatives of each positive's window, from rows sorted by anchor and descending score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for own, kind, vector, score in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "negative", "vec_id", "score")), strict=True):
                if own != anchor:
                    anchor, windows, last = own, [], None
                if not kind:
                    if len(windows) < positives:
                        windows.append([vector, score, 0])
                    continue
                # Windows of several positives, and several tasks, may pass on the same row.
                if (vector, score) == last:
                    continue
                last = vector, score
                for window in windows:
                    positive, reached, taken = window
                    if taken < negatives and low * reached <= 100 * score <= high * reached:
                        window[2] += 1
                        out.append((own, positive, taken + 1, vector, reached, score))
            if out:
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                      names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])
    return run


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of `vectors` that `is_anchor` picks by vec_id.

    `vectors` has vec_id, embedding and a whole-number label; other columns are
    ignored. Each component x counts as floor(SCALE * x), and a row's score is its
    inner product with the anchor. Higher scores come first, equal ones by smaller
    vec_id. An anchor's positives are the first `positives` other rows of its
    label; for each, the first `negatives` rows of other labels are returned whose
    score is from `low` to `high` hundredths of the positive's.

    Rows take no part if vec_id, label or embedding is null, or if a component is
    null, not finite or so large that scores could pass 56 bits. Of rows that
    share a vec_id, the one with the smallest label and vector counts. Vectors of
    different lengths aren't compared.
    """
    spark, run = vectors.sparkSession, new_run_dir(vectors.sparkSession, "hard-negatives")
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                            F.transform(F.col("embedding").cast("array<double>"), lambda x: x * SCALE).alias("values"))
    small = F.forall("values", lambda x: x * x * F.size("values") < float(1 << 56))
    usable = usable.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("values")) & small)
    usable = usable.withColumn("values", F.transform("values", lambda x: F.floor(x))).withColumn("size", F.size("values").cast("long"))
    one_per_id(usable, "label").write.parquet(f"{run}/vectors")
    usable = spark.read.parquet(f"{run}/vectors")
    size = usable.where(is_anchor).agg(F.sum(8 * F.col("size") + 32)).first()[0] or 0
    passes = size // BYTES_PER_PASS + 1
    for k in range(passes):
        anchors = Anchors(usable.where(is_anchor & (F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == k)).toArrow())
        _search_pass(spark, usable, anchors, positives, negatives, low, high, f"{run}/found/pass={k}")
    found = spark.read.schema("anchor_id long, negative boolean, vec_id long, score long").parquet(*[f"{run}/found/pass={k}" for k in range(passes)])
    ordered = found.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    return ordered.mapInArrow(_in_windows(positives, negatives, low, high), "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def _search_pass(spark: SparkSession, vectors: DataFrame, anchors: Anchors, positives: int, negatives: int, low: int, high: int, path: str) -> None:
    """Write the positives of a block of anchors, and every negative that may be among the first of a window."""
    def best(rows: DataFrame, count: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
        return rows.mapInArrow(_candidates(anchors, count), _FOUND).withColumn("rank", rank).where(F.col("rank") <= count)

    best(vectors, positives).select("anchor_id", F.lit(False).alias("negative"), "vec_id", "score").write.parquet(f"{path}/kind=positive")
    known = spark.read.parquet(f"{path}/kind=positive").toArrow()
    place = np.argsort(anchors.ids)
    row = place[np.searchsorted(anchors.ids, known.column("anchor_id").to_numpy(), sorter=place)]
    order = np.argsort(row, kind="stable")
    row, score = row[order], known.column("score").to_numpy()[order]
    window = np.arange(len(row)) - np.searchsorted(row, row)
    anchors.own_label = False
    anchors.low, anchors.high = np.full((len(anchors.ids), positives), 1 << 62), np.full((len(anchors.ids), positives), _NONE)
    anchors.low[row, window], anchors.high[row, window] = -(-low * score // 100), high * score // 100
    # The last of the first rows in a part of the vectors is a score that the whole reaches too.
    ahead = best(vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(AHEAD)) == 0), negatives).where(F.col("rank") == negatives).toArrow()
    row = place[np.searchsorted(anchors.ids, ahead.column("anchor_id").to_numpy(), sorter=place)]
    anchors.low[row, ahead.column("window").to_numpy()] = ahead.column("score").to_numpy()
    (vectors.mapInArrow(_candidates(anchors, negatives), _FOUND).select("anchor_id", F.lit(True).alias("negative"), "vec_id", "score")
     .write.parquet(f"{path}/kind=negative"))
