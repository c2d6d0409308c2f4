"""Documents packed into training sequences beside documents like them.

Each text becomes a vector of hashed letter triples, which a fixed random matrix
projects to a few dimensions. The place of that point on a Hilbert curve is the
document's key: documents with near keys are alike. Texts are range-partitioned
and sorted by key, and each task cuts its stretch of the curve into sequences as
it goes along. What remains at the end of a stretch is cut at powers of two,
which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerwatch.llm.bytetext import LOWER, text_slices
from ledgerwatch.llm.tokenizing import encoder

#: Length of the hashed vectors, number of dimensions they are projected to, and bits of each on the curve.
HASHED, DIMENSIONS, BITS = 1024, 4, 15
#: Texts whose vectors are held at once.
TEXTS_AT_ONCE = 1024


def hashed_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of unit length for each text, from the number of times that it has each three bytes in a row; zeros for less than three."""
    low = LOWER[data].astype(np.uint32)
    rows = len(offsets) - 1
    if len(low) < 3:
        return np.zeros((rows, HASHED))
    triple = ((low[:-2] * 0x9E3779B1 + low[1:-1] * 0x85EBCA6B + low[2:] * 0xC2B2AE35) >> 22).astype(np.int64)
    inside = np.ones(len(triple), bool)
    # A triple doesn't go on into the next text.
    for back in (1, 2):
        edge = offsets[1:-1] - back
        inside[edge[(edge >= 0) & (edge < len(inside))]] = False
    triple += np.repeat(np.arange(rows) * HASHED, np.diff(offsets))[:-2]
    counts = np.sqrt(np.bincount(triple[inside], minlength=rows * HASHED).reshape(rows, HASHED))
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of `cells` (whole numbers below 2**bits) on the Hilbert curve through all of them."""
    x = cells.T.astype(np.int64).copy()
    dimensions = len(x)
    # From the largest cube to the smallest, turn and mirror what lies in it so that the curve passes through in standard order.
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(dimensions):
            mirrored = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(mirrored, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(mirrored, below, swapped)
            x[i] ^= swapped
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    flips = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(dimensions):
            key = key << 1 | x[i] >> bit & 1
    return key


@F.arrow_udf(LongType())
def curve_key(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The key of each text on the curve."""
    matrix = np.random.default_rng(1).normal(size=(HASHED, DIMENSIONS))
    for column in texts:
        keys = [np.zeros(0, np.int64)]
        for data, offsets in text_slices(column):
            for row in range(0, len(offsets) - 1, TEXTS_AT_ONCE):
                own = offsets[row:row + TEXTS_AT_ONCE + 1]
                points = hashed_vectors(data[own[0]:own[-1]], own - own[0]) @ matrix
                # Points lie within a few units of 0; the curve covers all of them.
                cells = np.minimum((1 << BITS) / (1 + np.exp(-2 * points)), (1 << BITS) - 1)
                keys.append(hilbert_keys(cells.astype(np.int64), BITS))
        yield pa.array(np.concatenate(keys))


_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_NAMES = [x.split()[0] for x in _PIECE.split(", ")] + ["ids"]


class Packer:
    """Cuts a stream of documents into sequences; the last, open one is held back."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.ids = np.zeros(0, np.uint32)
        #: Of each piece of the open sequence: document, whether it has an id, start in it, length, tokens of the document.
        self.held = np.zeros((5, 0), np.int64)

    def add(self, docs: np.ndarray, valid: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        """All pieces of the sequences that these documents complete."""
        pieces = np.concatenate([self.held, [docs, valid, np.zeros(len(docs), np.int64), counts, counts]], axis=1)
        self.ids = np.concatenate([self.ids, ids])
        return self._cut(pieces, np.arange(self.length, len(self.ids) + 1, self.length))

    def finish(self) -> pa.RecordBatch:
        """The pieces of the open sequence, cut at powers of two."""
        left = len(self.ids)
        return self._cut(self.held, np.cumsum([1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1]).astype(np.int64))

    def _cut(self, pieces: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        """Cut `pieces`, which follow each other in `self.ids`, where sequences end; emit those before the last end and hold the others."""
        begin = np.cumsum(pieces[3]) - pieces[3]
        cuts = np.unique(np.concatenate([begin, ends[ends < len(self.ids)]]))
        # Each document has an id at least, its end.
        source = np.searchsorted(begin, cuts, side="right") - 1
        size = np.diff(np.append(cuts, len(self.ids)))
        cut = np.stack([pieces[0][source], pieces[1][source], pieces[2][source] + cuts - begin[source], size, pieces[4][source]])
        sequence = np.searchsorted(ends, cuts, side="right")
        done = sequence < len(ends)
        last = int(ends[-1]) if len(ends) else 0
        doc, valid, start, size, total = cut[:, done]
        at, sequence = cuts[done], sequence[done]
        own = [self.ids[a:b] for a, b in zip(at.tolist(), (at + size).tolist(), strict=True)]
        crc = np.array([zlib.crc32(x) for x in own], np.int64)
        columns = [pa.array(doc, mask=valid == 0), start, size, crc, total, self.sequence + sequence, at - np.append(0, ends)[sequence]]
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(self.ids[:last].astype(np.int64)))
        self.sequence += len(ends)
        self.ids, self.held = self.ids[last:], cut[:, ~done]
        return pa.record_batch([*map(pa.array, columns), lists], names=_NAMES)


def _pack(tokenizer: str, end_id: int, length: int, with_ids: bool):
    names = _NAMES if with_ids else _NAMES[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # As many sequences as a task can have, so that numbers of different tasks don't meet.
        pieces, packer = encoder(tokenizer), Packer(length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            row = 0
            for data, offsets in text_slices(batch.column("text")):
                ids, counts = pieces.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                docs = batch.column("doc_id").slice(row, len(counts))
                row += len(counts)
                valid = docs.is_valid().to_numpy(zero_copy_only=False).astype(np.int64)
                yield packer.add(docs.fill_null(0).to_numpy(), valid, counts + 1, ids).select(names)
        yield packer.finish().select(names)
    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents of `docs` (doc_id, text) in sequences of `length` token ids, like documents side by side.

    Per piece: doc_id; start, the ids of its document before it; its length;
    ids_crc32, the checksum of its ids as little-endian 32-bit numbers; doc_tokens,
    all ids of its document with `end_id`, which each document ends with;
    sequence_id; offset, its place in that sequence; and, if asked for, its ids.
    Documents are cut where a sequence is full, and each id stands in one piece.
    Sequences have `length` ids, except for a few shorter ones for each task, whose
    lengths are powers of two. `tokenizer` is a byte-level BPE file of the
    tokenizers library that every task can open.

    A null text is empty and has only its end id. Rows that repeat a doc_id are
    documents of their own; a null doc_id stays null. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Copies share a key, so doc_id parts them too; then no task gets all of a large group.
    ordered = docs.withColumn("place", curve_key("text")).repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return ordered.select("doc_id", "text").mapInArrow(_pack(tokenizer, end_id, length, with_ids), _PIECE + ", ids array<long>" * with_ids)
