"""Token-id files: documents as Simple-8b coded ids, written and read by Spark.

A file is a row of blocks, each ended by TRAILER. A block holds whole documents:

    bytes      content
    4          "S8B1"
    8 x 9      signed numbers: part, ids of the part before this block, documents,
               ids, coded words, frames, escaped ids, crc32 of all that follows, 0
    documents  8 bytes each: doc_id; then 1 each: whether there is one; then 8 each: number of ids
    frames     8 bytes each: coded words before the frame
    escapes    8 + 8 bytes each: position, id
    words      8 bytes each

All numbers are little-endian. Parts follow each other in ascending doc_id order,
and so do the documents in a part.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.llm import simple8b
from ledgerwatch.llm.bytetext import text_slices
from ledgerwatch.llm.tokenizing import encoder

MAGIC, TRAILER = b"S8B1", "<end of block>\n"
_HEAD = struct.Struct("<4s9q")
#: Blocks in a file, of about 1 MB of text each: a reader holds one file at a time.
BLOCKS_PER_FILE = 64


def block(part: int, before: int, doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One block of the file format; `before` is the number of ids in the part's earlier blocks."""
    ids = ids.astype(np.uint64)
    words, frames, escaped = simple8b.pack(ids)
    body = b"".join([
        doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes(),
        doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes(), counts.astype("<i8").tobytes(),
        frames.astype("<i8").tobytes(), escaped.astype("<i8").tobytes(), ids[escaped].astype("<u8").tobytes(), words.astype("<u8").tobytes()])
    return _HEAD.pack(MAGIC, part, before, len(counts), len(ids), len(words), len(frames), len(escaped), zlib.crc32(body), 0) + body


def blocks(content: bytes) -> Iterator[tuple[int, int, pa.Array, np.ndarray, np.ndarray]]:
    """(part, ids before, doc_ids, counts, ids) of each block of a file."""
    at = 0
    while at < len(content):
        magic, part, before, docs, size, words, frames, escapes, crc, _ = _HEAD.unpack_from(content, at)
        at += _HEAD.size
        end = at + 17 * docs + 8 * (frames + 2 * escapes + words)
        if magic != MAGIC or zlib.crc32(memoryview(content)[at:end]) != crc or content[end:end + len(TRAILER)] != TRAILER.encode():
            raise ValueError(f"damaged block that ends at byte {end}")

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            values = np.frombuffer(content, kind, count, at)
            at += values.nbytes
            return values

        doc_ids, valid, counts = take("<i8", docs), take("u1", docs), take("<i8", docs)
        starts, places, values, coded = take("<i8", frames), take("<i8", escapes), take("<u8", escapes), take("<u8", words)
        ids = simple8b.unpack(coded, starts, size)
        ids[places] = values
        yield part, before, pa.array(doc_ids, mask=valid == 0), counts, ids
        at = end + len(TRAILER)


def _write_blocks(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker's next task finds the pieces of text that this one encodes.
        pieces, part, before = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            row = 0
            for data, offsets in text_slices(batch.column("text")):
                ids, counts = pieces.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts += 1
                content = block(part, before, batch.column("doc_id").slice(row, len(counts)), counts, ids)
                yield pa.record_batch([pa.array([content], pa.binary())], names=["block"])
                row += len(counts)
                before += len(ids)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of `docs` (doc_id, text) and write the ids to a new folder `path`.

    `tokenizer` is a byte-level BPE file of the tokenizers library that every
    task can open. No special tokens are added but `end_id` after each
    document; a null text is empty. Rows stand in ascending order of doc_id,
    null first, and rows that share a doc_id each keep their own ids.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    coded = ordered.mapInArrow(_write_blocks(tokenizer, end_id), "block binary")
    # The text writer puts down a string's bytes as they are, and TRAILER after each.
    (coded.select(F.col("block").cast("string")).write.option("lineSep", TRAILER)
     .option("maxRecordsPerFile", BLOCKS_PER_FILE).text(path))


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of ids in each part up to the end of each block, from the blocks' heads alone."""
    for batch in batches:
        for content in batch.column("content"):
            data, at, rows = content.as_py(), 0, []
            while at < len(data):
                _, part, before, docs, size, words, frames, escapes, _, _ = _HEAD.unpack_from(data, at)
                rows.append((part, before + size))
                at += _HEAD.size + 17 * docs + 8 * (frames + 2 * escapes + words) + len(TRAILER)
            yield pa.record_batch([pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)], names=["part", "ids"])


def _read_blocks(with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The files are written: the memory of the worker's encoder is free for other jobs.
        encoder.cache_clear()
        for batch in batches:
            for content in batch.column("content"):
                for part, before, doc_ids, counts, ids in blocks(content.as_py()):
                    ends = np.cumsum(counts)
                    ids = ids.astype("<u4")
                    crc = [zlib.crc32(ids[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
                    columns = [pa.array(np.full(len(counts), part)), doc_ids, pa.array(before + ends - counts), pa.array(counts), pa.array(crc, pa.int64())]
                    if with_ids:
                        columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int64))))
                    yield pa.record_batch(columns, names=["part", "doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])
    return run


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of the files in `path`: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    start counts the ids of all documents before it, n_tokens its own with the
    end id, and ids_crc32 is the checksum of its ids as little-endian 32-bit
    numbers. A damaged block raises an error.
    """
    schema = "part long, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    rows = files.mapInArrow(_read_blocks(with_ids), schema)
    # A row for each part: as many as there were tasks.
    totals = files.mapInArrow(_count_ids, "part long, ids long").groupBy("part").agg(F.max("ids").alias("ids_in_part"))
    earlier = totals.select("part", F.coalesce(F.sum("ids_in_part").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    return rows.join(F.broadcast(earlier), "part").withColumn("start", F.col("start") + F.col("earlier")).drop("part", "earlier")


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
