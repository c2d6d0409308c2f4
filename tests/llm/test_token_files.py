"""Exact round trips of the id coding and the token files, and ids equal to the library's own."""

from __future__ import annotations

import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerwatch.llm import simple8b, token_files, tokenizing
from ledgerwatch.llm.bytetext import text_slices
from ledgerwatch.llm.tokenizing import PieceEncoder, encoder

SIGNS = ["a", "B", "the", "it's", "'s", "'", "' ll", "1", "23", ".", "!?", "###", " ", "  ", "\n", "\n\n", "\t", "\r\n", "é", "ß", "—", "«", "中文",
         " ", " ", "\u0085", "\x1c", "\x00", "😀", "<|endoftext|>", "<|", "don't", "x'll", "ue's", "_", "﻿"]


def odd_texts(number):
    pick = random.Random(11)
    texts = ["".join(pick.choices(SIGNS[:pick.choice([16, 22, 36])], k=pick.randint(0, 14))) for _ in range(number)]
    return [None, "", " ", "\n", *texts, "word " * 50_000]


@pytest.mark.parametrize("size", [0, 1, 59, 4096, 4097, 20_000])
def test_coding_round_trip(size):
    pick = np.random.default_rng(size)
    values = pick.integers(0, 1 << 63, size, dtype=np.uint64) >> pick.integers(0, 64, size, dtype=np.uint64)
    values[pick.random(size) < 0.5] = 0
    words, frames, escaped = simple8b.pack(values)
    back = simple8b.unpack(words, frames, size)
    back[escaped] = values[escaped]
    assert (back == values).all()
    assert (escaped == np.flatnonzero(values >= 1 << 60)).all()


def test_small_ids_share_words():
    assert len(simple8b.pack(np.full(4096, 700, np.uint64))[0]) == -(-4096 // 6)


def test_pieces_encode_like_whole_texts():
    encoder, plain = PieceEncoder(token_files.default_tokenizer()), Tokenizer.from_file(token_files.default_tokenizer())
    texts = odd_texts(6000)
    got = []
    for data, offsets in text_slices(pa.array(texts), 2000):
        ids, counts = encoder.encode(data, offsets)
        got += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    for text, ids in zip(texts, got, strict=True):
        assert ids == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_pieces_encode_alike_when_few_are_remembered(monkeypatch):
    monkeypatch.setattr(tokenizing, "SLOT_BITS", 5)
    monkeypatch.setattr(tokenizing, "REMEMBERED_IDS", 300)
    encoder, plain = PieceEncoder(token_files.default_tokenizer()), Tokenizer.from_file(token_files.default_tokenizer())
    texts = odd_texts(1500)
    got = []
    for data, offsets in text_slices(pa.array(texts), 300):
        ids, counts = encoder.encode(data, offsets)
        got += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert encoder.used <= 300


def test_files_round_trip(spark):
    texts = odd_texts(400)
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (5, "again", "x")]
    path = tempfile.mkdtemp(prefix="token-files-") + "/ids"
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    token_files.write_token_files(docs, path, token_files.default_tokenizer(), 2)
    got = sorted(token_files.read_token_files(spark, path, with_ids=True).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(token_files.default_tokenizer())
    want = sorted((-1 if i is None else i, plain.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids) for r in got) == want
    assert [-1 if r.doc_id is None else r.doc_id for r in got] == [i for i, _ in want]
    start = 0
    for r in got:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
        start += r.n_tokens


def test_empty_table_and_damage(spark):
    path = tempfile.mkdtemp(prefix="token-files-") + "/ids"
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, token_files.default_tokenizer(), 2)
    assert token_files.read_token_files(spark, path).collect() == []
    content = bytearray(token_files.block(0, 0, pa.array([1]), np.array([3]), np.array([5, 6, 2])) + token_files.TRAILER.encode())
    assert next(token_files.blocks(bytes(content)))[4].tolist() == [5, 6, 2]
    content[-len(token_files.TRAILER) - 3] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        next(token_files.blocks(bytes(content)))


def test_tasks_of_a_worker_share_an_encoder_until_the_files_are_read(monkeypatch):
    class Task:
        get = staticmethod(lambda: Task)
        partitionId = staticmethod(lambda: 0)

    monkeypatch.setattr(token_files, "TaskContext", Task)
    encoder.cache_clear()
    docs = pa.record_batch([pa.array([1]), pa.array(["some text"])], names=["doc_id", "text"])
    for _ in range(2):
        assert len(list(token_files._write_blocks(token_files.default_tokenizer(), 2)([docs]))) == 1
    assert encoder.cache_info().misses == encoder.cache_info().hits == 1
    assert list(token_files._read_blocks(False)([])) == []
    assert encoder.cache_info().currsize == 0
