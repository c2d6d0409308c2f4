"""Packed sequences against plain encoding, and the curve against its defining property."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerwatch.llm import packing, token_files


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2), (1, 5)])
def test_curve_visits_every_cell_in_single_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = packing.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_triples_stay_within_their_text():
    texts = ["abcabd", "", "ab", "c", "xyz", None, "abcabd"]
    column = pa.array(texts)
    data, offsets = next(packing.text_slices(column))
    together = packing.hashed_vectors(data, offsets)
    for text, row in zip(texts, together, strict=True):
        own = np.frombuffer((text or "").encode(), np.uint8)
        assert np.allclose(row, packing.hashed_vectors(own, np.array([0, len(own)]))[0])


def check(rows, docs, length):
    plain = Tokenizer.from_file(token_files.default_tokenizer())
    want = sorted((-1 if i is None else i, [*plain.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in docs)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) > 0
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[-1 if r.doc_id is None else r.doc_id].append(r)
    short = 0
    for parts in sequences.values():
        ends = list(itertools.accumulate((n for _, n in sorted(parts)), initial=0))
        assert [a for a, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] == length or ends[-1] < length and ends[-1].bit_count() == 1
        short += ends[-1] < length
    assert sum(len(ids) for _, ids in want) == sum(r.length for r in rows)
    for doc, ids in want:
        if len([1 for d, _ in want if d == doc]) == 1:
            own = sorted(pieces[doc], key=lambda r: r.start)
            assert sum((r.ids for r in own), []) == ids
            assert [r.start for r in own] == list(itertools.accumulate((r.length for r in own[:-1]), initial=0))
            assert {r.doc_tokens for r in own} == {len(ids)}
    return len(sequences), short


@pytest.mark.parametrize("length", [64, 1024])
def test_every_id_stands_in_one_piece(spark, length):
    pick = random.Random(3)
    texts = [" ".join(pick.choices(["tax", "law", "the", "Haus", "é", "12", "\n", "is", "not"], k=pick.choice([0, 1, 3, 60, 700]))) for _ in range(200)]
    docs = [*enumerate(texts), *((300 + i, "the same text again") for i in range(150)), (900, None), (901, "long word " * 20_000), (7, texts[7]), (None, "no id")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, start string").repartition(6)
    rows = packing.pack_documents(table, token_files.default_tokenizer(), 0, length, with_ids=True).collect()
    sequences, short = check(rows, docs, length)
    assert sequences > short


def test_like_documents_stand_side_by_side(spark):
    """Texts in two made-up languages, mixed in the table, are hardly mixed on the curve."""
    pick = random.Random(9)
    kinds = [["bana", "nanab", "abna", "nab"], ["qoxu", "xoqu", "uxqo", "qux"]]
    docs = spark.createDataFrame([(i, " ".join(pick.choices(kinds[i % 2], k=50))) for i in range(200)], "doc_id long, text string")
    keys = docs.select("doc_id", packing.curve_key("text").alias("key")).orderBy("key").collect()
    assert sum(a.doc_id % 2 != b.doc_id % 2 for a, b in zip(keys, keys[1:])) < 10


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, token_files.default_tokenizer(), 0).collect() == []
