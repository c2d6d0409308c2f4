"""Language prediction by its accuracy on texts that training never saw."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from ledgerwatch.llm import language
from ledgerwatch.llm.bytetext import text_slices

# Made-up words from each language's usual endings and letters.
PARTS = {"en": ["the", "ing", "wh", "th", "ed", "and"], "de": ["sch", "ung", "ich", "ß", "der", "ü"], "fr": ["eau", "è", "que", "oi", "les", "ç"]}


def texts(number, seed):
    pick = random.Random(seed)
    rows = []
    for _ in range(number):
        lang = pick.choice(list(PARTS))
        words = ["".join(pick.choices(PARTS[lang], k=pick.randint(1, 3))) for _ in range(pick.randint(4, 200))]
        text = pick.choice([" ", " *** ", "\n"]).join(words)
        rows.append((text.upper() if pick.random() < 0.1 else text, lang))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    net = language.train_on(spark.createDataFrame([*texts(600, 1), (None, "en"), ("x", None)], "text string, lang string"))
    assert net.languages == ["de", "en", "fr"]
    held_out = texts(400, 2)
    rows = [(i, t, lang, "kept") for i, (t, lang) in enumerate(held_out)] + [(-1, None, None, ""), (-2, "", "en", ""), (-3, "12 *** !", "en", "")]
    got = language.predict_language(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string"), net).collect()
    assert np.mean([r.lang_pred == r.lang for r in got if r.doc_id >= 0]) > 0.95
    assert all(0 <= r.score <= 1 for r in got)
    assert {(r.lang_pred, r.score) for r in got if r.doc_id < 0} == {("und", 0.0)}
    alone = [language.predict_language(spark.createDataFrame([(1, t)], "doc_id long, text string"), net).first().lang_pred for t, _ in held_out[:3]]
    assert alone == [r.lang_pred for r in sorted(got, key=lambda r: r.doc_id) if r.doc_id in (0, 1, 2)]


def test_copies_of_a_text_count_as_one(spark, monkeypatch):
    monkeypatch.setattr(language, "TEXTS_PER_LANGUAGE", 50)
    taken = []
    monkeypatch.setattr(language, "train", lambda texts, labels: taken.extend(zip(texts, labels, strict=True)))
    rows = [(f"own text {k}", "en") for k in range(40)] + [("copied", "en")] * 5000 + [("copied", "de")] * 3000 + [(f"viel {k}", "fr") for k in range(2000)]
    language.train_on(spark.createDataFrame(rows, "text string, lang string"))
    assert len(taken) == len(set(taken))
    assert {t for t in taken if t[1] != "fr"} == {t for t in rows if t[1] != "fr"}
    assert 20 < sum(lang == "fr" for _, lang in taken) < 100


def test_every_letter_of_a_text_is_in_one_window():
    column = pa.array(["ab" * 300, "", "c -- d", None])
    (data, offsets), = text_slices(column)
    codes, text = language.windows(data, offsets)
    assert np.bincount(text, np.count_nonzero(codes[:, :language.WINDOW], axis=1), minlength=4).tolist() == [600, 0, 2, 0]


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.train_on(docs) is None
    assert language.predict_language(docs, None).first().lang_pred == "und"
    assert language.predict_language(docs.limit(0), language.train(["a b", "ü ß"], ["en", "de"])).collect() == []
