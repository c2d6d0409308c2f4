"""Language of texts by a byte convolutional network, trained and applied with numpy.

Texts are cut into windows of equal length. Filters of several widths slide
over a window's bytes, the strongest answer of each filter is kept (max
pooling), and a softmax layer turns these into a probability for each language.
A text's probabilities are the mean over its windows, weighted by their letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.bytetext import expand, text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Different labelled texts that training takes of each language, at most about, and windows of each text.
TEXTS_PER_LANGUAGE, WINDOWS_PER_TEXT = 1500, 2

#: Bytes as the network sees them: 0 for all but letters, 1-26 for a-z, 27-63 for the rest.
_CODES = np.zeros(256, np.uint8)
_CODES[65:91] = _CODES[97:123] = np.arange(1, 27)
_CODES[128:] = 27 + np.arange(128) % 37


@dataclass
class Network:
    """For each width, a table by offset, code and filter; then the weights and biases of the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, codes: np.ndarray) -> np.ndarray:
        """The strongest answer of each filter in each window (a row of WINDOW + 3 codes)."""
        pair = codes[:, :-1].astype(np.uint16) * 64 + codes[:, 1:]
        found = []
        for table in self.tables:
            width = len(table)
            # Two neighbouring codes at a time: the sum of their entries is looked up in one step.
            twos = [(table[k][:, None] + table[k + 1][None]).reshape(4096, -1) for k in range(0, width - 1, 2)]
            answers = np.take(twos[0], pair[:, :WINDOW], axis=0)
            for k, two in enumerate(twos[1:], 1):
                answers += np.take(two, pair[:, 2 * k:2 * k + WINDOW], axis=0)
            if width % 2:
                answers += np.take(table[-1], codes[:, width - 1:width - 1 + WINDOW], axis=0)
            while answers.shape[1] > 1:
                half = answers.shape[1] // 2
                answers = np.maximum(answers[:, :half], answers[:, half:])
            found.append(answers[:, 0])
        return np.concatenate(found, axis=1)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return _softmax(self.pooled(codes) @ self.weights + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts as rows of codes, and the index of each window's text.

    Runs of other characters count as one, so that signs between words don't fill the windows.
    """
    codes = _CODES[data]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
    codes = np.append(codes[keep], np.zeros(WINDOW + 3, np.uint8))
    number = -(-np.diff(ends) // WINDOW)
    text = np.repeat(np.arange(len(number)), number)
    start = ends[:-1][text] + (np.arange(len(text)) - (np.cumsum(number) - number)[text]) * WINDOW
    place = np.arange(WINDOW + 3)
    rows = codes[start[:, None] + place]
    rows[place >= (ends[1:][text] - start)[:, None]] = 0
    return rows, text


def train(texts: list[str], labels: list[str], rounds: int = 12, seed: int = 1) -> Network:
    """Fit a network by gradient steps (Adam) on some windows of each labelled text."""
    pick = np.random.default_rng(seed)
    languages = sorted(set(labels))
    rows, answers = [], []
    target = np.searchsorted(languages, labels)
    row = 0
    for data, offsets in text_slices(pa.array(texts, pa.string()), 1_000_000):
        codes, text = windows(data, offsets)
        order = pick.permutation(len(text))
        order = order[np.argsort(text[order], kind="stable")]
        number = np.bincount(text, minlength=len(offsets) - 1)
        taken = order[expand(np.cumsum(number) - number, np.minimum(number, WINDOWS_PER_TEXT))]
        rows.append(codes[taken])
        answers.append(target[text[taken] + row])
        row += len(offsets) - 1
    rows, answers = np.concatenate(rows), np.concatenate(answers)
    tables = [pick.normal(0, 0.3, (w, 64, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights = pick.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    net = Network(languages, tables, weights, np.zeros(len(languages), np.float32))
    values = [*tables, weights, net.bias]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(rounds):
        order = pick.permutation(len(rows))
        for k in range(0, len(order), 64):
            codes, wanted = rows[order[k:k + 64]], answers[order[k:k + 64]]
            slopes, pooled, peaks = [], [], []
            for table in tables:
                out = sum(table[j][codes[:, j:j + WINDOW]] for j in range(len(table)))
                peaks.append(out.argmax(axis=1))
                pooled.append(np.take_along_axis(out, peaks[-1][:, None], axis=1)[:, 0])
            pooled = np.concatenate(pooled, axis=1)
            error = _softmax(pooled @ weights + net.bias)
            error[np.arange(len(wanted)), wanted] -= 1
            error /= len(wanted)
            back = error @ weights.T
            for i, table in enumerate(tables):
                slope, own = np.zeros_like(table), back[:, i * FILTERS:(i + 1) * FILTERS]
                for j in range(len(table)):
                    np.add.at(slope[j], (np.take_along_axis(codes, peaks[i] + j, axis=1), np.arange(FILTERS)), own)
                slopes.append(slope)
            slopes += [pooled.T @ error, error.sum(axis=0)]
            step += 1
            for v, m, s, g in zip(values, first, second, slopes, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def train_on(labelled: DataFrame) -> Network | None:
    """A network fitted on a bounded sample of `labelled` (text, lang), or None if no text has a label.

    Texts are taken by a hash of their bytes, about TEXTS_PER_LANGUAGE of each
    language. Copies of a text count as one. WINDOWS_PER_TEXT windows of a text are
    learned from, which may stand anywhere in it.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang", F.xxhash64("text").alias("key"))
    counts = {r.lang: r["count"] for r in labelled.select("key", "lang").distinct().groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, TEXTS_PER_LANGUAGE / n))])
    # Of a long text, stretches from places all over it.
    at = lambda k: (F.pmod(F.xxhash64("key", F.lit(k)), F.length("text") - 1000) + 1).cast("int")
    part = F.when(F.length("text") <= 4000, F.col("text")).otherwise(F.concat_ws(" ", *[F.substring("text", at(k), F.lit(1000)) for k in range(4)]))
    sample = (labelled.where(F.pmod("key", F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003)
              .select("key", part.alias("text"), "lang").dropDuplicates(["key", "lang"]).orderBy("key", "lang")
              .limit(2 * TEXTS_PER_LANGUAGE * len(counts)).toArrow())
    return train(sample.column("text").to_pylist(), sample.column("lang").to_pylist())


def _predictor(net: Network):
    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = pa.array(net.languages)
        for column in texts:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for data, offsets in text_slices(column, 1_000_000):
                codes, text = windows(data, offsets)
                sums = np.zeros((len(offsets) - 1, len(net.languages)))
                for k in range(0, len(codes), 256):
                    part = codes[k:k + 256]
                    letters = np.count_nonzero(part[:, :WINDOW], axis=1)
                    np.add.at(sums, text[k:k + 256], net.probabilities(part) * letters[:, None])
                best.append(sums.argmax(axis=1))
                score.append(sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1e-9))
            yield pa.StructArray.from_arrays([languages.take(pa.array(np.concatenate(best))), pa.array(np.minimum(np.concatenate(score), 1.0))],
                                             names=["lang", "score"])
    return predict


def predict_language(docs: DataFrame, net: Network | None) -> DataFrame:
    """`docs` with two more columns, lang_pred and score (0 to 1), from the whole of each text.

    lang_pred is `und` and score 0 where text is null or holds no letter, and
    everywhere if `net` is None. Columns of those names are replaced; all others
    are kept as they are.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")])
    if net is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_language", _predictor(net)("text"))
    return found.withColumns({"lang_pred": F.when(letters, F.col("_language.lang")).otherwise("und"),
                              "score": F.when(letters, F.col("_language.score")).otherwise(0.0)}).drop("_language")
