"""Token counts of texts under a unigram vocabulary, scored once per shared prefix of their words.

The distinct words of a task's texts form a trie. At each node, the best way to
cut the letters so far into pieces is found from the nodes above it (the forward
scores of a unigram model), so words with a common beginning share its scores.
The node where a word ends holds its number of tokens, which is then summed for
each text. All nodes of one depth are computed at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.bytetext import NOT_SPACE, look_up, mix, span_hashes, text_slices, word_spans

#: Sentencepiece's sign for the space before a word.
SPACE = "▁"
_BASE = np.uint64(0xD6E8FEB86659FD93)
#: A path's value is its score in thousandths, then fewer tokens first.
_TOKEN_BITS = 24
#: Words whose counts a task remembers.
REMEMBERED = 3_000_000


def zipf_scores(pieces: list[str]) -> dict[str, int]:
    """Scores for a vocabulary in order of frequency: the logarithm of 1 / (rank + 2), in thousandths."""
    return {p: -round(1000 * np.log(rank + 2)) for rank, p in enumerate(pieces)}


def sentencepiece_vocabulary(path: str) -> dict[str, int]:
    """The normal pieces of a sentencepiece model file, which stand in order of frequency, with their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.IsControl(i) or model.IsUnknown(i) or model.IsByte(i) or model.IsUnused(i)
    return zipf_scores([model.IdToPiece(i) for i in range(model.GetPieceSize()) if not special(i)])


class Vocabulary:
    """Pieces by a hash of their bytes. A byte that no piece covers counts as a token of its own, at a low score."""

    def __init__(self, scores: dict[str, int]):
        pieces = [p.encode() for p in scores]
        self.longest = max(map(len, pieces), default=1)
        hashes = np.zeros(len(pieces), np.uint64)
        for k, piece in enumerate(pieces):
            value = 0
            for byte in piece:
                value = (value * int(_BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
            hashes[k] = value
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.values = (np.array(list(scores.values()), np.int64)[order] << _TOKEN_BITS) - 1
        self.unknown = ((min(scores.values(), default=0) - 10_000) << _TOKEN_BITS) - 1
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(self.longest, _BASE)))

    def value(self, hashes: np.ndarray) -> np.ndarray:
        """The pieces' values, or a very low one where there is no such piece."""
        if not len(self.hashes):
            return np.full(len(hashes), np.iinfo(np.int64).min // 2)
        at, found = look_up(self.hashes, hashes)
        return np.where(found, self.values[np.minimum(at, len(self.values) - 1)], np.iinfo(np.int64).min // 2)


def count_tokens(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tokens of each of the distinct words data[start:end], each with SPACE before it."""
    tokens = np.zeros(len(starts), np.int64)
    lead = np.frombuffer(SPACE.encode(), np.uint8)
    # For each node of the current depth: hash and value of itself and of the nodes above, nearest first.
    hashes, values = np.zeros((1, 1), np.uint64), np.zeros((1, 1), np.int64)
    word, node, depth = np.arange(len(starts)), np.zeros(len(starts), np.int64), 0
    while len(word):
        letter = data[starts[word] + depth - len(lead)] if depth >= len(lead) else np.full(len(word), lead[depth])
        edges, node = np.unique(node * 256 + letter, return_inverse=True)
        above, letter = edges // 256, (edges % 256).astype(np.uint64)
        hashes, values = hashes[above], values[above]
        own = hashes[:, 0] * _BASE + letter + np.uint64(1)
        best = values[:, 0] + vocabulary.unknown
        for size in range(1, hashes.shape[1] + 1):
            piece = own - hashes[:, size - 1] * vocabulary.powers[size]
            best = np.maximum(best, values[:, size - 1] + vocabulary.value(piece))
        kept = min(hashes.shape[1], vocabulary.longest - 1)
        hashes = np.column_stack([own, hashes[:, :kept]])
        values = np.column_stack([best, values[:, :kept]])
        depth += 1
        done = ends[word] - starts[word] + len(lead) == depth
        tokens[word[done]] = -best[node[done]] & ((1 << _TOKEN_BITS) - 1)
        word, node = word[~done], node[~done]
    return tokens


def _counter(vocabulary: Vocabulary):
    @F.arrow_udf("struct<n_words:bigint,n_tokens:bigint>")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for column in texts:
            words, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for data, offsets in text_slices(column):
                starts, ends, first = word_spans(data, offsets, NOT_SPACE)
                keys = mix(span_hashes(data, starts, ends))
                fresh, at = np.unique(keys, return_index=True)
                if len(known) + len(fresh) > REMEMBERED:
                    known, counts = known[:0], counts[:0]
                place, there = look_up(known, fresh)
                new = ~there
                known = np.insert(known, place[new], fresh[new])
                counts = np.insert(counts, place[new], count_tokens(vocabulary, data, starts[at[new]], ends[at[new]]))
                sums = np.append(0, np.cumsum(counts[np.searchsorted(known, keys)] if len(keys) else keys.astype(np.int64)))
                words.append(np.diff(first))
                tokens.append(np.diff(sums[first]))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(words)), pa.array(np.concatenate(tokens))], names=["n_words", "n_tokens"])
    return count


def with_token_counts(docs: DataFrame, scores: dict[str, int], column: str = "tokens") -> DataFrame:
    """`docs` with a struct `column` of n_words and n_tokens, from the whole of each text.

    Words are split at ASCII white space. `scores` has each piece's score in
    thousandths of a logarithm; of equally good ways to cut a word, the one with
    fewest tokens counts. Null and empty texts have no words and no tokens.
    """
    return docs.withColumn(column, _counter(Vocabulary(scores))(F.col("text").cast("string")))


def default_vocabulary() -> dict[str, int]:
    """The sentencepiece vocabulary in the folder that TOKENIZER_DIR names."""
    return sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
