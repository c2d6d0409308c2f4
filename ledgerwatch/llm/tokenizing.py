"""Byte-level BPE of whole text columns, encoding each distinct piece of text once per task.

Tokens of a byte-level BPE vocabulary never cross the borders of its split
pattern (contractions; a run of letters, digits or signs with one space before
it; white space). Some of those borders can be told from two or three ASCII
bytes. Texts are cut there, the tokenizers library encodes the distinct pieces,
and the ids are put together again. Texts that hold a special token or white
space beyond ASCII are encoded whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from ledgerwatch.llm.bytetext import expand, span_hashes

_OTHER, _WORD, _SIGN, _APOSTROPHE, _SPACE, _BREAK = range(6)
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = _SIGN
_KIND[48:58] = _KIND[65:91] = _KIND[97:123] = _WORD
_KIND[39], _KIND[32], _KIND[9:14] = _APOSTROPHE, _SPACE, _BREAK
#: White space beyond ASCII, and control characters that some libraries take for it.
_WIDE_SPACE = rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1[\x9a\xa0]|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80|\xef\xbb\xbf"
#: White space anywhere but in the place of a word's leading space.
_WITH_SPACE = re.compile(rb"(?s)[\t-\r]|.\s| \Z")
#: A worker remembers the ids of up to 2**SLOT_BITS pieces, one for each value of the first bits of
#: their hash, and starts anew when it holds REMEMBERED_IDS: 45 MB, if ids fit in 2 bytes. Longer pieces aren't kept.
SLOT_BITS, REMEMBERED_IDS, LONGEST_PIECE = 21, 8_000_000, 255


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a vocabulary file."""
    return PieceEncoder(path)


class PieceEncoder:
    """Ids of whole texts, by a byte-level BPE vocabulary in the tokenizers library's file format."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile(b"|".join([*special, _WIDE_SPACE]), re.DOTALL)
        # The first two bytes of what is searched for: few places have them.
        self.begins = np.zeros((256, 256), bool)
        self.begins[0x1c:0x20] = True
        for two in (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80", b"\xef\xbb"):
            self.begins[two[0], two[1]] = True
        for token in self.tokenizer.get_added_tokens_decoder().values():
            first, second = (*token.content.encode()[:2], None)[:2]
            self.begins[first, slice(None) if second is None else second] = True
        self.newline = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.starts, self.sizes = np.zeros(1 << SLOT_BITS, np.int32), np.zeros(1 << SLOT_BITS, np.uint8)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.ids = np.zeros(REMEMBERED_IDS, self.kind)
        self.forget()

    def forget(self) -> None:
        """Empty all slots: none holds a hash that belongs there."""
        self.keys[:], self.keys[0], self.used = 0, ~np.uint64(0), 0

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pieces' ids, and where those of each begin and how many they are.

        Pieces of one word go through the library many at a time, with line breaks between.
        """
        single = np.array([not _WITH_SPACE.search(p) for p in pieces], bool)
        lines, ids, sizes = np.flatnonzero(single), [np.zeros(0, self.kind)], np.zeros(len(pieces), np.int64)
        for k in range(0, len(lines), 100):
            part = lines[k:k + 100]
            flat = self._plain([b"\n".join([*[pieces[i] for i in part], b""]).decode("utf-8", "replace")])[0]
            breaks = np.flatnonzero(flat == self.newline)
            sizes[part] = np.diff(breaks, prepend=-1) - 1
            ids.append(flat[flat != self.newline])
        rest = np.flatnonzero(~single)
        for i, own in zip(rest, self._plain([pieces[i].decode("utf-8", "replace") for i in rest]), strict=True):
            sizes[i] = len(own)
            ids.append(own)
        order = np.concatenate([lines, rest])
        starts = np.zeros(len(pieces), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate(ids), starts, sizes

    def _whole_texts(self, data: np.ndarray, offsets: np.ndarray, raw: bytes) -> np.ndarray:
        """Texts that can't be cut into pieces, as they hold a special token or rare white space."""
        places = np.flatnonzero(self.begins.any(axis=1)[data])
        places = places[self.begins[data[places], data[np.minimum(places + 1, len(data) - 1)]]]
        places = [at for at in places.tolist() if self.whole.match(raw, at)]
        return np.unique(np.searchsorted(offsets, np.array(places, np.int64), side="right") - 1)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each text has."""
        rows = len(offsets) - 1
        kind = _KIND[data]
        before = np.empty_like(kind)
        before[:1], before[1:] = _OTHER, kind[:-1]
        space, was_space = kind >= _SPACE, before >= _SPACE
        cut = space & ~was_space
        after_break = ~space & (before == _BREAK)
        after_break[2:] &= ~space[:-2]
        edges = offsets[:-1][np.diff(offsets) > 0]
        second = edges[edges + 1 < len(data)] + 1
        after_break[second] = ~space[second] & (before[second] == _BREAK)
        cut |= after_break
        cut |= (before == _WORD) & ((kind == _SIGN) | (kind == _APOSTROPHE)) | (before == _SIGN) & (kind == _WORD)
        raw = data.tobytes()
        whole = self._whole_texts(data, offsets, raw)
        for row in whole:
            cut[offsets[row]:offsets[row + 1]] = False
        cut[edges] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys = span_hashes(data, starts, ends)
        text = np.repeat(np.arange(rows), np.diff(np.searchsorted(starts, offsets)))
        slot = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        missing = self.keys[slot] != keys
        begin, sizes = self.starts[slot].astype(np.int64), self.sizes[slot].astype(np.int64)
        apart = np.isin(text, whole) if len(whole) else np.zeros(len(text), bool)
        missing = np.flatnonzero(missing & ~apart)
        new = [np.zeros(0, self.kind)]
        if len(missing):
            fresh, first, which = np.unique(keys[missing], return_index=True, return_inverse=True)
            at = missing[first]
            ids, own_starts, own_sizes = self._encode_pieces([raw[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            begin[missing], sizes[missing] = own_starts[which] + self.used, own_sizes[which]
            new.append(ids)
        remembered = self.used + len(new[-1])
        if len(whole):
            own = self._plain([raw[offsets[r]:offsets[r + 1]].decode("utf-8", "replace") for r in whole])
            sizes[apart] = [len(x) for x in own]
            begin[apart] = remembered + np.cumsum(sizes[apart]) - sizes[apart]
            new += own
        new = np.concatenate(new)
        room = self.used + len(new) <= len(self.ids)
        flat = self.ids if room else np.concatenate([self.ids[:self.used], new])
        if room:
            flat[self.used:self.used + len(new)] = new
        found = flat[expand(begin, sizes)]
        if not room:
            self.forget()
        elif len(missing):
            short = sizes[at] <= LONGEST_PIECE
            fresh, at = fresh[short], at[short]
            self.keys[slot[at]], self.starts[slot[at]], self.sizes[slot[at]] = fresh, begin[at], sizes[at]
            self.used = remembered
        return found.astype(np.uint32), np.bincount(text, weights=sizes, minlength=rows).astype(np.int64)
