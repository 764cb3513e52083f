"""Token ids of whole texts, encoding each distinct word once per worker.

Byte-pair encoders never merge across the places where their pattern splits a
text, so the ids of a text are the ids of its words one after the other. Words
repeat far more often than they are new, so a worker keeps the ids of the words
that it has met and only runs the encoder on the others.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelhouse.llm.words import Block, span_hashes, text_blocks

_BLANK = ord(" ")
_ENCODE_AT_ONCE = 20_000


class WordEncoder:
    """Encodes blocks of texts with one tokenizer file.

    ``keeps_space``: whether white space yields ids (byte-level encoders, which
    put one blank in front of a word into the word) or is dropped. A text with the
    name of a special token in it goes to the encoder whole and gets that token's
    id, as the library does by itself. Up to ``held`` words are remembered; then
    the memory starts afresh, which costs time only.
    """

    def __init__(self, path: str, keeps_space: bool, held: int = 3_000_000):
        self.keeps_space, self.held = keeps_space, held
        self.own = Tokenizer.from_file(path)
        special = {i: t.content for i, t in self.own.get_added_tokens_decoder().items() if t.special}
        self.mark_id, self.mark = max(special.items())
        self.special = [name.encode() for name in special.values()]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some short strings one after the other, and how many each has."""
        ids, sizes = [], []
        for k in range(0, len(units), _ENCODE_AT_ONCE):
            part = units[k:k + _ENCODE_AT_ONCE]
            named = {i for i, u in enumerate(part) if any(name in u for name in self.special)}
            texts = [u.decode("utf-8", "replace") for u in part]
            joined = self.mark.join("" if i in named else t for i, t in enumerate(texts)) + self.mark
            flat = np.array(self.own.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            size, flat = np.diff(np.flatnonzero(flat == self.mark_id), prepend=-1) - 1, flat[flat != self.mark_id]
            if named:
                each = np.split(flat, np.cumsum(size)[:-1])
                for i in named:
                    each[i] = np.array(self.own.encode(texts[i], add_special_tokens=False).ids, np.uint32)
                size, flat = np.array([len(x) for x in each], np.int64), np.concatenate(each)
            ids.append(flat)
            sizes.append(size)
        return np.concatenate(ids), np.concatenate(sizes)

    def _learn(self, keys: np.ndarray, units: list[bytes]) -> None:
        ids, sizes = self._encode(units)
        at = np.cumsum(sizes) - sizes + len(self.ids)
        where = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, where, keys)
        self.at, self.size = np.insert(self.at, where, at), np.insert(self.size, where, sizes)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, block: Block, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, each text closed by ``end_id``, and each text's first position."""
        starts, ends = _units(block) if self.keeps_space else (block.starts, block.ends)
        whole = has_other_space(block) & self.keeps_space | _holds(block, self.special)
        if whole.any():
            usual = ~whole[np.searchsorted(block.bounds, starts, "right") - 1]
            starts, ends = (np.sort(np.concatenate([unit[usual], edge[whole]])) for unit, edge in ((starts, block.bounds[:-1]), (ends, block.bounds[1:])))
        first = np.searchsorted(starts, block.bounds)
        distinct, one, unit = np.unique(span_hashes(block.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > self.held:
            self._forget()
        place = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.keys)
        new[inside] = self.keys[place[inside]] != distinct[inside]
        if new.any():
            data = block.data.tobytes()
            self._learn(distinct[new], [data[starts[i]:ends[i]] for i in one[new]])
            place = np.searchsorted(self.keys, distinct)
        size, at = self.size[place][unit], self.at[place][unit]
        size, at = np.insert(size, first[1:], 1), np.insert(at, first[1:], len(self.ids))
        total = np.cumsum(size)
        ids = np.append(self.ids, np.uint32(end_id))[np.repeat(at - (total - size), size) + np.arange(total[-1])]
        closed = first + np.arange(len(first))
        return ids, np.insert(total, 0, 0)[closed]


def has_other_space(block: Block) -> np.ndarray:
    """Per text: whether it holds white space beyond the six ASCII ones."""
    d = np.concatenate([block.data, np.zeros(2, np.uint8)])
    a = np.flatnonzero((d == 0xC2) | (d == 0xE1) | (d == 0xE2) | (d == 0xE3))
    a = a[a < len(block.data)]
    x, y, z = d[a], d[a + 1], d[a + 2]
    found = (x == 0xC2) & ((y == 0x85) | (y == 0xA0)) | (x == 0xE1) & (y == 0x9A) & (z == 0x80)
    found |= (x == 0xE2) & ((y == 0x80) & ((z <= 0x8A) | (z == 0xA8) | (z == 0xA9) | (z == 0xAF)) | (y == 0x81) & (z == 0x9F))
    found |= (x == 0xE3) & (y == 0x80) & (z == 0x80)
    out = np.zeros(len(block.bounds) - 1, bool)
    out[np.searchsorted(block.bounds, a[found], "right") - 1] = True
    return out


def _units(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Spans that a byte-level encoder treats apart: words with one blank before them, and other ASCII space."""
    data, text = block.data, block.text_of_word()
    begin = block.bounds[:-1][text]
    before = np.maximum(begin, np.concatenate([[0], block.ends[:-1]])) if len(text) else begin
    blank = (block.starts > begin) & (data[np.maximum(block.starts - 1, 0)] == _BLANK)
    word = block.starts - blank
    split = ~blank & (word - before > 1)
    rest = word - split
    gap = rest > before
    last = np.where(np.diff(block.first) > 0, np.append(block.ends, 0)[block.first[1:] - 1], block.bounds[:-1])
    tail = block.bounds[1:] > last
    starts = np.concatenate([word, before[gap], word[split] - 1, last[tail]])
    ends = np.concatenate([block.ends, rest[gap], word[split], block.bounds[1:][tail]])
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order]


def _holds(block: Block, names: list[bytes]) -> np.ndarray:
    """Per text: whether one of the names occurs in it."""
    out, data = np.zeros(len(block.bounds) - 1, bool), block.data.tobytes()
    for name in names:
        at = data.find(name)
        while at >= 0:
            text = np.searchsorted(block.bounds, at, "right") - 1
            out[text] |= at + len(name) <= block.bounds[text + 1]
            at = data.find(name, at + 1)
    return out


@lru_cache(maxsize=2)
def encoder(path: str, keeps_space: bool) -> WordEncoder:
    """The worker's own encoder for a tokenizer file, kept from task to task."""
    return WordEncoder(path, keeps_space)


def encode_column(texts: pa.Array, path: str, keeps_space: bool, end_id: int):
    """For each block of a text column: its rows, all ids, and where each text's ids start."""
    own = encoder(path, keeps_space)
    for block in text_blocks(texts):
        ids, first = own.encode(block, end_id)
        yield block.rows, ids, first
