"""Vectorised word splitting and hashing over Arrow batches of text.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled in blocks of bounded size, each as
one byte buffer, so the work per word is a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_SYMBOLS = np.random.Generator(np.random.PCG64(20240229)).integers(0, 2**64, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.zeros(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(self.base, n), _powers(self.inverse, n)
        return self.up[:n], self.down[:n]


_BYTES = _PowerTable(_BASE)


@dataclass
class Block:
    """Some whole texts: one byte buffer and where its words start and end.

    ``rows`` are the row numbers in the batch; the words of text ``i`` are
    ``first[i]`` up to ``first[i + 1]``.
    """

    rows: slice
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash per word."""
        return span_hashes(self.data, self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        """The text number, within the block, of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from one running sum over the buffer."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _BYTES.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SYMBOLS[data] * up[:-1], out=total[1:])
    raw = (total[ends] - total[starts]) * down[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


def _split(rows: slice, data: np.ndarray, bounds: np.ndarray) -> Block:
    word = ~_SPACE[data]
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    opens[inner] = word[inner]
    closes = word.copy()
    closes[:-1] &= ~word[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    closes[last] = word[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Block(rows, data, bounds, starts, ends, np.searchsorted(starts, bounds))


def text_blocks(column: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Whole texts of a string or binary column in blocks; a null text is empty.

    A block ends once it holds ``block_bytes``; one longer text is a block alone.
    ``lower`` turns the letters A to Z into lower case.
    """
    texts = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    held = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        end = min(end, len(texts))
        own = data[offsets[at]:offsets[end]]
        if lower:
            own = np.where((own >= 65) & (own <= 90), own + np.uint8(32), own)
        yield _split(slice(at, end), own, offsets[at:end + 1] - offsets[at])
        at = end


def window_hashes(words: np.ndarray, size: int, base: int = _BASE) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive values; short input gives none.

    Runs of a power of two are joined from halves; the last join may overlap.
    Another odd ``base`` gives an independent hash.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    have, part = 1, mix(words + np.uint64(base))
    while have * 2 <= size:
        part = mix(part[:-have] * np.uint64(base) + part[have:])
        have *= 2
    if have == size:
        return part
    return mix(part[:n] * np.uint64(base) + part[size - have:size - have + n] + np.uint64(size))
