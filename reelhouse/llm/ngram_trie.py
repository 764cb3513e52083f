"""A compact n-gram trie in flat levels that can be used in place, from memory or a mapped file.

Contexts lie in order, and the successors of each in order within it. Where a
context's successors begin is a rising sequence, kept in Elias-Fano form: low bits
packed, high bits in unary. Probabilities are quantised on a log scale.
"""

from __future__ import annotations

import numpy as np

SUCCESSOR_BITS = 40
_STEP = 0.04


def quantise(probability: np.ndarray) -> np.ndarray:
    """Codes 1 to 255 for probabilities down to about 1e-10; 0 stands for none."""
    with np.errstate(divide="ignore"):
        code = np.rint(-np.log10(probability) / _STEP) + 1
    return np.where(probability > 0, np.clip(code, 1, 255), 0).astype(np.uint8)


_VALUES = np.append(0.0, 10.0 ** (-_STEP * np.arange(255)))


def restore(code: np.ndarray) -> np.ndarray:
    return _VALUES[code]


class PackedInts:
    """Numbers of up to 56 bits each, one after the other without gaps."""

    def __init__(self, values: np.ndarray, bits: int):
        self.bits, n = bits, len(values)
        data = np.zeros((n * bits + 7) // 8 + 8, np.uint8)
        at = np.arange(n, dtype=np.int64) * bits
        shifted = values.astype(np.uint64) << (at & 7).astype(np.uint64)
        for k in range((bits + 14) // 8):
            for r in range(8):  # every eighth value starts in a byte of its own
                data[(at[r::8] >> 3) + k] |= (shifted[r::8] >> np.uint64(8 * k)).astype(np.uint8)
        self.data = data

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(i), np.int64)
        words = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        at = i * self.bits
        return ((words[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64(2**self.bits - 1)).astype(np.int64)


class EliasFano:
    """A sequence that never falls, in about two bits a value more than the low bits."""

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1]) if len(values) else 0
        self.low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        self.low = PackedInts(values & (2**self.low_bits - 1), self.low_bits)
        ones = (values >> self.low_bits) + np.arange(n)
        bits = np.zeros(((int(ones[-1]) if n else 0) // 64 + 1) * 64, np.uint8)
        bits[ones] = 1
        self.high = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.cumsum(np.append(0, np.bitwise_count(self.high)[:-1].astype(np.int64)))

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, i, "right") - 1
        rest, bits, place = i - self.before[word], self.high[word], word * 64
        for half in (32, 16, 8, 4, 2, 1):
            low = bits & np.uint64(2**half - 1)
            ones = np.bitwise_count(low).astype(np.int64)
            above = rest >= ones
            rest, place = rest - ones * above, place + half * above
            bits = np.where(above, bits >> np.uint64(half), low)
        return (place - i) << self.low_bits | self.low[i]


class SuccessorLevel:
    """For each context its successors, with a quantised probability each.

    ``context`` and ``successor`` are sorted together; ``successor`` holds the top
    40 bits of a word's hash, which tells the words apart that follow one context.
    """

    def __init__(self, context: np.ndarray, successor: np.ndarray, probability: np.ndarray):
        self.contexts, first = np.unique(context, return_index=True)
        self.first = EliasFano(np.append(first, len(context)).astype(np.int64))
        self.successors = PackedInts(successor, SUCCESSOR_BITS)
        self.codes = quantise(probability)

    def find(self, context: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """The code of each pair, searched among the context's own successors; 0 if it isn't there."""
        if not len(self.contexts):
            return np.zeros(len(context), np.uint8)
        c = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        low, end = self.first[c], self.first[c + 1]
        end = np.where(self.contexts[c] == context, end, low)
        high = end.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            below = self.successors[middle] < successor[open_]
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
            open_ = open_[low[open_] < high[open_]]
        at = np.minimum(low, len(self.codes) - 1)
        return np.where((low < end) & (self.successors[at] == successor), self.codes[at], 0).astype(np.uint8)
