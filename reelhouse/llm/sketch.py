"""A count sketch with one row of counters, kept sparse: only counters in use are sent.

The width grows with the corpus, so the share of keys that meet by chance in a
counter stays the same. Sums are never below a key's true count.
"""

from __future__ import annotations

import numpy as np

COUNTERS_PER_KEY = 8


def counters(keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counters that some keys use, in order; each key's counter; and how often each is used."""
    return np.unique(keys >> np.uint64(64 - width), return_inverse=True, return_counts=True)


def write_counters(counters: np.ndarray, used: np.ndarray) -> bytes:
    """Steps between used counters in as few bytes as hold them, then a bit for each used twice or more."""
    steps = np.diff(counters, prepend=counters[:1])
    kind = "<u2" if len(steps) and steps.max() < 2**16 else "<u4" if len(steps) and steps.max() < 2**32 else "<u8"
    return np.array([int(kind[2]), len(counters), int(counters[0])], "<i8").tobytes() + steps.astype(kind).tobytes() + np.packbits(used > 1).tobytes()


def read_counters(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    width, n, first = np.frombuffer(data, "<i8", 3).tolist()
    steps = np.frombuffer(data, f"<u{width}", n, 24).astype(np.int64)
    return np.cumsum(steps) + first, np.unpackbits(np.frombuffer(data, np.uint8, -1, 24 + width * n), count=n)


def merge_counters(sent: list[bytes]) -> list[bytes]:
    """Adds the sketches of all blocks and tells each which of its counters reach two."""
    each = [read_counters(x) for x in sent]
    all_counters, where = np.unique(np.concatenate([c for c, _ in each]), return_inverse=True)
    total = np.bincount(where, np.concatenate([1 + twice.astype(np.int64) for _, twice in each]), len(all_counters)) > 1
    ends = np.cumsum([len(c) for c, _ in each])
    return [np.packbits(total[where[b - len(c):b]]).tobytes() for (c, _), b in zip(each, ends)]


def bits(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)
