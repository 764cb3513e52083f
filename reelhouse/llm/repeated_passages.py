"""Removes passages that an earlier document already has, word for word.

A passage counts once it is a window long. First, every block of documents
counts its windows in a sketch; the sketches are merged, and as different windows
may share a counter, the sums are never too low. Only windows with a sum of two or
more go on to the second pass, which groups them exactly by 128-bit keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.blocks import answers, column, cut_by_part, messages, open_block, pack_blocks
from reelhouse.llm.sketch import COUNTERS_PER_KEY, bits, counters, merge_counters, write_counters
from reelhouse.llm.words import text_blocks, window_hashes

_SECOND_BASE = 0xC2B2AE3D27D4EB4F
_NO_ID = np.iinfo(np.int64).max


def _windows(docs: pa.Table, size: int, second: bool = False) -> tuple[np.ndarray, ...]:
    """Key, document number and first word of each window, and another key if asked for."""
    keys, others, owner, place = [], [], [], []
    for block in text_blocks(column(docs, "text")):
        words, text = block.word_hashes(), block.text_of_word()
        key = window_hashes(words, size)
        whole = text[:len(key)] == text[size - 1:] if len(key) else np.zeros(0, bool)
        keys.append(key[whole])
        owner.append(text[:len(key)][whole] + block.rows.start)
        place.append((np.arange(len(key)) - block.first[text[:len(key)]])[whole])
        if second:
            others.append(window_hashes(words, size, _SECOND_BASE)[whole])
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in ((keys, owner, place, others) if second else (keys, owner, place)))


_EXACT = np.dtype([("a", "<u8"), ("b", "<u8"), ("doc", "<i8")])


def _merge_exact(sent: list[bytes]) -> list[bytes]:
    """Tells each block for which of its windows another block has a smaller document."""
    each = [np.frombuffer(x, _EXACT) for x in sent]
    rows = np.concatenate(each)
    order = np.lexsort((rows["doc"], rows["b"], rows["a"]))
    a, b, doc = (rows[k][order] for k in ("a", "b", "doc"))
    new = np.ones(len(rows), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    least = doc[new][np.cumsum(new) - 1]
    later = np.zeros(len(rows), bool)
    later[order] = doc > least
    ends = np.cumsum([len(x) for x in each])
    return [np.packbits(later[e - len(x):e]).tobytes() for x, e in zip(each, ends)]


class _Plan:
    """The window length, the sketch's width and the number of parts, all from the size of the corpus."""

    def __init__(self, size: int, words: int, part_windows: int = 4_000_000):
        self.size = size
        self.sketch_bits = max(16, int(words * COUNTERS_PER_KEY - 1).bit_length())
        self.part_bits = max(0, int(words // part_windows).bit_length())

    def sketch(self, docs: pa.Table, _: dict) -> Iterator[tuple[int, bytes]]:
        own, _, used = counters(_windows(docs, self.size)[0], self.sketch_bits)
        for part, run in cut_by_part(own << np.uint64(64 - self.sketch_bits), self.part_bits):
            yield part, write_counters(own[run], used[run])

    def repeated(self, docs: pa.Table, replies: list[bytes]) -> tuple[np.ndarray, ...]:
        """Exact keys and places of the windows whose counters reach two, in order of key and document."""
        keys, owner, place, others = _windows(docs, self.size, second=True)
        own, used_by, _ = counters(keys, self.sketch_bits)
        runs = cut_by_part(own << np.uint64(64 - self.sketch_bits), self.part_bits)
        often = np.concatenate([bits(x, run.stop - run.start) for x, (_, run) in zip(replies, runs, strict=True)]) if runs else np.zeros(0, bool)
        chosen = np.flatnonzero(often[used_by]) if len(keys) else np.zeros(0, np.int64)
        keys, others, owner, place = keys[chosen], others[chosen], owner[chosen], place[chosen]
        doc = column(docs, "doc_id").fill_null(_NO_ID).to_numpy()[owner]
        order = np.lexsort((doc, others, keys))
        keys, others, doc, owner, place = keys[order], others[order], doc[order], owner[order], place[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (others[1:] != others[:-1])
        return keys, others, doc, owner, place, new

    def exact(self, docs: pa.Table, row: dict) -> Iterator[tuple[int, bytes]]:
        keys, others, doc, _, _, new = self.repeated(docs, row["answers"] or [])
        rows = np.zeros(int(new.sum()), _EXACT)
        rows["a"], rows["b"], rows["doc"] = keys[new], others[new], doc[new]
        for part, run in cut_by_part(keys[new], self.part_bits):
            yield part, rows[run].tobytes()

    def clean(self, docs: pa.Table, first: list[bytes], second: list[bytes]) -> pa.RecordBatch:
        keys, _, doc, owner, place, new = self.repeated(docs, first)
        runs = cut_by_part(keys[new], self.part_bits)
        later = np.concatenate([bits(x, run.stop - run.start) for x, (_, run) in zip(second, runs, strict=True)]) if runs else np.zeros(0, bool)
        group = np.cumsum(new) - 1
        gone = later[group] | (doc > doc[new][group]) if len(keys) else np.zeros(0, bool)
        order = np.lexsort((place[gone], owner[gone]))
        owner, place = owner[gone][order], place[gone][order]
        edges = np.searchsorted(owner, np.arange(docs.num_rows + 1))
        texts, n_words, n_removed = [], [], []
        for i, text in enumerate(column(docs, "text").cast(pa.large_binary()).to_pylist()):
            words = (text or b"").split()
            n_words.append(len(words))
            starts = place[edges[i]:edges[i + 1]]
            if len(starts):
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + self.size, -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            texts.append(b" ".join(words).decode("utf-8", "replace"))
        return pa.RecordBatch.from_arrays([column(docs, "doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.string())],
                                          names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` per row; ``text`` holds the words that stay, joined by blanks.

    A word goes when a window of ``window`` words that covers it also starts in a
    document with a smaller id. All windows are judged on the texts as given. Rows
    without an id come after all others, and rows with the same id never remove
    each other's words. A null text has no words.
    """
    blocks = pack_blocks(docs)
    plan = _Plan(window, blocks.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0])
    first = answers(messages(blocks.select("block", "payload"), plan.sketch), merge_counters, "sketch")
    asked = blocks.select("block", "payload").join(first, "block", "left")
    second = answers(messages(asked, plan.exact), _merge_exact, "repeats").withColumnRenamed("answers", "more_answers")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                yield plan.clean(open_block(row["payload"]), row["answers"] or [], row["more_answers"] or [])

    return asked.join(second, "block", "left").mapInArrow(clean, "doc_id long, n_words long, n_removed long, text string")
