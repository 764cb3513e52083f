"""Finds passages that documents share, with sparse suffix arrays.

Only suffixes that begin at content-selected places are kept: where the hash of
the next few words is the least of its surroundings. The same words select the same
places in every document. Suffixes whose first words occur again, as many words as
every match has after such a place, meet in one part of the table. They are sorted
there, and each is compared with its neighbours from other documents, to the right
and to the left of where it begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.blocks import answers, column, cut_by_part, messages, pack_blocks
from reelhouse.llm.sketch import COUNTERS_PER_KEY, bits, counters, merge_counters, write_counters
from reelhouse.llm.words import mix, text_blocks, window_hashes

HEAD = 8
SPREAD = 32
_NO_ID = np.iinfo(np.int64).max


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``size`` values; ``size`` is a power of two."""
    step = 1
    while step < size:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def selected(heads: np.ndarray) -> np.ndarray:
    """Places whose value is the least in some run of ``SPREAD`` around them.

    Of equal neighbours, as in a run of one repeated word, every ``SPREAD``-th and the last.
    """
    if len(heads) < SPREAD:
        return np.zeros(0, np.int64)
    least = _sliding(heads, SPREAD, np.minimum)
    edge = np.zeros(SPREAD - 1, np.uint64)
    chosen = _sliding(np.concatenate([edge, least, edge]), SPREAD, np.maximum) == heads
    at = np.flatnonzero(chosen)
    new = np.append(True, (at[1:] != at[:-1] + 1) | (heads[at[1:]] != heads[at[:-1]]))
    start = at[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return at[((at - start) % SPREAD == 0) | np.append(new[1:], True)]


class SuffixFinder:
    """Selects, sends and compares suffixes for matches of at least ``least`` words."""

    def __init__(self, least: int, words: int, part_suffixes: int = 150_000):
        if least < SPREAD + HEAD:
            raise ValueError(f"matches need at least {SPREAD + HEAD} words")
        self.least, self.before, self.after = least, SPREAD, least
        # Every match holds a selected place with at least this many of its words from there on.
        self.start = least - SPREAD
        kept = max(1, words * 2 // SPREAD)
        self.sketch_bits = max(16, (kept * COUNTERS_PER_KEY - 1).bit_length())
        self.part_bits = (kept // part_suffixes).bit_length()
        self.record = np.dtype([("doc", "<i8"), ("place", "<i8"), ("left", ">u4", self.before), ("right", ">u4", self.after)])

    def _selected(self, docs: pa.Table):
        for block in text_blocks(column(docs, "text")):
            words, text = block.word_hashes(), block.text_of_word()
            heads = window_hashes(words, HEAD)
            if len(heads):
                heads[text[:len(heads)] != text[HEAD - 1:]] = np.iinfo(np.uint64).max
            at = selected(heads)
            at = at[at + self.start <= block.first[text[at] + 1]]
            yield block, words, text, window_hashes(words, self.start)[at] if len(at) else np.zeros(0, np.uint64), at

    def sketch(self, docs: pa.Table, _: dict) -> Iterator[tuple[int, bytes]]:
        own, _, used = counters(np.concatenate([heads for *_, heads, _ in self._selected(docs)]), self.sketch_bits)
        for part, run in cut_by_part(own << np.uint64(64 - self.sketch_bits), self.part_bits):
            yield part, write_counters(own[run], used[run])

    def send(self, docs: pa.Table, row: dict) -> Iterator[tuple[int, bytes]]:
        """Suffixes whose beginning may occur again, with the words around it, one of each kind.

        Others of the kind follow as ``document, place`` and the number of the one
        that was sent, so copies within a block cost little.
        """
        every = list(self._selected(docs))
        own, used_by, _ = counters(np.concatenate([heads for *_, heads, _ in every]), self.sketch_bits)
        runs = cut_by_part(own << np.uint64(64 - self.sketch_bits), self.part_bits)
        often = np.concatenate([bits(x, run.stop - run.start) for x, (_, run) in zip(row["answers"] or [], runs, strict=True)] or [np.zeros(0, bool)])[used_by]
        doc_ids, keys, rows, done = column(docs, "doc_id").fill_null(_NO_ID).to_numpy(), [], [], 0
        for block, words, text, heads, at in every:
            again = often[done:done + len(at)]
            done += len(at)
            at, heads = at[again], heads[again]
            found = np.zeros(len(at), self.record)
            found["doc"], found["place"] = doc_ids[block.rows][text[at]], at - block.first[text[at]]
            short = (words & np.uint64(0xFFFFFFFF)).astype(np.uint32) | np.uint32(1)
            for name, steps in (("left", -1 - np.arange(self.before)), ("right", np.arange(self.after))):
                around = at[:, None] + steps
                inside = (around >= block.first[text[at]][:, None]) & (around < block.first[text[at] + 1][:, None])
                found[name] = np.where(inside, short[np.clip(around, 0, len(short) - 1)], 0)
            keys.append(heads)
            rows.append(found)
        keys, rows = np.concatenate(keys), np.concatenate(rows)
        kind = np.zeros(len(rows), np.uint64)
        for word in (*rows["left"].T, *rows["right"].T):
            kind = mix(kind + word.astype(np.uint64))
        order = np.lexsort((rows["place"], rows["doc"], kind, keys))
        keys, rows, kind = keys[order], rows[order], kind[order]
        for part, run in cut_by_part(keys, self.part_bits):
            new = np.append(True, (kind[run][1:] != kind[run][:-1]) | (keys[run][1:] != keys[run][:-1]))
            firsts, copies = rows[run][new], np.flatnonzero(~new)
            same = np.stack([rows["doc"][run][copies], rows["place"][run][copies], np.cumsum(new)[copies] - 1], axis=1)
            yield part, np.array([len(firsts)], "<i8").tobytes() + firsts.tobytes() + same.astype("<i8").tobytes()

    def _pairs(self, rows: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Matches ``document, start, end, other document`` of each row with the nearest ones before and after it from another document."""
        rows = rows[order]
        doc = rows["doc"]
        run = np.append(True, doc[1:] != doc[:-1])
        firsts, number = np.flatnonzero(run), np.cumsum(run) - 1
        before, after = firsts[number] - 1, np.append(firsts[1:], len(rows))[number]
        own = np.arange(len(rows))
        # The last row of a document's run is the one before the next run already.
        early, late = before >= 0, (after < len(rows)) & (after > own + 1)
        every, near = np.concatenate([own[early], own[late]]), np.concatenate([before[early], after[late]])
        found = []
        for pairs in np.array_split(np.arange(len(every)), max(1, len(every) // 20_000)):
            i, j = every[pairs], near[pairs]
            reach = [np.where((same := (rows[n][i] == rows[n][j]) & (rows[n][i] != 0)).all(axis=1), same.shape[1], np.argmin(same, axis=1)) for n in ("left", "right")]
            long = np.flatnonzero((reach[0] + reach[1] >= self.least) & (reach[1] >= HEAD))
            i, j, left, right = i[long], j[long], reach[0][long], reach[1][long]
            for a, b in ((i, j), (j, i)):
                found.append(np.stack([doc[a], rows["place"][a] - left, rows["place"][a] + right, doc[b]], axis=1))
        return np.concatenate(found) if found else np.zeros((0, 4), np.int64)

    def compare(self, part: pa.Table) -> pa.Table:
        """Sorts the suffixes of one part and compares neighbours, once by what follows and once by what precedes."""
        rows, found = [], []
        for data in part["data"].to_pylist():
            n = int(np.frombuffer(data, "<i8", 1)[0])
            own = np.frombuffer(data, self.record, n, 8)
            same = np.frombuffer(data, "<i8", -1, 8 + n * self.record.itemsize).reshape(-1, 3)
            rows.append(own)
            first = own[same[:, 2]]
            left, right = ((first[k] != 0).argmin(axis=1) if len(first) else np.zeros(0, np.int64) for k in ("left", "right"))
            left, right = (np.where(first[k].all(axis=1), first[k].shape[1], x) if len(first) else x for k, x in (("left", left), ("right", right)))
            real = (first["doc"] != same[:, 0]) & (left + right >= self.least)
            for doc, place, other in ((same[:, 0], same[:, 1], first["doc"]), (first["doc"], first["place"], same[:, 0])):
                found.append(np.stack([doc, place - left, place + right, other], axis=1)[real])
            # A document can have the same words around several places; each of them matches what the first one does.
            within = first["doc"] == same[:, 0]
            again = first[within]
            again["place"] = same[within, 1]
            rows.append(again)
            partner = np.full(n, _NO_ID)
            partner[same[real, 2]] = same[real, 0]
            known = within & np.isin(same[:, 2], same[real, 2])
            found.append(np.stack([same[:, 0], same[:, 1] - left, same[:, 1] + right, partner[same[:, 2]]], axis=1)[known])
        rows = np.concatenate(rows)
        text = {k: np.ascontiguousarray(rows[k]).view(f"S{rows[k].shape[1] * 4}")[:, 0] for k in ("left", "right")}
        head = np.ascontiguousarray(rows["right"][:, :self.start]).view(f"S{self.start * 4}")[:, 0]
        for keys in ((rows["doc"], text["right"]), (rows["doc"], text["left"], head)):
            found.append(self._pairs(rows, np.lexsort(keys)))
        spans = np.unique(np.concatenate(found), axis=0)
        return pa.table({k: spans[:, i].copy() for i, k in enumerate(("doc_id", "first_word", "end_word", "other_id"))})


def find_shared_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """Passages of at least ``least`` words that a document shares with another one.

    Returns ``doc_id, first_word, n_words, repeats, other_ids``: the joined stretch of
    words, whether it ``repeats`` a document with a smaller id (so that dropping
    all such rows keeps one copy), and documents next to it in the suffix array.
    A shared passage of ``least + 32`` words or more is always found. A shorter one
    can only be missed if it has closer neighbours on both sides that each
    share less than ``least`` words. Rows without an id, and rows with the same id,
    count as one document. A null text shares nothing.
    """
    blocks = pack_blocks(docs)
    finder = SuffixFinder(least, blocks.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0])
    blocks = blocks.select("block", "payload")
    often = answers(messages(blocks, finder.sketch), merge_counters, "suffix-sketch")
    # The answers grow with the corpus, so they are never broadcast; hashing them leaves the large blocks unsorted.
    sent = messages(blocks.join(often.hint("shuffle_hash"), "block"), finder.send)
    spans = sent.groupBy("part").applyInArrow(lambda part: finder.compare(part), "doc_id long, first_word long, end_word long, other_id long")
    spans = spans.withColumn("repeats", F.col("other_id") < F.col("doc_id"))
    own = Window.partitionBy("doc_id", "repeats").orderBy("first_word", "end_word")
    reach = F.max("end_word").over(own.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("opens", F.coalesce(F.col("first_word") > reach, F.lit(True)).cast("int"))
    spans = spans.withColumn("passage", F.sum("opens").over(own.rowsBetween(Window.unboundedPreceding, 0)))

    def known(c: str):
        return F.when(F.col(c) != _NO_ID, F.col(c))

    return spans.groupBy("doc_id", "repeats", "passage").agg(
        F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"), F.sort_array(F.collect_set(known("other_id"))).alias("other_ids"),
    ).select(known("doc_id").alias("doc_id"), "first_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), "repeats", "other_ids")
