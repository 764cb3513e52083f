"""Finds test items inside training texts with an inverted index and block-max WAND.

The index holds the test items, weighted by BM25 and scaled so that an item's own
text scores 1. Each passage of each training text is a query; WAND skips every
item whose best possible score stays below the threshold. What it retrieves is
then verified: the words of the question and of the answer must follow each other
in the passage as they do in the item.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.words import Block, span_hashes, text_blocks, window_hashes

_K1, _B = 1.2, 0.75
_BLOCK = 16
_SOLID = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _hashes(block: Block) -> np.ndarray:
    """A hash per word without the punctuation and symbols at its edges; a word of nothing else stays as it is."""
    data = block.data
    solid = _SOLID[data]
    # Punctuation of two bytes (such as « and ¿) and of three (such as ” and …) in UTF-8.
    two = np.flatnonzero((data[:-1] == 0xC2) & (data[1:] >= 0xA0))
    three = np.flatnonzero((data[:-2] == 0xE2) & ((data[1:-1] == 0x80) | (data[1:-1] == 0x81)))
    for at in (two, two + 1, three, three + 1, three + 2):
        solid[at] = False
    places, count = np.flatnonzero(solid), np.append(0, np.cumsum(solid))
    starts, ends = block.starts.copy(), block.ends.copy()
    some = np.flatnonzero(count[ends] > count[starts])
    starts[some], ends[some] = places[count[starts[some]]], places[count[ends[some]] - 1] + 1
    return span_hashes(data, starts, ends)


def _terms(items: DataFrame) -> DataFrame:
    """``item_id, word, tf, length``: distinct words of each item as 64-bit hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), lower=True):
                n = np.diff(block.first)
                pairs = np.stack([block.text_of_word().astype(np.uint64), _hashes(block)], axis=1)
                distinct, tf = np.unique(pairs, axis=0, return_counts=True) if len(pairs) else (pairs, np.zeros(0, np.int64))
                owner = distinct[:, 0].astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column("item_id").slice(block.rows.start, len(n)).take(pa.array(owner)), pa.array(distinct[:, 1].copy().view(np.int64)),
                    pa.array(tf), pa.array(n[owner])], names=["item_id", "word", "tf", "length"])

    return items.select("item_id", F.concat_ws("\n", "question", "answer").alias("text")).mapInArrow(
        count, "item_id long, word long, tf long, length long")


class ItemIndex:
    """Postings of a bounded set of items, in blocks with their greatest weight."""

    def __init__(self, item_ids: np.ndarray, words: np.ndarray, weights: np.ndarray):
        self.items, item = np.unique(item_ids, return_inverse=True)
        total = np.bincount(item, weights)
        weights = weights / total[item]
        order = np.lexsort((item, words))
        self.vocabulary, first = np.unique(words[order], return_index=True)
        ends = np.append(first[1:], len(order))
        item, weights = item[order], weights[order]
        self.postings = [(item[a:b].tolist(), weights[a:b].tolist(), [float(weights[k:min(k + _BLOCK, b)].max()) for k in range(a, b, _BLOCK)])
                         for a, b in zip(first.tolist(), ends.tolist())]
        self.most = np.array([max(p[2]) for p in self.postings])

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """Items, by number, that score at least ``least`` for these distinct terms."""
        found, end = [], len(self.items)
        lists = [(self.postings[t], float(self.most[t])) for t in terms]
        at = [0] * len(lists)
        here = [p[0][0] for p, _ in lists]
        live = list(range(len(lists)))
        while live:
            live.sort(key=here.__getitem__)
            bound, pivot = 0.0, None
            for k, i in enumerate(live):
                bound += lists[i][1]
                if bound >= least:
                    pivot = k
                    break
            if pivot is None:
                return found
            item = here[live[pivot]]
            while pivot + 1 < len(live) and here[live[pivot + 1]] == item:
                pivot += 1
            target, bound = end, 0.0
            for i in live[:pivot + 1]:
                numbers, _, most = lists[i][0]
                block = bisect_left(numbers, item, at[i]) // _BLOCK
                if block < len(most):
                    bound += most[block]
                    last = numbers[min((block + 1) * _BLOCK, len(numbers)) - 1]
                    target = min(target, last + 1)
            if bound >= least:
                score = 0.0
                for i in live[:pivot + 1]:
                    numbers, weights, _ = lists[i][0]
                    k = bisect_left(numbers, item, at[i])
                    if k < len(numbers) and numbers[k] == item:
                        score += weights[k]
                if score >= least:
                    found.append((item, score))
                target = item + 1
            elif pivot + 1 < len(live):
                target = min(target, here[live[pivot + 1]])
            target = max(target, item + 1)
            for i in live[:pivot + 1]:
                numbers = lists[i][0][0]
                at[i] = bisect_left(numbers, target, at[i])
                here[i] = numbers[at[i]] if at[i] < len(numbers) else end
            live = [i for i in live if here[i] < end]
        return found


class Screen:
    """Tells which passages can reach a threshold at all, for many passages at once.

    In each item, the words that most items share may add up to ``common``; the
    others are telling. A score of ``least`` then needs telling words worth
    ``least - common`` of one item, which few passages have by chance.
    """

    def __init__(self, index: ItemIndex, least: float):
        common, mass = 0.6 * least, np.zeros(len(index.items))
        telling = np.ones(len(index.vocabulary), bool)
        for t in sorted(range(len(telling)), key=lambda t: -len(index.postings[t][0])):
            items, weights, _ = index.postings[t]
            if (mass[items] + weights <= common).all():
                mass[items] += weights
                telling[t] = False
        chosen = np.flatnonzero(telling)
        self.words, self.needed, self.n_items = index.vocabulary[chosen], least - common - 1e-9, len(index.items)
        self.sizes = np.array([len(index.postings[t][0]) for t in chosen], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.items = np.array([i for t in chosen for i in index.postings[t][0]], np.int64)
        self.weights = np.array([w for t in chosen for w in index.postings[t][1]])

    def passages(self, words: np.ndarray, text: np.ndarray, place: np.ndarray, stride: int) -> np.ndarray:
        """Sorted ``text << 32 | passage`` of those that can reach the threshold; a passage spans two strides."""
        if not len(self.words) or not len(words):
            return np.zeros(0, np.int64)
        k = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        hit = np.flatnonzero(self.words[k] == words)
        k, passage = k[hit], text[hit] << 32 | place[hit] // stride
        size = self.sizes[k]
        posting = np.repeat(self.first[k] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        passage, item, weight = np.repeat(passage, size), self.items[posting], self.weights[posting]
        before = (passage & 0xFFFFFFFF) > 0
        passage, item, weight = (np.concatenate([x, y[before]]) for x, y in ((passage, passage - 1), (item, item), (weight, weight)))
        names, passage = np.unique(passage, return_inverse=True)
        cell, where = np.unique(passage * self.n_items + item, return_inverse=True)
        return names[np.unique(cell[np.bincount(where, weight, len(cell)) >= self.needed] // self.n_items)]


def _words(texts) -> list[np.ndarray]:
    """The word hashes of each text."""
    out = []
    for block in text_blocks(pa.array(texts, pa.string()), lower=True):
        words = _hashes(block)
        out += [words[a:b] for a, b in zip(block.first[:-1], block.first[1:])]
    return out


def _in_order(item: list[int], passage: list[int]) -> int:
    """The most words of the item that follow each other in its order within one more word of the passage than it has."""
    own, best = set(item), 0
    for start in [k for k, word in enumerate(passage) if word in own]:
        row = [0] * (len(item) + 1)
        for word in passage[start:start + len(item) + 1]:
            last = row
            row = [0]
            for k, x in enumerate(item):
                row.append(last[k] + 1 if x == word else max(last[k + 1], row[k]))
        best = max(best, row[-1])
    return best


def _share(item: np.ndarray, passage: np.ndarray, size: int) -> float:
    """How many of the item's word windows the passage has; an empty part counts as found.

    One changed word can break most windows of a short item, so there its single words count, in order.
    """
    if not len(item):
        return 1.0
    if len(item) < 3 * size - 1:
        return _in_order(item.tolist(), passage.tolist()) / len(item)
    own = np.unique(window_hashes(item, size))
    return float(np.isin(own, window_hashes(passage, size)).mean())


def find_test_items(docs: DataFrame, items: DataFrame, least: float = 0.6, overlap: float = 0.5, window: int = 4,
                    words_at_once: int = 1_000_000) -> DataFrame:
    """Test items found in documents: ``doc_id, item_id, first_word, score, question_share, answer_share``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id``, ``question``
    and ``answer``. Whole texts are searched in overlapping passages that hold
    the longest item of the block in full. A match scores ``least`` of the
    item's own BM25 score and holds at least the share ``overlap`` of the
    ``window``-word runs of the question, and of the answer; of a short one, that share
    of its words in order. Punctuation and symbols at the edges of words don't count. Each document and
    item gives one row, its best. Items without an id or words match nothing; a
    null text has no passages.

    Items are indexed in blocks of about ``words_at_once`` words, and each block
    is searched in one pass over the documents, so a task never holds more.
    """
    items = items.where("item_id is not null").select(F.col("item_id").cast("long"), F.coalesce("question", F.lit("")).alias("question"),
                                                      F.coalesce("answer", F.lit("")).alias("answer"))
    terms = _terms(items)
    totals = terms.agg(F.countDistinct("item_id").alias("items"), F.sum("tf").alias("words")).first()
    schema = "doc_id long, item_id long, first_word long, score double, question_share double, answer_share double"
    if not totals["items"]:
        return docs.sparkSession.createDataFrame([], schema)
    mean, blocks = totals["words"] / totals["items"], -(-totals["words"] // words_at_once)
    frequency = F.log1p((totals["items"] - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = frequency * F.col("tf") * (_K1 + 1) / (F.col("tf") + _K1 * (1 - _B + _B * F.col("length") / mean))
    weighted = terms.join(terms.groupBy("word").agg(F.countDistinct("item_id").alias("df")), "word").select("item_id", "word", weight.alias("weight"))
    found = None
    for k in range(blocks):
        own = F.pmod(F.hash("item_id"), F.lit(blocks)) == k
        table = weighted.where(own).groupBy("item_id", "word").agg(F.max("weight").alias("weight")).toPandas()
        if len(table):
            part = _search(docs, table, items.where(own).toPandas(), least, overlap, window, schema)
            found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "first_word", "question_share", "answer_share")).alias("best")).select(
        "doc_id", "item_id", "best.first_word", "best.score", "best.question_share", "best.answer_share")


def _search(docs, table, items, least, overlap, window, schema) -> DataFrame:
    index = ItemIndex(table["item_id"].to_numpy(), table["word"].to_numpy().view(np.uint64), table["weight"].to_numpy())
    screen = Screen(index, least)
    parts: dict[int, list] = {}
    for item, question, answer in zip(items["item_id"].tolist(), *[_words(items[c]) for c in ("question", "answer")]):
        parts.setdefault(item, []).append((question, answer))
    stride = max(len(q) + len(a) for both in parts.values() for q, a in both)
    numbers = index.items.tolist()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in text_blocks(batch.column("text"), lower=True):
                words, text = _hashes(block), block.text_of_word()
                for name in screen.passages(words, text, np.arange(len(words)) - block.first[text], stride).tolist():
                    i, start = name >> 32, (name & 0xFFFFFFFF) * stride
                    passage = words[block.first[i] + start:min(block.first[i] + start + 2 * stride, block.first[i + 1])]
                    distinct = np.unique(passage)
                    t = np.minimum(np.searchsorted(index.vocabulary, distinct), len(index.vocabulary) - 1)
                    for number, score in index.search(t[index.vocabulary[t] == distinct].tolist(), least):
                        shares = max((min(s), s) for s in ((_share(q, passage, window), _share(a, passage, window)) for q, a in parts[numbers[number]]))[1]
                        if min(shares) >= overlap:
                            rows.append((block.rows.start + i, numbers[number], start, score, *shares))
            columns = list(zip(*rows)) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0], pa.int64()))] + [pa.array(c, pa.int64()) for c in columns[1:3]]
                + [pa.array(c, pa.float64()) for c in columns[3:]], names=[x.split()[0] for x in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)


def split_answer(tests: DataFrame) -> DataFrame:
    """``item_id, question, answer`` from whole ``text``: the last sentence is the answer, if there are more."""
    split = "(?s)^(.*[.!?])\\s+(\\S.*)$"
    answer = F.regexp_extract("text", split, 2)
    return tests.select("item_id", F.when(answer == "", F.col("text")).otherwise(F.regexp_extract("text", split, 1)).alias("question"), answer.alias("answer"))


def drop_contaminated(docs: DataFrame, items: DataFrame, least: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """The documents that hold no test item, with their columns; rows without an id can't be told apart and stay."""
    found = find_test_items(docs.select("doc_id", "text"), items, least, overlap).select("doc_id").where("doc_id is not null").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
