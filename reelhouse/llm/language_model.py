"""Scores documents with a smoothed bigram model learned from the corpus itself.

The model is a trie with a level of words and a level of successors, cut into parts
that lie on many machines. Blocks of documents send their counts to the parts,
which build their piece of each level from all of them and answer with what it
holds for the block's own pairs; the blocks then add up their texts' scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.blocks import answers, column, cut_by_part, messages, open_block, pack_blocks
from reelhouse.llm.ngram_trie import SUCCESSOR_BITS, SuccessorLevel, restore
from reelhouse.llm.words import mix, text_blocks

_END = np.uint64(0x5851F42D4C957F2D)
_LEVEL = np.dtype([("word", "<u8"), ("count", "<u4")])


def held_out(doc_id: int | None, folds: int = 7, fold: int = 2) -> bool:
    """Whether a document only gets scores; decided by the CRC-32 of its id as text. No id counts as no text."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % folds == fold


class _Tokens:
    """The tokens of a block: the words of each text, then one end.

    ``words`` are the distinct ones in order, ``word`` and ``context`` number them for
    each token; the context of a first word is the end. ``taught`` marks tokens to learn from.
    """

    def __init__(self, docs: pa.Table):
        hashes, sizes = [], []
        for block in text_blocks(column(docs, "text"), lower=True):
            hashes.append(np.insert(block.word_hashes(), block.first[1:], _END))
            sizes.append(np.diff(block.first) + 1)
        self.sizes = np.concatenate(sizes)
        self.held_out = np.array([held_out(i) for i in column(docs, "doc_id").to_pylist()])
        self.taught = np.repeat(~self.held_out, self.sizes)
        self.words, self.word = np.unique(np.concatenate(hashes), return_inverse=True)
        end = np.searchsorted(self.words, _END)
        self.context = np.append(end, self.word[:-1])
        self.counts = np.bincount(self.word, self.taught, len(self.words)).astype(np.int64)


def _merge_words(sent: list[bytes]) -> list[bytes]:
    """Adds the counts of all blocks; the summary has how many tokens and distinct words were learned."""
    each = [np.frombuffer(x, _LEVEL) for x in sent]
    rows = np.concatenate(each)
    words, where = np.unique(rows["word"], return_inverse=True)
    total = np.bincount(where, rows["count"], len(words)).astype("<i8")
    ends = np.cumsum([len(x) for x in each])
    return [total[where[e - len(x):e]].tobytes() for x, e in zip(each, ends)] + [np.array([total.sum(), (total > 0).sum()], "<i8").tobytes()]


class _Bigrams:
    """Counts, smoothing and dealing of word pairs, given the level of words.

    The chance of a word after a context that was seen ``N`` times, ``n`` of them
    with that word, is ``(n + weight * p) / (N + weight)``, where ``p`` is the
    word's own chance. A context seen more than ``spread`` times is dealt by both
    words, so that a frequent word's successors fill no single part.
    """

    def __init__(self, tokens: int, distinct: int, weight: float, part_pairs: int):
        self.tokens, self.distinct, self.weight, self.spread = tokens, distinct, weight, part_pairs // 4
        self.part_bits = max(0, int(tokens // part_pairs).bit_length())

    def _pairs(self, t: _Tokens, totals: np.ndarray):
        pairs, pair = np.unique(t.context * len(t.words) + t.word, return_inverse=True)
        context, word = np.divmod(pairs, len(t.words))
        home = np.where(totals[context] > self.spread, mix(t.words[context] ^ mix(t.words[word])), t.words[context])
        part = home >> np.uint64(64 - self.part_bits) if self.part_bits else np.zeros(len(home), np.uint64)
        return pair, context, word, np.argsort(part, kind="stable"), part.astype(np.int64)

    def ask(self, docs: pa.Table, row: dict) -> Iterator[tuple[int, bytes]]:
        t = _Tokens(docs)
        totals = _word_totals(row["answers"])
        pair, context, word, order, part = self._pairs(t, totals)
        counts = np.bincount(pair, t.taught, len(context)).astype(np.int64)[order]
        context, word, part = context[order], word[order], part[order]
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            own, run = np.unique(context[a:b], return_counts=True)
            after = t.words[word[a:b]] >> np.uint64(64 - SUCCESSOR_BITS)
            narrow = "<u1" if counts[a:b].max() < 256 else "<u4"
            yield int(part[a]), b"".join([
                np.array([len(own), b - a, int(narrow[2])], "<i8").tobytes(), t.words[own].tobytes(), totals[own].astype("<i8").tobytes(),
                run.astype("<u4").tobytes(), (after >> np.uint64(8)).astype("<u4").tobytes(), after.astype("<u1").tobytes(), counts[a:b].astype(narrow).tobytes()])

    def reply(self, sent: list[bytes]) -> list[bytes]:
        """Builds this part's level of successors and looks every sent pair up in it."""
        each = [_read_pairs(x) for x in sent]
        context, total, after, count = (np.concatenate(x) for x in zip(*each))
        seen = np.flatnonzero(count > 0)
        seen = seen[np.lexsort((after[seen], context[seen]))]
        c, a = context[seen], after[seen]
        first = np.flatnonzero(np.append(True, (c[1:] != c[:-1]) | (a[1:] != a[:-1])) if len(c) else np.zeros(0, bool))
        n = np.add.reduceat(count[seen], first) if len(first) else np.zeros(0)
        level = SuccessorLevel(c[first], a[first], n / (total[seen][first] + self.weight))
        return [level.find(c, a).tobytes() for c, _, a, _ in each]

    def score(self, docs: pa.Table, first: list[bytes], second: list[bytes]) -> pa.RecordBatch:
        t = _Tokens(docs)
        totals = _word_totals(first)
        pair, context, _, order, _ = self._pairs(t, totals)
        codes = np.zeros(len(context), np.uint8)
        codes[order] = np.frombuffer(b"".join(second), np.uint8)
        alone = (totals + 1) / (self.tokens + self.distinct + 1)
        before = totals[t.context]
        chance = restore(codes)[pair] + self.weight / (before + self.weight) * alone[t.word]
        start = np.cumsum(t.sizes) - t.sizes
        return pa.RecordBatch.from_arrays([
            column(docs, "doc_id"), pa.array(t.held_out), pa.array(t.sizes, pa.int64()), pa.array(np.add.reduceat((totals[t.word] > 0).astype(np.int64), start)),
            pa.array(np.full(len(start), self.tokens)), pa.array(np.add.reduceat(np.log10(alone)[t.word], start)),
            pa.array(np.add.reduceat(np.log10(np.minimum(chance, 1.0)), start))],
            names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def _read_pairs(data: bytes) -> tuple[np.ndarray, ...]:
    contexts, pairs, width = np.frombuffer(data, "<i8", 3).tolist()
    at, found = 24, []
    for kind, n in (("<u8", contexts), ("<i8", contexts), ("<u4", contexts), ("<u4", pairs), ("<u1", pairs), (f"<u{width}", pairs)):
        found.append(np.frombuffer(data, kind, n, at))
        at += n * int(kind[2])
    own, total, run, high, low, count = found
    return np.repeat(own, run), np.repeat(total, run), high.astype(np.int64) << 8 | low, count.astype(np.int64)


def _word_totals(replies: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(replies), "<i8")


def score_documents(docs: DataFrame, weight: float = 32.0, part_pairs: int = 1_500_000) -> DataFrame:
    """Log10 probabilities of each whole text under a bigram model and under single words.

    Letters A to Z are lower-cased; tokens are the words and one end per text; a
    null text is empty. The model learns from all documents that :func:`held_out`
    doesn't name. ``base_score`` uses single words with one added to each count;
    ``score`` uses the pairs, with ``weight`` for the single word's chance. Every
    row counts, also repeated ones; no rows give no rows.
    """
    blocks = pack_blocks(docs)
    tokens = blocks.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    if not tokens:
        return docs.sparkSession.createDataFrame([], schema)
    bits = max(0, int(tokens // part_pairs).bit_length() - 2)

    def ask_words(table: pa.Table, _: dict) -> Iterator[tuple[int, bytes]]:
        t = _Tokens(table)
        rows = np.zeros(len(t.words), _LEVEL)
        rows["word"], rows["count"] = t.words, t.counts
        for part, run in cut_by_part(t.words, bits):
            yield part, rows[run].tobytes()

    blocks = blocks.select("block", "payload")
    words = answers(messages(blocks, ask_words), _merge_words, "words")
    learned = np.frombuffer(b"".join(words.where("block = -1").first()["answers"]), "<i8").reshape(-1, 2).sum(axis=0).tolist()
    model = _Bigrams(*learned, weight, part_pairs)
    asked = blocks.join(words, "block")
    pairs = answers(messages(asked, model.ask), model.reply, "successors").withColumnRenamed("answers", "more_answers")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                yield model.score(open_block(row["payload"]), row["answers"], row["more_answers"])

    return asked.join(pairs, "block").mapInArrow(score, schema)
