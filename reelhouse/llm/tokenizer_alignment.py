"""Which tokens of two tokenizers cover the same text, and which pairs of ids go together.

A byte-level encoder (A) sees a blank and the text; a sentencepiece model (B) adds the
blank itself. Both libraries say which characters or bytes a token spans. Those spans
are exact except within a character that several tokens share; there the bytes of the
tokens themselves give the cuts.

Neither encoder merges across the start of white space, so a text falls into units,
each a word with the white space before it. A block of documents encodes each distinct
unit once. Pairs of ids are counted within the block first, then over the corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm.blocks import column, open_block, pack_table, stored
from reelhouse.llm.tokens import has_other_space
from reelhouse.llm.words import Block, span_hashes, text_blocks

RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
_BLOCK = "block long, pair array<long>, uses array<long>, payload binary"
_PACKED = pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")], ("sha", pa.string()),
                     *[(c, pa.int32()) for c in ("first", "unit", "first_link", "link")]])
_LEARN_AT_ONCE = 4_000  # The libraries' results take far more memory than the text.
_SPACE = b"\t\n\x0b\x0c\r "


def _byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Side:
    """One tokenizer: the bytes of each id, and ids with spans for many short texts."""

    def __init__(self, entries: list[bytes]):
        self.entries = entries
        self.sizes = np.array([len(e) for e in entries], np.int64)


class _ByteLevel(_Side):
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core.
        self.own = Tokenizer.from_file(path)
        self.own.encode_special_tokens = True
        alphabet, count = _byte_alphabet(), self.own.get_vocab_size()
        names = [self.own.id_to_token(i) or "" for i in range(count)]
        super().__init__([bytes(alphabet[c] for c in n) if all(c in alphabet for c in n) else n.encode() for n in names])

    def spans(self, texts: list[str], data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids, and the first and last byte of their spans, for texts that start at the given bytes of ``data``."""
        found = self.own.encode_batch(texts, add_special_tokens=False)
        char = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        at = [np.array(x.offsets, np.int64).reshape(-1, 2) + first for x, first in zip(found, np.searchsorted(char, start).tolist())]
        at = char[np.concatenate(at)]
        return np.concatenate([np.array(x.ids, np.int64) for x in found]), at[:, 0], at[:, 1]


class _Pieces(_Side):
    """A sentencepiece model. A line break put first, which no piece holds, keeps the model's own blank off the unit."""

    anchor = "\n"

    def __init__(self, path: str):
        self.own = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.own.id_to_piece(i) for i in range(len(self.own))]
        super().__init__([bytes([int(n[3:5], 16)]) if self.own.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)])
        self.skip = len(self.own.encode(self.anchor))
        self.joins = np.zeros(256, bool)
        for entry in self.entries:
            for k in range(1, len(entry)):
                self.joins[entry[k]] |= entry[k] in _SPACE and entry[k - 1] not in _SPACE

    def spans(self, texts: list[str], data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
        found = self.own.encode([self.anchor + t for t in texts], return_type="proto", num_threads=1)
        flat = [np.array([(p.id, p.begin + at, p.end + at) for p in x.pieces[self.skip:]], np.int64).reshape(-1, 3)
                for x, at in zip(found, (start - len(self.anchor)).tolist())]
        return tuple(np.concatenate(flat).T)


def _tokens(side: _Side, data: np.ndarray, base: np.ndarray, closed: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ids, their units, exact first and last bytes, and which units the tokens spell out in full.

    Units lie one after the other in ``data``, from ``base``. They are encoded in long
    runs; a run ends after each of the ``closed`` units, which end in white space.
    """
    start = base[np.append(0, closed + 1)]
    start = start[start < len(data)]
    raw = data.tobytes()
    ids, begin, end = side.spans([raw[a:b].decode() for a, b in zip(start.tolist(), [*start[1:].tolist(), len(data)])], data, start)
    size, unit = side.sizes[ids], np.searchsorted(base, begin, "right") - 1
    total = np.append(0, np.cumsum(size))
    exact = base[unit] + total[1:] - total[np.searchsorted(unit, unit)]
    end = np.where(end - begin == size, end, exact)
    spelt = np.frombuffer(b"".join(map(side.entries.__getitem__, ids.tolist())), np.uint8)
    whole = np.bincount(unit, size, len(base) - 1).astype(np.int64) == np.diff(base)
    theirs, ours = spelt[np.repeat(whole[unit], size)], np.repeat(whole, np.diff(base))
    wrong = np.flatnonzero(ours)[theirs != data[ours]]
    whole[np.searchsorted(base, wrong, "right") - 1] = False
    return ids, unit, end - size, end, whole


def _names(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], group_a: np.ndarray, group_b: np.ndarray, count: int) -> list[bytes]:
    """For each unit its groups as text: ids of A, a bar, ids of B; semicolons between groups."""
    ids, unit = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
    run = np.concatenate([2 * group_a, 2 * group_b + 1])
    order = np.argsort(run, kind="stable")
    ids, unit, run = ids[order], unit[order], run[order]
    follows = np.append(run[1:], -1)
    mark = np.where(follows == run, 0, np.where(run % 2 == 0, 1, 2))
    written = [str(i) + ",|;"[m] for i, m in zip(ids.tolist(), mark.tolist())]
    edge = np.searchsorted(unit, np.arange(count + 1)).tolist()
    return ["".join(written[x:y])[:-1].encode() for x, y in zip(edge, edge[1:])]


class _Units:
    """How the two tokenizers cut the units that this worker has met.

    Up to ``held`` units are remembered; then the memory starts afresh, which costs time only.
    """

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str, held: int = 400_000):
        self.sides, self.held = (_ByteLevel(byte_tokenizer), _Pieces(piece_tokenizer)), held
        self._forget()

    def make_room(self) -> None:
        """Forgets everything once more than ``held`` units are known; places found before are void then."""
        if len(self.keys) > self.held:
            self._forget()

    def _forget(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.names: list[bytes] = []
        self.numbers = np.zeros((0, 6), np.int64)
        self.pairs = np.zeros(0, np.int64)

    def _learn(self, keys: np.ndarray, spelt: list[bytes]) -> None:
        n, base = len(spelt), np.append(0, np.cumsum([len(s) for s in spelt]))
        data = np.frombuffer(b"".join(spelt), np.uint8)
        closed = np.array([i for i, s in enumerate(spelt) if s[-3:].decode("utf-8", "ignore")[-1:].isspace()], np.int64)
        a, b = (_tokens(side, data, base, closed) for side in self.sides)
        good = a[4] & b[4]
        a, b = (tuple(v[good[t[1]]] for v in t[:4]) for t in (a, b))
        cuts = np.intersect1d(a[3], b[3], assume_unique=True)
        low, high = np.searchsorted(b[3], a[2], "right"), np.searchsorted(b[2], a[3])
        each = high - low
        other = np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum())
        links = np.bincount(np.repeat(a[1], each), minlength=n)
        groups = np.bincount(np.searchsorted(base, cuts) - 1, minlength=n)
        where = np.searchsorted(self.keys, keys)
        self.keys, self.place = np.insert(self.keys, where, keys), np.insert(self.place, where, len(self.names) + np.arange(n))
        self.names += _names(a, b, np.searchsorted(cuts, a[3]), np.searchsorted(cuts, b[3]), n)
        self.numbers = np.concatenate([self.numbers, np.stack([
            np.bincount(a[1], minlength=n), np.bincount(b[1], minlength=n), groups, links, ~good, len(self.pairs) + np.cumsum(links) - links], 1)])
        self.pairs = np.concatenate([self.pairs, np.repeat(a[0], each) << 32 | b[0][other]])

    def find(self, keys: np.ndarray, spell: Callable[[np.ndarray], list[bytes]]) -> np.ndarray:
        """The places of some distinct units, given their hashes in ascending order; ``spell`` gives the bytes of new ones."""
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            unknown = np.flatnonzero(new)
            for k in range(0, len(unknown), _LEARN_AT_ONCE):
                some = unknown[k:k + _LEARN_AT_ONCE]
                self._learn(keys[some], spell(some))
            at = np.searchsorted(self.keys, keys)
        return self.place[at]


@lru_cache(maxsize=1)
def _known_units(byte_tokenizer: str, piece_tokenizer: str) -> _Units:
    return _Units(byte_tokenizer, piece_tokenizer)


def _unit_starts(block: Block, joins: np.ndarray) -> np.ndarray:
    """Where units start: at each text, and after each word unless a token may reach over the white space there."""
    whole = has_other_space(block)
    text = block.text_of_word()
    ends = block.ends[(block.ends < block.bounds[1:][text]) & ~whole[text]]
    return np.sort(np.concatenate([block.bounds[:-1], ends[~joins[block.data[ends]]]]), kind="stable")


def _aligned(texts: pa.Array, doc_ids: list, known: _Units) -> dict:
    """Everything about a block of documents but the counts over the corpus."""
    blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    filled = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False).to_numpy(zero_copy_only=False)
    known.make_room()
    placed, per_text = [], []
    for part in text_blocks(pc.binary_join_element_wise(blank, pc.fill_null(texts, ""), nothing)):
        starts = _unit_starts(part, known.sides[1].joins)
        ends = np.append(starts[1:], len(part.data))
        keys, one, unit = np.unique(span_hashes(part.data, starts, ends), return_index=True, return_inverse=True)
        raw = part.data.tobytes()
        placed.append(known.find(keys, lambda new: [raw[starts[i]:ends[i]] for i in one[new].tolist()])[unit])
        per_text.append(np.diff(np.searchsorted(starts, part.bounds)))
    place, unit = np.unique(np.concatenate(placed), return_inverse=True)
    size = np.concatenate(per_text)
    first = np.append(0, np.cumsum(size))
    numbers, names = known.numbers[place], [known.names[i] for i in place.tolist()]
    links = numbers[:, 3]
    first_link = np.append(0, np.cumsum(links))
    pair, link = np.unique(known.pairs[np.repeat(numbers[:, 5] - first_link[:-1], links) + np.arange(first_link[-1])], return_inverse=True)

    sums = np.stack([np.diff(np.append(0, np.cumsum(numbers[unit, k]))[first]) for k in range(5)])
    fine = filled & (sums[4] == 0)
    digest = [hashlib.sha256(b";".join(map(names.__getitem__, unit[x:y].tolist()))).hexdigest() if ok else ""
              for x, y, ok in zip(first[:-1].tolist(), first[1:].tolist(), fine.tolist())]
    kept = unit[np.repeat(fine, size)]
    used = np.bincount(kept, minlength=len(place))
    n_a, n_b, n_groups, n_links, _ = np.where(fine, sums, 0)
    return {"doc_id": doc_ids, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "sha": digest,
            "first": np.append(0, np.cumsum(np.where(fine, size, 0))), "unit": kept, "first_link": first_link, "link": link,
            "pair": pair, "uses": np.bincount(link, np.repeat(used, links), len(pair)).astype(np.int64)}


def _one_list(values: list | np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _pack(found: dict) -> bytes:
    """What only this block needs again, compressed: Spark carries it from stage to stage as one value."""
    lists = [_one_list(found[f.name], f.type) for f in _PACKED]
    return pack_table(pa.table(lists, names=_PACKED.names))


def _finish(block: pa.Table, counts: pa.Table) -> pa.Table:
    """Adds up, for each document of a block, the corpus counts of its pairs."""
    packed = open_block(block["payload"][0].as_py())
    row = {name: column(packed, name).flatten() for name in packed.column_names}
    array = {name: row[name].to_numpy(zero_copy_only=False) for name in ("first", "unit", "first_link", "link")}
    order = np.argsort(counts["pair"].to_numpy())

    def summed(name: str) -> np.ndarray:
        of_pair = counts[name].to_numpy()[order]
        of_unit = np.diff(np.append(0, np.cumsum(of_pair[array["link"]]))[array["first_link"]])
        return np.diff(np.append(0, np.cumsum(of_unit[array["unit"]]))[array["first"]])

    return pa.table([row["doc_id"], row["n_a"], row["n_b"], row["n_groups"], row["n_links"], pa.array(summed("best")), pa.array(summed("total")), row["sha"]],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, block_bytes: int = 8 << 20) -> DataFrame:
    """Compares how two tokenizers cut ``text``, one row per document.

    Two tokens are linked where their bytes overlap; a group ends where tokens of both
    end. ``n_best`` counts the links whose pair of ids is the most frequent one of its
    B id, ``count_sum`` adds up how often each link's pair occurs in the corpus, and
    ``groups_sha256`` is a hash of all groups in order.

    Names of special tokens inside a text are plain text. A null or empty text, or one
    that either tokenizer can't spell out again (such as one with the character
    U+2581), has no tokens: zeros and ''. Rows that repeat an id are kept apart, and
    other columns are ignored. The piece model mustn't rewrite its input.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, name = _known_units(byte_tokenizer, piece_tokenizer), TaskContext.get().partitionId() << 32
        held, size = [], 0

        def close() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            found = _aligned(rows["text"].chunk(0), rows["doc_id"].to_pylist(), known)
            return pa.RecordBatch.from_arrays([pa.array([name]), *[_one_list(found[c], pa.int64()) for c in ("pair", "uses")], pa.array([_pack(found)], pa.binary())],
                                              names=["block", "pair", "uses", "payload"])

        for batch in batches:
            batch = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text").cast(pa.large_string())], names=["doc_id", "text"])
            for part in text_blocks(batch.column("text"), block_bytes=min(block_bytes, 2 << 20)):
                held.append(batch.slice(part.rows.start, part.rows.stop - part.rows.start))
                size += len(part.data)
                if size >= block_bytes:
                    yield close()
                    name, held, size = name + 1, [], 0
        if held:
            yield close()

    blocks = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _BLOCK), "token-links")
    pairs = blocks.select(F.col("block").alias("home"), F.explode(F.arrays_zip("pair", "uses")).alias("p")).select("home", "p.pair", "p.uses")
    totals = pairs.groupBy("pair").agg(F.sum("uses").alias("total")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    totals = stored(totals, "pair-counts")
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    known = totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    answers = pairs.select("home", "pair").join(known, "pair")
    return blocks.select("block", "payload").groupBy("block").cogroup(answers.groupBy("home")).applyInArrow(_finish, RESULT)
