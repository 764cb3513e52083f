"""Packs documents into training sequences by the sum-of-squares rule.

Each piece goes where the squared counts of open sequences per free length stay
smallest, which keeps a mix of gaps open that later pieces can fill. Pieces are
dealt by hash into groups of bounded size, and each group is packed on its own,
so the work spreads over the cluster. A group leaves a few sequences partly
empty, which is small beside the thousands that it fills.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tokens import encode_column
from reelhouse.session import work_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"
_PIECE_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                          ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))])


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096, keeps_space: bool = False,
                  with_ids: bool = False) -> DataFrame:
    """Token ids of each document (``doc_id``, ``text``) with an end id, cut into pieces of ``capacity``.

    A null text is empty and yields its end id alone. Every row counts, also
    repeated ones. ``with_ids`` adds the ids themselves as ``ids``.
    """
    schema = _PIECE_ARROW if with_ids else _PIECE_ARROW.remove(5)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for rows, ids, first in encode_column(batch.column("text"), tokenizer, keeps_space, end_id):
                size = np.diff(first)
                count = -(-size // capacity)
                doc = np.repeat(np.arange(len(size)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * capacity
                length = np.minimum(size[doc] - start, capacity)
                at = first[doc] + start
                raw = memoryview(ids.astype("<u4")).cast("B")
                crc = [zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
                columns = [doc_ids.slice(rows.start, rows.stop - rows.start).take(pa.array(doc)), pa.array(piece, pa.int32()),
                           pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids array<int>" * with_ids)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, taken in the given order; bins are numbered from 0.

    Moving a bin from gap ``g`` to ``g - s`` changes the sum of squared counts by
    ``2 * (N[g - s] - N[g] + 1)``; full bins don't count. The tightest gap wins a
    tie. A mix of gaps is worth nothing at the end: once all that is left fits
    into the open gaps, each length takes the tightest of them.
    """
    none = np.iinfo(np.int64).max
    count = np.zeros(capacity + 1, np.int64)
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    where, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    left, free = int(lengths.sum()), 0
    for i, s in enumerate(lengths.tolist()):
        gap = capacity
        if s < capacity:
            change = 2 * (count[:capacity - s] - count[s:capacity] + 1)
            change[0] = 1 - 2 * count[s]
            usable = count[s:capacity] > 0
            change[~usable] = none
            best = int(np.argmax(usable) if left <= free else np.argmin(change))
            if usable[best] and (left <= free or change[best] <= 2 * count[capacity - s] + 1):
                gap = best + s
        if gap < capacity:
            chosen = bins[gap].pop()
            count[gap] -= 1
        else:
            chosen, opened, free = opened, opened + 1, free + capacity
        where[i], offset[i] = chosen, capacity - gap
        bins[gap - s].append(chosen)
        count[gap - s] += gap > s
        left, free = left - s, free - s
    return where, offset


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group_pieces: int = 50_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to each row with a ``length`` of 1 to ``capacity``.

    Within a sequence the offsets follow each other without a gap. The result
    depends on the rows alone, not on their order. No rows give no rows.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        number = int(group.pop("group")[0])
        where, offset = sum_of_squares(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(number << 32) + where, offset=offset)

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(pack, PLACED)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """One row per piece of each document with its place in a sequence of at most ``capacity`` tokens."""
    path = work_dir(docs.sparkSession, "pieces")
    cut_documents(docs, tokenizer, end_id, capacity).write.parquet(path)
    return pack_pieces(docs.sparkSession.read.schema(PIECES).parquet(path), capacity)


def sequences(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``doc_ids`` and ``ids`` in order of their offsets.

    ``pieces`` are those of :func:`cut_documents` with ids; documents need ids of their own.
    """
    both = placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return both.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids"))
