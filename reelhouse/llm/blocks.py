"""Questions that blocks of documents put to keyed parts of a table spread over the cluster.

Counting the words or windows of a corpus as single rows would shuffle many times
the corpus itself. Here documents lie in blocks of a few megabytes. Each block
sorts and counts its own keys, sends one packed message to every part of the key
space, and gets one packed answer back, in the order of its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.words import text_blocks
from reelhouse.session import SMALL_GROUPS, work_dir

MESSAGE = "part long, block long, data binary"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to a new table in the shared work folder and read back.

    A row may be a packed block of several megabytes.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.options(**SMALL_GROUPS).parquet(path)
    return rows.sparkSession.read.parquet(path)


def pack_table(table: pa.Table) -> bytes:
    """A table as compressed bytes, for ``open_block``."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def pack_blocks(docs: DataFrame, block_bytes: int = 8 << 20) -> DataFrame:
    """``block, words, payload``: whole documents (``doc_id``, ``text``) in compressed blocks, stored.

    A block ends once it holds ``block_bytes``; a longer text is a block of its own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, held, size, words = TaskContext.get().partitionId() << 32, [], 0, 0

        def close() -> pa.RecordBatch:
            payload = pack_table(pa.Table.from_batches(held).combine_chunks())
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([words]), pa.array([payload])], names=["block", "words", "payload"])

        for batch in batches:
            batch = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text").cast(pa.large_string())], names=["doc_id", "text"])
            for part in text_blocks(batch.column("text")):
                held.append(batch.slice(part.rows.start, part.rows.stop - part.rows.start))
                size, words = size + len(part.data), words + len(part.starts) + len(part.first) - 1
                if size >= block_bytes:
                    yield close()
                    name, held, size, words = name + 1, [], 0, 0
        if held:
            yield close()

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, "block long, words long, payload binary"), "blocks")


def open_block(payload: bytes) -> pa.Table:
    """The documents of a block, with each column in one piece."""
    return pa.ipc.open_stream(payload).read_all().combine_chunks()


def column(table: pa.Table, name: str) -> pa.Array:
    chunks = table.column(name)
    return chunks.chunk(0) if chunks.num_chunks else pa.array([], chunks.type)


def messages(blocks: DataFrame, write: Callable[[pa.Table, dict], Iterator[tuple[int, bytes]]]) -> DataFrame:
    """What ``write(documents, row)`` sends from each block: part numbers and packed data."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                sent = list(write(open_block(row.pop("payload")), row))
                yield pa.RecordBatch.from_arrays([
                    pa.array([p for p, _ in sent], pa.int64()), pa.array([row["block"]] * len(sent), pa.int64()),
                    pa.array([d for _, d in sent], pa.binary())], names=["part", "block", "data"])

    return blocks.mapInArrow(send, MESSAGE)


def answers(sent: DataFrame, reply: Callable[[list[bytes]], list[bytes]], name: str) -> DataFrame:
    """``block, answers``: for each block, its answers in order of part.

    ``reply`` gets all messages of one part and returns as many answers. It may
    add one more, a summary of the part; those are found under block -1.
    """

    def answer(part: pa.Table) -> pa.Table:
        part = part.sort_by("block")
        replies, blocks = reply(part["data"].to_pylist()), part["block"].to_pylist()
        blocks += [-1] * (len(replies) - len(blocks))
        return pa.table({"part": pa.array(part["part"].to_pylist()[:1] * len(blocks)), "block": pa.array(blocks), "data": pa.array(replies, pa.binary())})

    replies = sent.groupBy("part").applyInArrow(answer, MESSAGE)
    return stored(replies.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "data"))).alias("a")).select(
        "block", F.col("a.data").alias("answers")), name)


def cut_by_part(keys: np.ndarray, bits: int) -> list[tuple[int, slice]]:
    """Where each part's run lies in sorted 64-bit keys; the top ``bits`` name the part."""
    if not bits:
        return [(0, slice(0, len(keys)))] if len(keys) else []
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(keys) else np.zeros(0, np.int64)
    return [(int(part[a]), slice(int(a), int(b))) for a, b in zip(edges[:-1], edges[1:])]
