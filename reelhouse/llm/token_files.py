"""Token ids of a corpus in Parquet files made for selective reads.

One row per document, in ascending order of ids. Token lists are dictionary
encoded (a vocabulary fits a page), numbers are delta encoded, row groups and
pages have set sizes, and each file carries page indexes, so a reader can take
the metadata without the tokens, or the tokens of a few documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.tokens import encode_column

SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
_ARROW = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()),
                    ("ids", pa.list_(pa.int32()))])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, keeps_space: bool = True,
                      row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Encodes ``doc_id`` and ``text`` of every row, each closed by ``end_id``, into a new folder.

    A null text is empty; rows without an id come first; rows that share an id
    are ordered by their texts. Files follow each other in the order of ``part``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, ids, first in encode_column(batch.column("text"), tokenizer, keeps_space, end_id):
                n = len(first) - 1
                tokens = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(rows.start, n), pa.array(np.full(n, part, np.int32)), pa.array(start + first[:-1]),
                    pa.array(np.diff(first)), tokens], schema=_ARROW)
                start += len(ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(encode, SCHEMA).write
        .option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
        .option("parquet.enable.dictionary", "false").option("parquet.enable.dictionary#ids.list.element", "true")
        .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder with ``start``, the number of ids in all documents before each.

    Columns that the caller doesn't select aren't read.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    # One row per file, so it goes to the tokens; Spark would otherwise move all tokens before it knows its size.
    return rows.join(F.broadcast(offsets), "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def with_checksums(rows: DataFrame) -> DataFrame:
    """Replaces ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            first = ids.offsets.to_numpy()
            raw = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(k) for k in ("doc_id", "start", "n_tokens")] + [pa.array(crc, pa.int64())], schema=schema)

    return rows.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
