"""Records of comma-separated files whose quoted values hold line breaks, read by many tasks.

Whether a line break ends a record depends on all quotes before it, which is why such
files are usually read by one task each. Here the quotes of every split are counted
first. Their running parity tells each task whether its split begins inside a quoted
value. Records within a split are complete then; only those that reach over a border,
at most one per border, are put together afterwards. A doubled quote inside a value
leaves the parity as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.keys import lookup

_WHOLE, _END, _MIDDLE, _BEGIN = range(4)


class _Split:
    """Gathers the records of one split, line by line."""

    def __init__(self, inside: bool, skip: bool):
        self.inside, self.skip, self.begun, self.held = inside, skip, not inside, []

    def _close(self) -> tuple[str, int] | None:
        text, kind = "\n".join(self.held), _WHOLE if self.begun else _END
        self.begun, self.held = True, []
        if self.skip:
            self.skip = False
            return None
        return text, kind

    def add(self, lines: pa.Array, odd: np.ndarray) -> tuple[pa.Array, list[tuple[str, int]]]:
        """Records of one line, and other finished ones with their kinds."""
        after = (np.cumsum(odd) + self.inside) % 2 == 1
        before = np.append(self.inside, after[:-1])
        alone = ~before & ~after
        if self.skip and alone[0]:
            self.skip, first = False, 1
        else:
            first = 0
        parts, found, at = np.flatnonzero(~alone), [], 0
        texts = lines.take(pa.array(parts)).to_pylist()
        for end in np.flatnonzero(~after[parts]).tolist():
            self.held += texts[at:end + 1]
            found.append(self._close())
            at = end + 1
        self.held += texts[at:]
        self.inside = bool(after[-1])
        return lines.take(pa.array(np.flatnonzero(alone[first:]) + first)), [f for f in found if f]

    def rest(self) -> list[tuple[str, int]]:
        """What is left of a record that goes on in the next split."""
        return [("\n".join(self.held), _BEGIN if self.begun else _MIDDLE)] if self.held else []


def _cut(lines: DataFrame, header: bool) -> DataFrame:
    """``text, kind, file, block``: whole records, and the pieces of others, from lines with ``inside``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, split = None, None

        def rows(texts: pa.Array, kinds: list[int]) -> pa.RecordBatch:
            n = len(texts)
            return pa.RecordBatch.from_arrays([texts, pa.array(kinds, pa.int32()), pa.array([name[0]] * n, pa.int64()), pa.array([name[1]] * n, pa.int64())],
                                              names=["text", "kind", "file", "block"])

        for batch in batches:
            values, file, block = (batch.column(c) for c in ("value", "file", "block"))
            odd = pc.count_substring(values, '"').to_numpy(zero_copy_only=False) % 2
            keys = np.stack([file.to_numpy(), block.to_numpy()])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows] if batch.num_rows else [0]
            for a, b in zip(edges, edges[1:]):
                if name != (here := (int(keys[0, a]), int(keys[1, a]))):
                    if split and (left := split.rest()):
                        yield rows(pa.array([t for t, _ in left]), [k for _, k in left])
                    name, split = here, _Split(batch.column("inside")[a].as_py(), header and here[1] == 0)
                single, several = split.add(values.slice(a, b - a), odd[a:b])
                yield rows(single, [_WHOLE] * len(single))
                if several:
                    yield rows(pa.array([t for t, _ in several]), [k for _, k in several])
        if split and (left := split.rest()):
            yield rows(pa.array([t for t, _ in left]), [k for _, k in left])

    return lines.mapInArrow(cut, "text string, kind int, file long, block long")


def read_records(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """``text``: each record of the files under ``path``, line breaks inside it included.

    Records end with a line feed, or with a carriage return and a line feed if the
    file's first line does. With ``header`` the first record of each file is left out;
    it must end within the file's first split. Blank lines between records are no records.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    numbered = lines.select("file", "block", quotes.alias("quotes"), F.endswith("value", F.lit("\r")).alias("cr"), F.monotonically_increasing_id().alias("line"))
    splits = numbered.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), F.min_by("cr", "line").alias("cr"))
    # One row per split of a file.
    earlier = Window.partitionBy("file").orderBy("block")
    before = F.coalesce(F.sum("quotes").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = splits.select("file", "block", (before % 2 == 1).alias("inside"), F.first("cr").over(earlier).alias("cr"))
    found = _cut(lookup(lines, splits.select("file", "block", "inside"), ["file", "block"]), header)

    border = found.where(F.col("kind") != _WHOLE)
    order = F.struct("block", (F.col("kind") == _BEGIN).alias("begins"))
    record = F.sum((F.col("kind") == _BEGIN).cast("int")).over(Window.partitionBy("file").orderBy("block", F.col("kind") == _BEGIN))
    pieces = border.withColumn("record", record).groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct(order.alias("at"), "text"))).alias("p"))
    joined = pieces.select(F.array_join("p.text", "\n").alias("text"), "file")
    records = found.where(F.col("kind") == _WHOLE).select("text", "file").unionByName(joined)
    ends = lookup(records, splits.groupBy("file").agg(F.first("cr").alias("cr")), "file")
    text = F.when(F.col("cr"), F.regexp_replace("text", "\\r\\z", "")).otherwise(F.col("text"))
    return ends.select(text.alias("text")).where(F.col("text") != "")
