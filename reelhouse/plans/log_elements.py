"""Which elements occur in the raw XML logs, to notice new, misspelt, misplaced or vanished fields."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.xml import WELL_FORMED, WRONG_ROOT, with_log_status
from reelhouse.operators.partitioning import spread_if_narrow
from reelhouse.plans.inputs import Inputs


def element_paths(log: str) -> list[tuple[str, bool, bool]]:
    """``(path, repeated, blank)`` of each element path of a log; nothing if it is not well-formed."""
    inside: list[str] = []
    seen: Counter[str] = Counter()
    filled: set[str] = set()

    def start(name: str, _attributes: dict) -> None:
        inside.append(f"{inside[-1]}/{name}" if inside else name)
        seen[inside[-1]] += 1

    def text(data: str) -> None:
        if data.strip(" \t\r\n"):
            filled.update(inside)

    parser = expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = lambda _name: inside.pop()
    parser.CharacterDataHandler = text
    try:
        parser.Parse(log, True)
    except expat.ExpatError:
        return []
    return [(path, n > 1, path not in filled) for path, n in seen.items()]


def element_inventory(logs: DataFrame) -> DataFrame:
    """Per element path: logs that have it, repeat it or leave it blank, and when it occurred.

    The elements are not known beforehand, so no schema can name them; a small
    parser lists each log's paths, and Spark counts them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*found, day) for log, day in zip(batch.column("log").to_pylist(), batch.column("batch_date").to_pylist())
                    for found in element_paths(log)]
            types = (pa.string(), pa.bool_(), pa.bool_(), pa.date32())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                             names=["path", "repeated", "blank", "batch_date"])

    checked = with_log_status(spread_if_narrow(logs.where(F.col("log").isNotNull()).select("log", "batch_date")), "log")
    given = checked.where(F.col("log_status").isin(WELL_FORMED, WRONG_ROOT))
    found = given.mapInArrow(read, "path string, repeated boolean, blank boolean, batch_date date")
    return found.groupBy("path").agg(
        F.count(F.lit(1)).alias("logs"), F.count_if("repeated").alias("repeated"), F.count_if("blank").alias("blank"),
        F.min("batch_date").alias("first_batch_date"), F.max("batch_date").alias("last_batch_date"))


def log_field_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every element path of the well-formed raw logs, with counts and the dates it was seen."""
    return element_inventory(Inputs(spark, source_dir).logs)
