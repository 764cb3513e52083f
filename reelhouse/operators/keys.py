"""Deterministic surrogate keys and size-checked lookups.

``index_rows`` numbers rows 0, 1, 2, ... in a total order without funnelling
them through one task: a range-partitioned sort spreads the rows, each task
numbers its own sorted partition, and a small table of per-partition counts
(one row per partition) gives every partition its starting offset. The
sorted, numbered rows are checkpointed first, because range boundaries are
sampled and a recomputation after a lost executor must see the same split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_dir

# Size under which a lookup table is broadcast to every task.
BROADCAST_MAX_BYTES = 64 << 20

_PART = "_ix_part"
_MONO = "_ix_mono"
_OFFSET = "_ix_offset"


def index_rows(df: DataFrame, order_by: list[Column | str], name: str, first: bool = True) -> DataFrame:
    """Add ``name``: the row's 0-based position in ascending ``order_by`` (NULLS FIRST).

    Rows that tie on the whole order may swap positions between runs, so the
    order should be a key. The new column comes first when ``first``.
    """
    checkpoint_dir(df.sparkSession)
    columns = df.columns
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by])
    tagged = ordered.select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_MONO))
    tagged = tagged.checkpoint(eager=True)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(_PART).count()
        .select(_PART, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(_OFFSET))
    )
    # One row per partition of the sort: bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), _PART)
    position = (F.col(_OFFSET) + F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)).alias(name)
    cols = [F.col(c) for c in columns]
    return numbered.select(position, *cols) if first else numbered.select(*cols, position)


def dense_keys(df: DataFrame, value_cols: list[str], key: str) -> DataFrame:
    """Distinct values of ``value_cols`` (NULL is a value) numbered in ascending order."""
    distinct = df.select(*value_cols).distinct()
    return index_rows(distinct, list(value_cols), key)


def lookup(df: DataFrame, table: DataFrame, on: list[str] | str, how: str = "inner",
           max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join a lookup table, broadcasting it only when its rows, written as text, are within the bound.

    Beyond the bound the join is left to the planner (sort-merge with AQE
    skew splitting), so a growing table never blows up executor memory.
    """
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    side = F.broadcast(table) if size <= max_bytes else table
    return df.join(side, on, how)
