"""Each author's current reviews in arrival order, linked to the previous one.

A window partitioned by author would put the heaviest account (a tenth of
all rows) into one task. Instead every row gets its position in one global
order (author, arrival, review id) from the distributed ``index_rows``; the
sequence number is the position minus the author's first position, and the
previous review is the row at position - 1 when it has the same author.
Both are equi-joins: the per-author start joins on the author (AQE splits a
hot author's partition), and the predecessor joins on the unique position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.current import latest_by_key
from reelhouse.operators.keys import index_rows
from reelhouse.plans.inputs import Inputs


def sequence_within(df: DataFrame, group: str, order: list[str], carry: list[str]) -> DataFrame:
    """Add ``seq`` (1-based within ``group``) and ``prev_<c>`` for each ``carry`` column."""
    ranked = index_rows(df, [group, *order], "_pos", first=False)
    # Stored first: a group-by directly below a join would keep a hot group's rows in one task.
    starts = ranked.groupBy(group).agg(F.min("_pos").alias("_start")).checkpoint(eager=True)
    with_seq = ranked.join(starts, group).withColumn("seq", (F.col("_pos") - F.col("_start") + 1).cast("int"))
    prev = ranked.select((F.col("_pos") + 1).alias("_pos"), F.col(group).alias("_prev_group"),
                         *[F.col(c).alias(f"prev_{c}") for c in carry])
    linked = with_seq.join(prev, "_pos", "left")
    same = F.col("_prev_group") == F.col(group)
    return linked.select(*df.columns, "seq", *[F.when(same, F.col(f"prev_{c}")).alias(f"prev_{c}") for c in carry])


def user_review_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each author's current reviews numbered by arrival, linked to the previous one."""
    reviews = Inputs(spark, source_dir).reviews
    current = latest_by_key(reviews, "id_review", "arrived_at", ["cid", "batch_date", "arrived_at"])
    rows = current.where(F.col("cid").isNotNull()).select(
        F.col("cid").alias("user_id"), F.col("id_review").alias("review_id"), "arrived_at", "batch_date")
    seq = sequence_within(rows, "user_id", ["arrived_at", "review_id"], ["review_id", "batch_date"])
    return seq.select("user_id", "review_id", "arrived_at", "seq", "prev_review_id",
                      F.datediff("batch_date", "prev_batch_date").cast("int").alias("gap_days"))
