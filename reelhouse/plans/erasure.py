"""Erasure requests: authors' reviews and logs leave staging, quarantine and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.history import Layout, rebuild_warehouse, stage
from reelhouse.plans.inputs import Inputs
from reelhouse.plans.logs import QUARANTINED_OUTCOME, read_all_log_staging, read_log_staging
from reelhouse.plans.reviews import read_review_staging
from reelhouse.plans.warehouse import warehouse_counts
from reelhouse.session import checkpoint_dir, work_dir
from reelhouse.sources.sinks import append_staged

AUTHORS = (77777,)


def _counts(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """Rows of each staged and warehouse table now, kept before the tables change."""
    staged = {"staged_reviews": read_review_staging(spark, layout.reviews), "staged_logs": read_log_staging(spark, layout.logs),
              "quarantined_logs": read_log_staging(spark, layout.logs, QUARANTINED_OUTCOME)}
    counts = warehouse_counts(spark, layout.warehouse)
    for table, rows in staged.items():
        counts = counts.unionByName(rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "row_count"))
    return counts.withColumnRenamed("row_count", name).checkpoint(eager=True)


def _delete(marked: DataFrame, path: str, salt_cols: list[str]) -> None:
    """Writes the dates anew that have rows with ``gone``, without those rows."""
    dates = [r[0] for r in marked.where("gone").select("batch_date").distinct().collect()]  # calendar days
    if dates:
        kept = marked.where(F.col("batch_date").isin(dates) & ~F.col("gone")).drop("gone").checkpoint(eager=True)
        append_staged(kept, path, salt_cols=salt_cols, dates=dates)


def erase(spark: SparkSession, layout: Layout, authors: DataFrame) -> None:
    """Deletes all staged rows of the authors (``user_id``) and rebuilds the warehouse.

    A review that any delivery ascribes to one of them goes with all its deliveries and
    logs. Other rows stay as they are, rows without an id included. Erasing again
    changes nothing.
    """
    checkpoint_dir(spark)
    authors = authors.select("user_id").distinct().withColumn("by_author", F.lit(True))
    reviews = read_review_staging(spark, layout.reviews).join(authors, "user_id", "left")
    ids = reviews.where("by_author and review_id is not null").select("review_id").distinct()
    ids = ids.withColumn("erased", F.lit(True)).checkpoint(eager=True)
    gone = F.coalesce("by_author", "erased", F.lit(False)).alias("gone")
    marked = reviews.join(ids, "review_id", "left").select("user_id", "positive_review", "review_id", "arrived_at", "batch_date", gone)
    _delete(marked, layout.reviews, ["review_id", "arrived_at"])
    logs = read_all_log_staging(spark, layout.logs)
    marked = logs.join(ids.withColumnRenamed("review_id", "log_id"), "log_id", "left").select(
        *logs.columns, F.coalesce("erased", F.lit(False)).alias("gone"))
    _delete(marked, layout.logs, ["log_id", "arrived_at"])
    rebuild_warehouse(spark, layout)


def erase_authors(spark: SparkSession, source_dir: str, authors: tuple[int, ...] = AUTHORS) -> DataFrame:
    """Row counts of all staged and warehouse tables before and after the authors are erased."""
    layout = Layout(work_dir(spark, "erasure"))
    stage(spark, Inputs(spark, source_dir), layout)
    rebuild_warehouse(spark, layout)
    before = _counts(spark, layout, "rows_before")
    erase(spark, layout, spark.createDataFrame([(a,) for a in authors], "user_id long"))
    return before.join(_counts(spark, layout, "rows_after"), "table_name")
