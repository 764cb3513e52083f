"""Staging tables cut into buckets by their id, so that joins of all history need no shuffle.

Rows lie in one folder per month of ``batch_date`` and, inside it, in one file per
bucket. Two tables with equally many buckets of the same kind of id are joined, and
grouped by it, bucket by bucket, as they are read. A daily run rewrites one month of
small staged rows instead of shuffling every row ever staged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_dir


class BucketedStaging:
    """A catalog table of staged rows, replaced by ``batch_date`` and bucketed by ``key``.

    ``buckets`` is the number of tasks that a join of all history gets, so it is taken from
    ``spark.sql.shuffle.partitions`` unless given. It is fixed by the first write, and tables
    that are joined need the same one. One job at a time may change a table.
    """

    def __init__(self, spark: SparkSession, table: str, key: str, buckets: int | None = None):
        self.spark, self.table, self.key = spark, table, key
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(self) -> DataFrame:
        """All staged rows."""
        return self.spark.table(self.table).drop("batch_month")

    def replace(self, rows: DataFrame, dates: Sequence[dt.date | str] = ()) -> None:
        """Stages rows in place of all earlier ones of their batch dates.

        ``dates`` names further dates to replace, for a rerun that has no rows for them.
        Other dates keep their rows. A row needs a batch date; its id may be NULL.
        """
        checkpoint_dir(self.spark)
        rows = rows.withColumn("batch_month", F.trunc("batch_date", "month")).checkpoint(eager=True)
        if not self.spark.catalog.tableExists(self.table):
            # The table keeps the option, so later overwrites replace only the months they bring.
            (self._by_bucket(rows).write.option("partitionOverwriteMode", "dynamic").partitionBy("batch_month")
                .bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(self.table, format="parquet"))
            return
        named = self.spark.createDataFrame([(str(d),) for d in dates], "day string").select(F.col("day").cast("date").alias("batch_date"))
        replaced = rows.select("batch_date").union(named).distinct()
        days = [r[0] for r in replaced.collect()]  # calendar days
        months = sorted({d.replace(day=1) for d in days})
        stored = self.spark.table(self.table)
        self.buckets = int(self.spark.sql(f"DESCRIBE EXTENDED {self.table}").where("col_name = 'Num Buckets'").first()["data_type"])
        kept = stored.where(F.col("batch_month").isin(months)).join(F.broadcast(replaced), "batch_date", "left_anti")
        # Kept rows are written to the checkpoint folder before their month is replaced.
        month = kept.select(stored.columns).unionByName(rows).checkpoint(eager=True)
        self._by_bucket(month).select(stored.columns).write.insertInto(self.table, overwrite=True)
        emptied = set(months) - {r[0] for r in month.select("batch_month").distinct().collect()}
        for gone in sorted(emptied):
            self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS PARTITION (batch_month = DATE'{gone}')")

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        """Rows spread as the buckets are, so that each task writes one file for a month."""
        return rows.repartition(self.buckets, self.key)
