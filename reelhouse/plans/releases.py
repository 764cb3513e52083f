"""Numbered releases of the warehouse, each with all six tables from the same rows.

The daily job replaces its tables one after the other, so a reader may meet tables of
different ages. A release is written beside the earlier ones and then made known by one
line per table in a log, added in one file. Readers who name no release get the newest;
all earlier ones stay as they were.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.conform import check_tables
from reelhouse.plans.enrich import current_logs, current_reviews, enrich
from reelhouse.plans.inputs import Inputs
from reelhouse.plans.logs import staged_logs
from reelhouse.plans.reviews import staged_reviews
from reelhouse.plans.warehouse import declared_tables
from reelhouse.schemas import WAREHOUSE_TABLES
from reelhouse.session import checkpoint_dir, work_dir
from reelhouse.sources.commits import CommitLog


class Releases:
    """The releases of a warehouse under one folder. One job at a time may publish."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.log = CommitLog(spark, f"{root}/releases", "as_of date, table_name string, folder string, row_count long, digest decimal(38,0)")

    def all(self) -> DataFrame:
        """``release, as_of, table_name, row_count`` of every release."""
        return self.log.all().select(F.col("version").cast("int").alias("release"), "as_of", "table_name", "row_count")

    def read(self, table: str, release: int | None = None) -> DataFrame:
        """A table of the given release, or of the newest one."""
        rows = self.log.all().where(F.col("table_name") == table)
        found = (rows if release is None else rows.where(F.col("version") == release)).orderBy(F.desc("version")).first()
        if found is None:
            raise ValueError(f"no release {'' if release is None else release} of {table}")
        return self.spark.read.parquet(f"{self.root}/{found['folder']}/{table}")

    def publish(self, tables: dict[str, DataFrame], as_of: dt.date) -> int:
        """Makes six tables visible together and returns their release number.

        If the newest release of the same day holds the same rows, it stays and no other is added.
        """
        check_tables(self.spark, tables, WAREHOUSE_TABLES)
        folder, rows = f"tables-{uuid.uuid4().hex}", []
        for name in WAREHOUSE_TABLES:
            tables[name].write.parquet(f"{self.root}/{folder}/{name}")
            written = self.spark.read.schema(tables[name].schema).parquet(f"{self.root}/{folder}/{name}")
            digest = F.coalesce(F.sum(F.xxhash64(*written.columns).cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")
            rows.append((as_of, name, folder, *written.agg(F.count(F.lit(1)), digest).first()))
        known = self.log.all().where(F.col("as_of") == F.lit(as_of)).collect()
        newest = max((r["version"] for r in known), default=None)
        if newest and {(r["table_name"], r["row_count"], r["digest"]) for r in known if r["version"] == newest} == {(r[1], r[3], r[4]) for r in rows}:
            return newest
        release = self.log.newest()[0] + 1
        self.log.add(release, rows)
        return release


def publish_years(inputs: Inputs, releases: Releases) -> None:
    """One release for each calendar year with a batch, over all rows delivered by its end.

    Reviews are scored and logs parsed once for all years.
    """
    checkpoint_dir(inputs.spark)
    reviews = staged_reviews(inputs.reviews, inputs.stop_list).checkpoint(eager=True)
    logs = staged_logs(inputs.logs).checkpoint(eager=True)
    dates = inputs.reviews.select("batch_date").union(inputs.logs.select("batch_date"))
    for year in sorted(r[0] for r in dates.select(F.year("batch_date")).distinct().collect()):
        end = dt.date(year, 12, 31)
        so_far = F.col("batch_date") <= F.lit(end)
        enriched = enrich(current_reviews(reviews.where(so_far)), current_logs(logs.where(so_far))).checkpoint(eager=True)
        releases.publish(declared_tables(enriched), end)


def publish_warehouse_releases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes yearly releases and returns the row count of each table, read back release by release."""
    releases = Releases(spark, work_dir(spark, "releases"))
    publish_years(Inputs(spark, source_dir), releases)
    out = None
    for number, as_of in releases.all().select("release", "as_of").distinct().orderBy("release").collect():
        for name in WAREHOUSE_TABLES:
            counted = releases.read(name, number).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(number).alias("release"), F.lit(as_of).alias("as_of"), F.lit(name).alias("table_name"), "row_count")
            out = counted if out is None else out.unionByName(counted)
    return releases.all().limit(0) if out is None else out
