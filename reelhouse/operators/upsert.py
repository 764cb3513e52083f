"""Idempotent upserts of daily deliveries into current-state tables.

A state table holds one row per key: the latest version's payload, the set
of distinct version stamps seen, and delivery counts per batch date. Merging
a batch is a full outer join on the key (only the batch's keys change):
stamps are united, the batch's per-date counts replace any earlier counts of
the same dates, and the later version wins. Merging a batch twice therefore
changes nothing, and merging batches one at a time in date order gives the
same table as merging them all at once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources.commits import CommitLog


BUCKETS = 64


class StoredTable:
    """A table in a folder that batches bring up to date, cut into buckets by a hash of its ``key``.

    A change writes new files for the buckets whose keys it touches and leaves the files
    of all others as they are. Readers see the old table or the new one, never a part,
    and a change that fails has no effect. One job at a time may change a table. Files
    of earlier versions stay until the owner of the folder removes them.

    Choose ``buckets`` so that one is a few hundred megabytes. A batch with more keys than
    buckets touches most of them. The number is fixed by the first write. Reading needs no ``key``.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str] | None = None, buckets: int = BUCKETS):
        self.spark, self.path, self.key, self.buckets = spark, path, key, buckets
        self.log = CommitLog(spark, f"{path}/versions", "bucket int, buckets int, folder string, columns string")

    def _files(self) -> tuple[int, list]:
        version, files = self.log.newest()
        if files:
            self.buckets = files[0]["buckets"]
        return version, files

    def _rows(self, files: list) -> DataFrame | None:
        """The rows of some files; None if the table has never been written."""
        if not files:
            return None
        folders = [f"{self.path}/{f['folder']}" for f in files if f["folder"]]
        columns = T.StructType.fromJson(json.loads(files[0]["columns"]))
        return self.spark.read.schema(columns).parquet(*folders) if folders else self.spark.createDataFrame([], columns)

    def _write(self, version: int, kept: list, rows: DataFrame) -> None:
        """Writes rows to new files and makes these and the ``kept`` ones the newest version."""
        folder, bucket = f"rows-{uuid.uuid4().hex}", self._bucket().alias("_bucket")
        spread = rows.select("*", bucket).repartition(max(1, min(self.buckets, rows.sparkSession.sparkContext.defaultParallelism * 4)), "_bucket")
        spread.write.partitionBy("_bucket").parquet(f"{self.path}/{folder}")
        columns, marks = rows.schema.json(), self.spark.read.schema("_bucket int").parquet(f"{self.path}/{folder}")
        written = [(r[0], self.buckets, f"{folder}/_bucket={r[0]}", columns) for r in marks.distinct().collect()]
        lines = [(f["bucket"], self.buckets, f["folder"], columns) for f in kept if f["folder"]] + written
        self.log.add(version + 1, lines or [(None, self.buckets, None, columns)])

    def _bucket(self) -> Column:
        if not self.key:
            raise ValueError("a table needs its key to be changed")
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def read(self) -> DataFrame | None:
        """The newest version, or None before the first change."""
        return self._rows(self._files()[1])

    def change(self, touched: DataFrame, new_rows: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Replaces the buckets that hold the keys in ``touched`` and returns the whole table.

        ``new_rows`` gets the rows of these buckets so far (None before the first write)
        and returns what they hold from now on. It must not add keys beyond ``touched``.
        """
        version, files = self._files()
        if not files:
            self._write(version, [], new_rows(None))
            return self.read()
        buckets = {r[0] for r in touched.select(self._bucket()).distinct().collect()}
        if buckets:
            old = [f for f in files if f["bucket"] in buckets]
            rows = self._rows(old) if old else self._rows(files).limit(0)
            self._write(version, [f for f in files if f["bucket"] not in buckets], new_rows(rows))
        return self.read()

    def append(self, rows: DataFrame) -> DataFrame:
        """Adds rows with new keys in files of their own and returns the whole table."""
        version, files = self._files()
        self._write(version, files, rows)
        return self.read()


def summarise(rows: DataFrame, key: str, order: str, payload: list[str], batch: str = "batch_date") -> DataFrame:
    """Per key: latest payload, distinct stamps and deliveries per batch date."""
    keyed = rows.where(F.col(key).isNotNull())
    per_batch = keyed.groupBy(key, batch).agg(
        F.count(F.lit(1)).alias("_n"),
        F.collect_set(order).alias("_stamps"),
        F.max_by(F.struct(*[F.col(c) for c in payload], F.col(order).alias("_stamp")), F.col(order)).alias("_top"),
    )
    return per_batch.groupBy(key).agg(
        F.max_by("_top", "_top._stamp").alias("latest"),
        F.array_distinct(F.flatten(F.collect_list("_stamps"))).alias("stamps"),
        F.map_from_entries(F.collect_list(F.struct(F.col(batch), F.col("_n").cast("long")))).alias("deliveries"),
    )


def merge(state: DataFrame | None, batch_summary: DataFrame, key: str) -> DataFrame:
    """Upsert a batch summary into a state table of the same shape."""
    if state is None:
        return batch_summary
    s, b = state.alias("s"), batch_summary.alias("b")
    joined = s.join(b, F.col(f"s.{key}") == F.col(f"b.{key}"), "full_outer")
    s_latest, b_latest = F.col("s.latest"), F.col("b.latest")
    latest = (F.when(s_latest.isNull(), b_latest).when(b_latest.isNull(), s_latest)
              .when(b_latest["_stamp"] >= s_latest["_stamp"], b_latest).otherwise(s_latest))
    empty_stamps = F.array().cast(state.schema["stamps"].dataType)
    stamps = F.array_distinct(F.concat(F.coalesce(F.col("s.stamps"), empty_stamps),
                                       F.coalesce(F.col("b.stamps"), empty_stamps)))
    new_dates = F.coalesce(F.map_keys(F.col("b.deliveries")), F.array().cast("array<date>"))
    kept = F.map_filter(F.col("s.deliveries"), lambda k, v: ~F.array_contains(new_dates, k))
    deliveries = (F.when(F.col("s.deliveries").isNull(), F.col("b.deliveries"))
                  .when(F.col("b.deliveries").isNull(), F.col("s.deliveries"))
                  .otherwise(F.map_concat(kept, F.col("b.deliveries"))))
    return joined.select(F.coalesce(F.col(f"s.{key}"), F.col(f"b.{key}")).alias(key),
                         latest.alias("latest"), stamps.alias("stamps"), deliveries.alias("deliveries"))


def current_view(state: DataFrame, key: str, payload: list[str], order: str) -> DataFrame:
    """The state as a flat table: key, payload, order, versions and deliveries."""
    total = F.aggregate(F.map_values("deliveries"), F.lit(0).cast("long"), lambda acc, x: acc + x)
    return state.select(key, *[F.col(f"latest.{c}").alias(c) for c in payload],
                        F.col("latest._stamp").alias(order),
                        F.size("stamps").cast("long").alias("versions"), total.alias("deliveries"))
