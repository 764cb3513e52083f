"""The continuously maintained fact, kept by Spark's own streaming aggregates.

Two stateful streams, each reduced inside Spark before anything is written:

* members: the state holds one small entry per dimension value, with its first
  arrival. Only values that a micro-batch is the first to bring are passed on;
  they get the next keys in order of (first arrival, value) and are appended to a
  stored table, so existing keys never change.
* changes: the state holds each review id's newest score and newest log fields.
  An id that a micro-batch touches writes its current values under that
  micro-batch's number, which replaces them if the micro-batch is repeated.

Every ``fold_every`` micro-batches, their changes are folded into a stored table that
holds one row per review id. Readers take that table and the few micro-batches since,
so reading the fact doesn't slow down with the age of the stream.

The fact is the latest change per review id whose attributes are complete,
with its values swapped for member keys. Between folds, work per micro-batch is
proportional to the batch, not to the state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.dates import parse_log_date
from reelhouse.functions.mapping import browser_for_os
from reelhouse.operators.keys import lookup
from reelhouse.operators.upsert import StoredTable
from reelhouse.plans.history import MEMBER_DIMENSIONS, new_members
from reelhouse.plans.logs import FIELDS
from reelhouse.session import checkpoint_dir
from reelhouse.sources.commits import CommitLog
from reelhouse.streaming.state import start_stateful

_LOG = ", ".join(f"{c}: string" for c in FIELDS)
CHANGES = f"review_id long, review struct<arrived_at: timestamp, score: int>, log struct<arrived_at: timestamp, {_LOG}>, batch long"
FOLD_EVERY = 50
MEMBERS = "dimension string, value string, first_arrived_at timestamp, member_key long"


def _start(rows: DataFrame, save: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(save)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return start_stateful(rows.sparkSession, writer)


def members_stream(events: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """New dimension members with their keys, from the log events of a common event stream.

    A value is new in the micro-batch whose time is the earliest it was seen at, so the
    clock must not fall back behind an earlier micro-batch. Values that are known
    already are ignored when they are brought again.
    """
    logs = events.where(F.col("kind") == "log").withColumn("browser", browser_for_os("os"))
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                                 for d in MEMBER_DIMENSIONS]))
    pairs = logs.select("arrived_at", F.current_timestamp().alias("now"), values.alias("m")).where(F.col("m.value").isNotNull())
    seen = pairs.groupBy("m.dimension", "m.value").agg(F.min("arrived_at").alias("first_arrived_at"), F.min("now").alias("seen_at"))
    new = seen.where(F.col("seen_at") == F.current_timestamp()).drop("seen_at")
    checkpoint_dir(events.sparkSession)

    def save(batch: DataFrame, _batch_id: int) -> None:
        found = batch.checkpoint(eager=True)
        if not found.isEmpty():
            table = StoredTable(found.sparkSession, output, ["dimension"])
            table.append(new_members(table.read(), found, "first_arrived_at"))

    return _start(new, save, checkpoint, available_now)


class ChangeLog:
    """What micro-batches changed: a table of those folded so far, and the ones since as they came.

    Micro-batches lie in groups of ``fold_every``, which must stay the same for a log. A
    micro-batch may be saved again, also after it was folded: it brings the same rows.
    """

    def __init__(self, spark: SparkSession, path: str, fold_every: int = FOLD_EVERY):
        self.spark, self.path, self.fold_every = spark, path, fold_every
        self.table = StoredTable(spark, f"{path}/folded", ["review_id"])
        self.folds = CommitLog(spark, f"{path}/folds", "folded boolean")

    def _group(self, number: int) -> DataFrame:
        try:
            return self.spark.read.schema(CHANGES).parquet(f"{self.path}/recent/{number}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], CHANGES)

    def save(self, rows: DataFrame, batch: int) -> None:
        """Keeps a micro-batch's changes, and folds its group if it is the last one there."""
        group = batch // self.fold_every
        rows.write.mode("overwrite").parquet(f"{self.path}/recent/{group}/batch={batch}")
        if (batch + 1) % self.fold_every == 0:
            changes = self._group(group)
            self.table.change(changes, lambda old: _latest(changes if old is None else old.unionByName(changes)))
            self.folds.add(group + 1, [(True,)])

    def latest(self) -> DataFrame:
        """The newest change of each review id."""
        recent = self._group(self.folds.newest()[0])
        folded = self.table.read()
        return _latest(recent if folded is None else folded.unionByName(recent))


def _latest(changes: DataFrame) -> DataFrame:
    newest = changes.groupBy("review_id").agg(F.max_by(F.struct("review", "log", "batch"), "batch").alias("now"))
    return newest.select("review_id", "now.*")


def changes_stream(events: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                   fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Newest score and log fields of every review id that a micro-batch touches."""
    review = F.when(F.col("kind") == "review", F.struct("arrived_at", "score"))
    log = F.when(F.col("kind") == "log", F.struct("arrived_at", *FIELDS))
    rows = events.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("review_id")).agg(
        F.max(review).alias("review"), F.max(log).alias("log"))

    def save(batch: DataFrame, batch_id: int) -> None:
        ChangeLog(batch.sparkSession, output, fold_every).save(batch, batch_id)

    return _start(rows, save, checkpoint, available_now)


def current_fact(spark: SparkSession, changes: str, members: str) -> DataFrame:
    """The fact now: latest change per review id with complete attributes, values swapped for keys."""
    latest = ChangeLog(spark, changes).latest()
    rows = latest.where("review is not null").select("review_id", "review.score", "log.*").select(
        "review_id", parse_log_date("log_date").alias("log_date"), "device", "location", "os",
        browser_for_os("os").alias("browser"), "score")
    complete = rows.where(F.col("log_date").isNotNull() & F.col("device").isNotNull()
                          & F.col("location").isNotNull() & F.col("os").isNotNull() & F.col("browser").isNotNull())
    keys = StoredTable(spark, members).read()
    if keys is None:
        keys = spark.createDataFrame([], MEMBERS)
    out = complete
    for dim in ("location", "os", "browser"):
        table = keys.where(F.col("dimension") == dim).select(F.col("value").alias(dim),
                                                             F.col("member_key").alias(f"{dim}_key"))
        out = lookup(out, table, dim)
    return out.select("review_id", "log_date", "location_key", "os_key", "browser_key",
                      F.col("score").cast("int").alias("review_score"))
