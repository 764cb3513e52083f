"""Daily loads, backfills and current-state tables across batches.

Staging is partitioned by ``batch_date``; each run replaces only the dates
it stages, so reruns and restarts after a failure converge on the same
staging, and the warehouse is always rebuilt from all of it. The warehouse
after batch ``D`` is therefore the warehouse of all rows with
``batch_date <= D``; ``current_positive_share_by_batch`` computes that
series for every date in one pass from per-id changes instead of rebuilding
once per date.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import parse_log_date
from reelhouse.functions.mapping import browser_for_os
from reelhouse.operators.keys import index_rows, lookup
from reelhouse.operators.star import complete_rows
from reelhouse.operators.upsert import BUCKETS, StoredTable, current_view, merge, summarise
from reelhouse.plans.enrich import JoinedHistory, current_logs, current_reviews, enrich
from reelhouse.plans.inputs import Inputs
from reelhouse.plans.logs import FIELDS, extracted_logs, read_log_staging, run_log_job, stageable
from reelhouse.plans.reviews import read_review_staging, run_review_job, staged_reviews
from reelhouse.plans.warehouse import declared_tables, save_named_tables, write_warehouse
from reelhouse.session import checkpoint_dir, work_dir

DEFAULT_BATCH = "2023-06-30"
BACKFILL_FROM = "2021-01-01"
BACKFILL_TO = "2025-12-31"
MEMBER_DIMENSIONS = ("device", "location", "os", "browser")


class Layout:
    """Folders of one deployment: review and log staging, and the warehouse."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.reviews = f"{self.root}/staging/reviews"
        self.logs = f"{self.root}/staging/logs"
        self.warehouse = f"{self.root}/warehouse"


def stage(spark: SparkSession, inputs: Inputs, layout: Layout, batch_date: str | None = None,
          date_range: tuple[str, str] | None = None) -> None:
    """Run the review and log jobs for one date or a date range."""
    run_review_job(spark, inputs, layout.reviews, batch_date=batch_date, date_range=date_range)
    run_log_job(spark, inputs, layout.logs, batch_date=batch_date, date_range=date_range)


def staged_warehouse(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """All six warehouse tables, computed from everything staged."""
    reviews = read_review_staging(spark, layout.reviews)
    logs = read_log_staging(spark, layout.logs)
    enriched = enrich(current_reviews(reviews), current_logs(logs)).checkpoint(eager=True)
    return declared_tables(enriched)


def rebuild_warehouse(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rebuild all six warehouse tables from everything staged."""
    return write_warehouse(spark, staged_warehouse(spark, layout), layout.warehouse)


def load_named_tables(spark: SparkSession, inputs: Inputs, layout: Layout, dataset: str) -> None:
    """Stage everything the inputs hold, then replace the six tables of a dataset (a database of the catalog)."""
    stage(spark, inputs, layout)
    save_named_tables(spark, staged_warehouse(spark, layout), dataset)


def load_batch(spark: SparkSession, inputs: Inputs, layout: Layout, batch_date: str) -> DataFrame:
    """The daily entry point: stage ``batch_date`` (replacing it), then rebuild the warehouse."""
    stage(spark, inputs, layout, batch_date=batch_date)
    return rebuild_warehouse(spark, layout)


def backfill(spark: SparkSession, inputs: Inputs, layout: Layout, start: str, end: str) -> DataFrame:
    """Stage every date in [start, end] in one job, then rebuild once; per-date staged counts."""
    stage(spark, inputs, layout, date_range=(start, end))
    rebuild_warehouse(spark, layout)
    in_range = F.col("batch_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    reviews = read_review_staging(spark, layout.reviews).where(in_range).groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("staged_reviews"))
    logs = read_log_staging(spark, layout.logs).where(in_range).groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("staged_logs"))
    dates = inputs.reviews.select("batch_date").union(inputs.logs.select("batch_date")).where(in_range).distinct()
    counts = dates.join(reviews, "batch_date", "left").join(logs, "batch_date", "left")
    return counts.select("batch_date", F.coalesce("staged_reviews", F.lit(0)).cast("long").alias("staged_reviews"),
                         F.coalesce("staged_logs", F.lit(0)).cast("long").alias("staged_logs"))


def load_daily_batch(spark: SparkSession, source_dir: str, batch_date: str = DEFAULT_BATCH) -> DataFrame:
    """Warehouse counts after the daily run for ``batch_date``, all earlier dates already loaded."""
    inputs = Inputs(spark, source_dir)
    layout = Layout(work_dir(spark, "daily-load"))
    before = (dt.date.fromisoformat(batch_date) - dt.timedelta(days=1)).isoformat()
    stage(spark, inputs, layout, date_range=("0001-01-01", before))
    return load_batch(spark, inputs, layout, batch_date)


def backfill_batches(spark: SparkSession, source_dir: str, start: str = BACKFILL_FROM,
                     end: str = BACKFILL_TO) -> DataFrame:
    """Stage every batch date in a range, rebuild once; staged row counts per date."""
    layout = Layout(work_dir(spark, "backfill"))
    return backfill(spark, Inputs(spark, source_dir), layout, start, end)


REVIEW_PAYLOAD = ["cid", "review_str", "batch_date"]


def log_payload() -> list[str]:
    """Columns kept for each current log."""
    return FIELDS + ["batch_date"]


class CurrentTables:
    """Current reviews, current logs, dimension members and the fact, stored under one folder.

    Each ``merge_`` method brings one table up to date with a batch of raw reviews or
    of parsed logs. Merging a batch again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.reviews, self.logs, self.fact = (
            StoredTable(spark, f"{root}/{name}", [key], buckets) for name, key in (("reviews", "id_review"), ("logs", "id_review"), ("fact", "review_id")))
        self.members = StoredTable(spark, f"{root}/members", ["dimension"])

    def merge_reviews(self, reviews: DataFrame) -> DataFrame:
        """Latest version of each review; returns the flat table."""
        batch = summarise(reviews, "id_review", "arrived_at", REVIEW_PAYLOAD)
        state = self.reviews.change(reviews.where("id_review is not null"), lambda old: merge(old, batch, "id_review"))
        return current_view(state, "id_review", REVIEW_PAYLOAD, "arrived_at")

    def merge_logs(self, logs: DataFrame) -> DataFrame:
        """Latest well-formed log of each review; returns the flat table."""
        batch = summarise(logs, "id_review", "arrived_at", log_payload())
        state = self.logs.change(logs.where("id_review is not null"), lambda old: merge(old, batch, "id_review"))
        return current_view(state, "id_review", log_payload(), "arrived_at").drop("deliveries")

    def merge_members(self, logs: DataFrame) -> DataFrame:
        """Appends the batch's new dimension members; no key ever changes."""
        return self.members.append(new_members(self.members.read(), first_dates(logs)))

    def merge_fact(self, reviews: DataFrame, logs: DataFrame, stop_words: list[str]) -> DataFrame:
        """Replaces the fact rows of the reviews that a batch touches; incomplete ones lose theirs."""
        touched = reviews.select("id_review").union(logs.select("id_review")).where("id_review is not null").distinct()
        reviews_now = self.merge_reviews(reviews).join(touched, "id_review", "left_semi")
        logs_now = self.merge_logs(logs).join(touched, "id_review", "left_semi").withColumnRenamed("id_review", "log_id")
        members = self.merge_members(logs)
        rows = complete_rows(enrich(staged_reviews(reviews_now, stop_words), logs_now))
        for dim in ("location", "os", "browser"):
            keys = members.where(F.col("dimension") == dim).select(F.col("value").alias(dim), F.col("member_key").alias(f"{dim}_key"))
            rows = lookup(rows, keys, dim)
        rows = rows.select("review_id", "log_date", "location_key", "os_key", "browser_key",
                           F.col("positive_review").cast("int").alias("review_score"))
        gone = touched.withColumnRenamed("id_review", "review_id")
        return self.fact.change(gone, lambda old: rows if old is None else old.join(gone, "review_id", "left_anti").unionByName(rows))


def _history_and_newest(*tables: DataFrame) -> list[Column]:
    """Conditions for two loads: all batches but the newest at once, then the newest as a daily run."""
    dates = reduce(DataFrame.union, [t.select("batch_date") for t in tables])
    newest = F.lit(dates.agg(F.max("batch_date")).first()[0]).cast("date")
    return [F.col("batch_date") < newest, F.col("batch_date") == newest]


def _parsed(logs: DataFrame) -> DataFrame:
    """The logs that can be staged, parsed once for all tables that need them."""
    checkpoint_dir(logs.sparkSession)
    return stageable(extracted_logs(logs)).checkpoint(eager=True)


def latest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state review table, keyed by id_review, after all batches are merged."""
    reviews, tables = Inputs(spark, source_dir).reviews, CurrentTables(spark, work_dir(spark, "current"))
    return [tables.merge_reviews(reviews.where(load)) for load in _history_and_newest(reviews)][-1]


def latest_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state log table over NULL or well-formed logs, keyed by id_review."""
    logs, tables = Inputs(spark, source_dir).logs, CurrentTables(spark, work_dir(spark, "current"))
    return [tables.merge_logs(_parsed(logs.where(load))) for load in _history_and_newest(logs)][-1]


def enrich_staged_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched rows after the newest daily run, joined from bucketed staging without a shuffle."""
    inputs, dataset = Inputs(spark, source_dir), f"history_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {dataset} LOCATION '{work_dir(spark, dataset)}'")
    history = JoinedHistory(spark, dataset)
    for load in _history_and_newest(inputs.reviews, inputs.logs):
        history.stage(inputs, load)
    return history.enriched()


def _complete(df: DataFrame) -> F.Column:
    return (parse_log_date("log_date").isNotNull() & F.col("device").isNotNull() & F.col("location").isNotNull()
            & F.col("os").isNotNull() & browser_for_os("os").isNotNull())


def current_positive_share_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact size and positive share of the warehouse after each batch date.

    Per id, the review and log deliveries form a short timeline. A window over
    that id's timeline (ordered by batch date, so a whole batch counts at once)
    gives, at each of its batch dates, whether the id is in the fact and
    whether it is positive; the changes are summed per batch date and
    accumulated over the calendar of batch dates.
    """
    inputs = Inputs(spark, source_dir)
    reviews = staged_reviews(inputs.reviews, inputs.stop_list).where(F.col("review_id").isNotNull()).select(
        F.col("review_id").alias("id"), "batch_date", "arrived_at",
        F.lit(True).alias("is_review"), F.col("positive_review").alias("score"),
        F.lit(None).cast("boolean").alias("complete"))
    logs = stageable(extracted_logs(inputs.logs)).where(F.col("id_review").isNotNull())
    logs = logs.select(F.col("id_review").alias("id"), "batch_date", "arrived_at", F.lit(False).alias("is_review"),
                       F.lit(None).cast("int").alias("score"), _complete(logs).alias("complete"))
    events = reviews.unionByName(logs)
    upto = Window.partitionBy("id").orderBy(F.unix_date("batch_date")).rangeBetween(Window.unboundedPreceding, 0)
    review_stamp = F.when(F.col("is_review"), F.col("arrived_at"))
    log_stamp = F.when(~F.col("is_review"), F.col("arrived_at"))
    state = events.select(
        "id", "batch_date",
        F.max_by(F.when(F.col("is_review"), F.col("score")), review_stamp).over(upto).alias("score_now"),
        F.max(review_stamp).over(upto).alias("review_seen"),
        F.max_by(F.when(~F.col("is_review"), F.col("complete")), log_stamp).over(upto).alias("complete_now"),
    ).distinct()
    in_fact = F.col("review_seen").isNotNull() & F.coalesce(F.col("complete_now"), F.lit(False))
    flags = state.select("id", "batch_date", F.when(in_fact, 1).otherwise(0).alias("in_fact"),
                         F.when(in_fact & (F.col("score_now") == 1), 1).otherwise(0).alias("positive"))
    timeline = Window.partitionBy("id").orderBy("batch_date")
    deltas = flags.select(
        "batch_date",
        (F.col("in_fact") - F.coalesce(F.lag("in_fact").over(timeline), F.lit(0))).alias("d_rows"),
        (F.col("positive") - F.coalesce(F.lag("positive").over(timeline), F.lit(0))).alias("d_pos"),
    ).groupBy("batch_date").agg(F.sum("d_rows").alias("d_rows"), F.sum("d_pos").alias("d_pos"))
    dates = inputs.reviews.select("batch_date").union(inputs.logs.select("batch_date")).distinct()
    daily = dates.join(deltas, "batch_date", "left").fillna(0, ["d_rows", "d_pos"])
    # One row per batch date: a calendar-sized series.
    running = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    out = daily.select("batch_date", F.sum("d_rows").over(running).cast("long").alias("fact_rows"),
                       F.sum("d_pos").over(running).cast("long").alias("positives"))
    return out.withColumn("positive_share",
                          F.when(F.col("fact_rows") > 0, F.col("positives") / F.col("fact_rows")).cast("double"))


def member_values(extracted: DataFrame) -> DataFrame:
    """(dimension, value, batch_date) for each non-NULL member value of each staged log row."""
    with_browser = extracted.withColumn("browser", browser_for_os("os"))
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                                for d in MEMBER_DIMENSIONS]))
    return (with_browser.select("batch_date", pairs.alias("m"))
            .select("m.dimension", "m.value", "batch_date").where(F.col("value").isNotNull()))


def number_members(new_members: DataFrame, start_keys: DataFrame | None = None, since: str = "first_batch_date") -> DataFrame:
    """Key new members per dimension in (``since``, value) order, after ``start_keys``."""
    ranked = index_rows(new_members, ["dimension", since, "value"], "_g", first=False)
    starts = ranked.groupBy("dimension").agg(F.min("_g").alias("_g0"))
    keyed = lookup(ranked, starts, "dimension").withColumn("member_key", F.col("_g") - F.col("_g0"))
    if start_keys is not None:
        keyed = keyed.join(F.broadcast(start_keys), "dimension", "left").withColumn(
            "member_key", F.col("member_key") + F.coalesce(F.col("next_key"), F.lit(0)))
    return keyed.select("dimension", "value", since, F.col("member_key").cast("long"))


def new_members(state: DataFrame | None, found: DataFrame, since: str = "first_batch_date") -> DataFrame:
    """The members of ``found`` that ``state`` lacks, with the next keys; no key ever changes."""
    if state is None:
        return number_members(found, since=since)
    new = found.join(state.select("dimension", "value"), ["dimension", "value"], "left_anti")
    next_keys = state.groupBy("dimension").agg((F.max("member_key") + 1).alias("next_key"))
    return number_members(new, next_keys, since)


def first_dates(extracted: DataFrame) -> DataFrame:
    """The dimension members that a batch of logs holds, and the first date of each."""
    return member_values(extracted).groupBy("dimension", "value").agg(F.min("batch_date").alias("first_batch_date"))


def merge_members(state: DataFrame | None, batch_extracted: DataFrame) -> DataFrame:
    """The members so far and a batch's new ones; existing members keep their keys and first dates."""
    new = new_members(state, first_dates(batch_extracted))
    return new if state is None else state.unionByName(new)


def upsert_dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension members keyed in order of first batch date then value, as daily loads append them."""
    logs, tables = Inputs(spark, source_dir).logs, CurrentTables(spark, work_dir(spark, "current"))
    return [tables.merge_members(_parsed(logs.where(load))) for load in _history_and_newest(logs)][-1]


def merge_fact_by_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review-keyed fact after merging all batches, with stable member keys."""
    inputs, tables = Inputs(spark, source_dir), CurrentTables(spark, work_dir(spark, "current"))
    return [tables.merge_fact(inputs.reviews.where(load), _parsed(inputs.logs.where(load)), inputs.stop_list)
            for load in _history_and_newest(inputs.reviews, inputs.logs)][-1]
