"""Current versions and the enriched review-log rows every warehouse table derives from.

Reviews and logs are re-delivered: exact copies, and corrections that arrive
later. The current version of an id is its row with the latest
``arrived_at``. Both sides are reduced to one row per id by an aggregate
on the id, which also leaves them partitioned on the join key, so the
one-to-one join that follows adds no further shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import parse_log_date
from reelhouse.functions.mapping import browser_for_os
from reelhouse.operators.current import latest_by_key
from reelhouse.plans.inputs import Inputs
from reelhouse.plans.logs import FIELDS, staged_logs
from reelhouse.plans.reviews import staged_reviews
from reelhouse.sources.bucketed import BucketedStaging

ENRICHED_COLUMNS = ["user_id", "log_date", "location", "device", "os", "positive_review", "review_id", "browser"]


def current_reviews(staged: DataFrame, extras: list[str] | None = None) -> DataFrame:
    """One row per review_id: the latest staged review version (plus any ``extras`` columns)."""
    values = ["user_id", "positive_review", "batch_date", "arrived_at"] + list(extras or [])
    return latest_by_key(staged, "review_id", "arrived_at", values)


def current_logs(staged: DataFrame) -> DataFrame:
    """One row per log_id: the fields of the latest staged (NULL or well-formed) log."""
    return latest_by_key(staged, "log_id", "arrived_at", FIELDS + ["batch_date", "arrived_at"])


def enrich(reviews_now: DataFrame, logs_now: DataFrame, extras: list[str] | None = None) -> DataFrame:
    """Join current reviews and logs on the id; parse the date and derive the browser."""
    extras = list(extras or [])
    joined = reviews_now.select("review_id", "user_id", "positive_review", *extras).join(
        logs_now.select("log_id", *FIELDS), F.col("review_id") == F.col("log_id"), "inner")
    return joined.select(
        "user_id",
        parse_log_date("log_date").alias("log_date"),
        "location",
        "device",
        "os",
        F.col("positive_review").cast("int"),
        "review_id",
        browser_for_os("os").alias("browser"),
        *extras,
    )


def enriched_from_raw(inputs: Inputs, review_extras: dict[str, Column] | None = None) -> DataFrame:
    """Enriched rows from the raw tables.

    ``review_extras`` adds columns computed on each raw review row (such as a
    token count) and carried through the current-version pick, so long texts
    never travel through the shuffle.
    """
    review_extras = review_extras or {}
    staged = staged_reviews(inputs.reviews, inputs.stop_list, extras=review_extras)
    reviews_now = current_reviews(staged, list(review_extras))
    logs_now = current_logs(staged_logs(inputs.logs))
    return enrich(reviews_now, logs_now, list(review_extras))


def enrich_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched rows: current review joined to current log, with parsed date and browser."""
    return enriched_from_raw(Inputs(spark, source_dir))


def join_reviews_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bag join of staged reviews and staged logs on the id: the plain join of the two staging tables.

    Repeated ids multiply (a x b rows). The join shuffles both sides on the id;
    AQE splits a skewed id partition.
    """
    inputs = Inputs(spark, source_dir)
    left = staged_reviews(inputs.reviews, inputs.stop_list).select("review_id", "user_id", "positive_review")
    right = staged_logs(inputs.logs).select("log_id", *FIELDS)
    joined = left.join(right, F.col("review_id") == F.col("log_id"), "inner")
    return joined.select("review_id", "user_id", "positive_review", *FIELDS)


class JoinedHistory:
    """Reviews and logs staged side by side in the tables ``staged_reviews`` and ``staged_logs`` of a dataset."""

    def __init__(self, spark: SparkSession, dataset: str, buckets: int | None = None):
        self.reviews = BucketedStaging(spark, f"{dataset}.staged_reviews", "review_id", buckets)
        self.logs = BucketedStaging(spark, f"{dataset}.staged_logs", "log_id", buckets)

    def stage(self, inputs: Inputs, load: Column, dates: Sequence[dt.date | str] = ()) -> None:
        """Scores and extracts the raw rows of a load, in place of earlier ones of the same batch dates."""
        self.reviews.replace(staged_reviews(inputs.reviews.where(load), inputs.stop_list), dates)
        self.logs.replace(staged_logs(inputs.logs.where(load)), dates)

    def enriched(self) -> DataFrame:
        """Enriched rows of everything staged. Both picks of current versions and the join run without a shuffle."""
        return enrich(current_reviews(self.reviews.read()), current_logs(self.logs.read()))
