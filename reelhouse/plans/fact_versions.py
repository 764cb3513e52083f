"""The fact's full history: what each review's row said, and between which batch dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import parse_log_date
from reelhouse.functions.mapping import browser_for_os
from reelhouse.plans.inputs import Inputs
from reelhouse.plans.logs import FIELDS, staged_logs
from reelhouse.plans.reviews import staged_reviews


def versions(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Periods in which a review's fact values stayed the same, from staged reviews and logs.

    ``valid_to`` is the batch date that changed or removed the row, NULL if none has.
    A review's state can only change on dates that deliver something for it, so
    one row per review and such date is enough to find the changes.
    """
    review = F.struct("arrived_at", "user_id", F.col("positive_review").alias("review_score"))
    log = F.struct("arrived_at", *FIELDS)
    deliveries = reviews.select("review_id", "batch_date", review.alias("review")).unionByName(
        logs.select(F.col("log_id").alias("review_id"), "batch_date", log.alias("log")), allowMissingColumns=True)
    daily = deliveries.where(F.col("review_id").isNotNull()).groupBy("review_id", "batch_date").agg(
        F.max("review").alias("review"), F.max("log").alias("log"))

    dates = Window.partitionBy("review_id").orderBy("batch_date")
    so_far = dates.rowsBetween(Window.unboundedPreceding, 0)
    current = daily.select("review_id", "batch_date", F.max("review").over(so_far).alias("review"), F.max("log").over(so_far).alias("log"))
    values = current.select(
        "review_id", "batch_date", F.col("review").isNotNull().alias("has_review"), "review.user_id",
        parse_log_date("log.log_date").alias("log_date"), "log.device", "log.location", "log.os",
        browser_for_os("log.os").alias("browser"), "review.review_score")
    columns = ["user_id", "log_date", "device", "location", "os", "browser", "review_score"]
    complete = F.col("has_review")
    for name in ("log_date", "device", "location", "os", "browser"):
        complete = complete & F.col(name).isNotNull()
    states = values.select("review_id", "batch_date", F.when(complete, F.struct(*columns)).alias("state"))
    changes = states.withColumn("before", F.lag("state").over(dates)).where(~F.col("state").eqNullSafe(F.col("before")))
    periods = changes.withColumn("valid_to", F.lead("batch_date").over(dates)).where(F.col("state").isNotNull())
    return periods.select("review_id", F.col("batch_date").alias("valid_from"), "valid_to", "state.*")


def fact_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each review's fact values with the batch dates between which it was valid."""
    inputs = Inputs(spark, source_dir)
    return versions(staged_reviews(inputs.reviews, inputs.stop_list), staged_logs(inputs.logs))
