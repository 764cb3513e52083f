"""Reports over the star schema, the enriched rows and the current reviews.

Star reports read the fact's rows with their dimension values. The fact holds
exactly the complete enriched rows, and resolving a key and joining it back
returns the value it came from, so the reports group the complete enriched
rows directly and skip the key round trip. Every report aggregates before any
window, so windows only run over small per-period or per-location series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import month_start, parse_log_date, season
from reelhouse.functions.mapping import browser_for_os
from reelhouse.functions.text import is_blank
from reelhouse.functions.xml import MALFORMED, NULL_LOG, WRONG_ROOT
from reelhouse.operators.current import latest_by_key
from reelhouse.operators.star import complete_rows
from reelhouse.plans.enrich import current_reviews, enriched_from_raw
from reelhouse.plans.inputs import Inputs
from reelhouse.plans.logs import extracted_logs, stageable
from reelhouse.plans.reviews import staged_reviews
from reelhouse.session import checkpoint_dir

MIN_LOCATION_REVIEWS = 20
TOP_LOCATIONS = 5
TOP_REVIEWERS = 10
HOT_USER_SHARE = 0.01
LATE_DAYS = 7


def _positives(col: str = "positive_review"):
    return F.sum(F.when(F.col(col) == 1, 1).otherwise(0)).cast("long")


def _count():
    return F.count(F.lit(1)).cast("long")


def _share(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).cast("double")


def fact_rows(inputs: Inputs, review_extras: dict | None = None) -> DataFrame:
    """Rows of the fact with their attribute values, season and month."""
    rows = complete_rows(enriched_from_raw(inputs, review_extras))
    return rows.withColumn("season", season("log_date")).withColumn("month", month_start("log_date"))


def scored_current_reviews(inputs: Inputs) -> DataFrame:
    """Current version of each review id with its score, author and batch."""
    return current_reviews(staged_reviews(inputs.reviews, inputs.stop_list))


def positive_share_by_season_browser(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact reviews, positives and positive share per (season, browser)."""
    rows = fact_rows(Inputs(spark, source_dir))
    out = rows.groupBy("season", "browser").agg(_count().alias("reviews"), _positives().alias("positives"))
    return out.withColumn("positive_share", _share("positives", "reviews"))


def location_shares(rows: DataFrame) -> DataFrame:
    """Reviews, positives and positive share per location."""
    out = rows.groupBy("location").agg(_count().alias("reviews"), _positives().alias("positives"))
    return out.withColumn("positive_share", _share("positives", "reviews"))


def positive_share_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact reviews, positives and positive share per location."""
    return location_shares(fact_rows(Inputs(spark, source_dir)))


def daily_review_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact reviews and positives per log date that has any."""
    rows = fact_rows(Inputs(spark, source_dir))
    return rows.groupBy("log_date").agg(_count().alias("reviews"), _positives().alias("positives"))


def monthly_figures(rows: DataFrame) -> DataFrame:
    """Reviews, positives and positive share per month."""
    out = rows.groupBy("month").agg(_count().alias("reviews"), _positives().alias("positives"))
    return out.withColumn("positive_share", _share("positives", "reviews"))


def monthly_positive_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly positive share and its change from the previous month present."""
    monthly = monthly_figures(fact_rows(Inputs(spark, source_dir)))
    # One row per calendar month: a bounded series, so one ordered window is fine.
    prev = F.lag("positive_share").over(Window.orderBy("month"))
    return monthly.select("month", "reviews", "positives", "positive_share",
                          (F.col("positive_share") - prev).alias("share_change"))


def year_over_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's volume and share next to the same month a year earlier."""
    monthly = monthly_figures(fact_rows(Inputs(spark, source_dir))).select("month", "reviews", "positive_share")
    earlier = monthly.select(F.add_months("month", 12).alias("month"),
                             F.col("reviews").alias("prev_year_reviews"),
                             F.col("positive_share").alias("prev_year_share"))
    joined = monthly.join(earlier, "month", "left")
    growth = F.when(F.col("prev_year_reviews") > 0, F.col("reviews") / F.col("prev_year_reviews") - 1)
    return joined.select("month", "reviews", "positive_share", "prev_year_reviews", "prev_year_share",
                         growth.cast("double").alias("reviews_growth"))


def device_os_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched reviews and positives per (device, os) pair, NULL a value of its own."""
    rows = enriched_from_raw(Inputs(spark, source_dir))
    return rows.groupBy("device", "os").agg(_count().alias("reviews"), _positives().alias("positives"))


def top_locations_by_positive_share(spark: SparkSession, source_dir: str, min_reviews: int = MIN_LOCATION_REVIEWS,
                                    top: int = TOP_LOCATIONS) -> DataFrame:
    """The best locations by positive share among those with enough fact reviews."""
    shares = location_shares(fact_rows(Inputs(spark, source_dir))).where(F.col("reviews") >= min_reviews)
    order = [F.col("positive_share").desc(), F.col("reviews").desc(), F.col("location").asc()]
    best = shares.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "location", "reviews", "positives", "positive_share")


def user_stats(current: DataFrame) -> DataFrame:
    """Per author: current reviews, positives, first and last batch date."""
    authored = current.where(F.col("user_id").isNotNull())
    return authored.groupBy("user_id").agg(
        _count().alias("reviews"), _positives().alias("positives"),
        F.min("batch_date").alias("first_batch_date"), F.max("batch_date").alias("last_batch_date"))


def user_review_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per author: current reviews, positives, first and last batch date."""
    return user_stats(scored_current_reviews(Inputs(spark, source_dir)))


def top_reviewers(spark: SparkSession, source_dir: str, top: int = TOP_REVIEWERS) -> DataFrame:
    """The authors with the most current reviews, ranked."""
    stats = user_review_stats(spark, source_dir)
    order = [F.col("reviews").desc(), F.col("user_id").asc()]
    best = stats.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "user_id", "reviews", "positives")


def hot_user_share(spark: SparkSession, source_dir: str, threshold: float = HOT_USER_SHARE) -> DataFrame:
    """Authors holding at least 1 % of current reviews, with their share of reviews and of positives."""
    checkpoint_dir(spark)
    stats = user_review_stats(spark, source_dir).checkpoint(eager=True)
    totals = stats.agg(F.sum("reviews").alias("reviews"), F.sum("positives").alias("positives")).first()
    total_reviews, total_positives = (totals["reviews"] or 0), (totals["positives"] or 0)
    hot = stats.where(F.col("reviews") >= F.lit(threshold) * F.lit(total_reviews))
    positive_share = (F.col("positives") / F.lit(total_positives)) if total_positives else F.lit(None)
    return hot.select("user_id", "reviews",
                      (F.col("reviews") / F.lit(total_reviews)).cast("double").alias("review_share"),
                      positive_share.cast("double").alias("positive_share_of_all"))


def cube_positive_by_dims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact reviews and positives for every subset of (year, season, browser); NULL means all."""
    rows = fact_rows(Inputs(spark, source_dir)).withColumn("year", F.year("log_date").cast("int"))
    return rows.cube("year", "season", "browser").agg(_count().alias("reviews"), _positives().alias("positives"))


def duplicate_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ids delivered more than once: deliveries, versions, first/last arrival, score change."""
    inputs = Inputs(spark, source_dir)
    staged = staged_reviews(inputs.reviews, inputs.stop_list).where(F.col("review_id").isNotNull())
    per_version = staged.groupBy("review_id", "arrived_at").agg(
        _count().alias("copies"), F.first("positive_review").alias("positive_review"))
    per_id = per_version.groupBy("review_id").agg(
        F.sum("copies").cast("long").alias("deliveries"),
        _count().alias("versions"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.min_by("positive_review", "arrived_at").alias("first_score"),
        F.max_by("positive_review", "arrived_at").alias("last_score"))
    return per_id.where(F.col("deliveries") > 1).select(
        F.col("review_id").alias("id_review"), "deliveries", "versions", "first_arrived_at", "last_arrived_at",
        (F.col("first_score") != F.col("last_score")).alias("score_changed"))


def current_log_rows(inputs: Inputs) -> DataFrame:
    """Latest NULL or well-formed log per id, with its fields and delivery."""
    from reelhouse.plans.logs import FIELDS

    staged = stageable(extracted_logs(inputs.logs))
    return latest_by_key(staged, "id_review", "arrived_at", FIELDS + ["batch_date", "arrived_at"], versions=True)


def late_arrivals(spark: SparkSession, source_dir: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Current logs whose batch landed more than a week after their log date."""
    current = current_log_rows(Inputs(spark, source_dir))
    dated = current.select("id_review", parse_log_date("log_date").alias("log_date"), "batch_date")
    late = dated.withColumn("days_late", F.datediff("batch_date", "log_date").cast("int"))
    return late.where(F.col("log_date").isNotNull() & (F.col("days_late") > late_days))


def reviews_without_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current reviews with no log row at all; the warehouse never sees them."""
    inputs = Inputs(spark, source_dir)
    current = latest_by_key(inputs.reviews, "id_review", "arrived_at", ["cid", "batch_date", "arrived_at"])
    log_ids = inputs.logs.select("id_review").where(F.col("id_review").isNotNull())
    missing = current.join(log_ids, "id_review", "left_anti")
    return missing.select("id_review", F.col("cid").alias("user_id"), "batch_date", "arrived_at")


def logs_without_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log ids matching no review, with row count and first/last batch date."""
    inputs = Inputs(spark, source_dir)
    per_id = inputs.logs.where(F.col("id_review").isNotNull()).groupBy("id_review").agg(
        _count().alias("log_rows"), F.min("batch_date").alias("first_batch_date"),
        F.max("batch_date").alias("last_batch_date"))
    review_ids = inputs.reviews.select("id_review").where(F.col("id_review").isNotNull())
    return per_id.join(review_ids, "id_review", "left_anti")


def fact_drop_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched rows per outcome: kept in the fact, or the first missing attribute that drops them."""
    rows = enriched_from_raw(Inputs(spark, source_dir))
    reason = (F.when(F.col("log_date").isNull(), "no_date")
              .when(F.col("device").isNull(), "no_device")
              .when(F.col("location").isNull(), "no_location")
              .when(F.col("os").isNull(), "no_os")
              .when(F.col("browser").isNull(), "no_browser")
              .otherwise("kept"))
    return rows.groupBy(reason.alias("reason")).agg(_count().alias("rows"), _positives().alias("positives"))


def log_quality_by_batch(spark: SparkSession, source_dir: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Per batch date: raw log rows, rejects and field-level problems."""
    rows = extracted_logs(Inputs(spark, source_dir).logs)
    status = F.col("log_status")
    rejected = F.col("id_review").isNull() | status.isin(NULL_LOG, MALFORMED, WRONG_ROOT)
    extracted = status != MALFORMED
    parsed = parse_log_date("log_date")

    def count_if(cond):
        return F.count_if(cond).cast("long")

    return rows.groupBy("batch_date").agg(
        _count().alias("rows"),
        count_if(rejected).alias("rejected"),
        count_if(extracted & F.col("log_date").isNull()).alias("no_date"),
        count_if(extracted & F.col("log_date").isNotNull() & parsed.isNull()).alias("bad_date"),
        count_if(extracted & F.col("device").isNull()).alias("no_device"),
        count_if(extracted & F.col("os").isNotNull() & browser_for_os("os").isNull()).alias("unknown_os"),
        count_if(extracted & parsed.isNotNull() & (F.datediff("batch_date", parsed) > late_days)).alias("late"),
    )


def review_quality_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch date: raw review rows, missing ids/authors, blank texts, repeats, corrections."""
    reviews = Inputs(spark, source_dir).reviews
    # A row is a correction when its id was delivered earlier: compare with the id's first arrival.
    # Only rows with an id take part, counted per arrival, so no text and no hot NULL is shuffled.
    arrivals = reviews.where(F.col("id_review").isNotNull()).groupBy("id_review", "arrived_at", "batch_date").agg(_count().alias("n"))
    by_id = Window.partitionBy("id_review")  # the few deliveries of one review
    later = arrivals.withColumn("first_arrived_at", F.min("arrived_at").over(by_id)).where("arrived_at > first_arrived_at")
    corrections = later.groupBy("batch_date").agg(F.sum("n").cast("long").alias("corrections"))
    per_batch = reviews.groupBy("batch_date").agg(
        _count().alias("rows"),
        F.count_if(F.col("id_review").isNull()).cast("long").alias("null_id"),
        F.count_if(F.col("cid").isNull()).cast("long").alias("null_user"),
        F.count_if(is_blank("review_str")).cast("long").alias("blank_text"))
    # Exact copies are found on a digest of the text, so the text itself is never shuffled.
    fingerprint = reviews.select("batch_date", "id_review", "cid", "arrived_at",
                                 F.sha2(F.col("review_str"), 256).alias("text_digest"),
                                 F.col("review_str").isNull().alias("text_null"))
    distinct_rows = fingerprint.distinct().groupBy("batch_date").agg(_count().alias("distinct_rows"))
    return per_batch.join(distinct_rows, "batch_date").join(corrections, "batch_date", "left").select(
        "batch_date", "rows", "null_id", "null_user", "blank_text",
        (F.col("rows") - F.col("distinct_rows")).alias("repeats"), F.coalesce("corrections", F.lit(0).cast("long")).alias("corrections"))


def rolling_7day_positive_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per location and review date: trailing seven-day reviews, positives and share."""
    daily = fact_rows(Inputs(spark, source_dir)).groupBy("location", "log_date").agg(
        _count().alias("reviews"), _positives().alias("positives"))
    # Pre-aggregated to one row per (location, day): each window partition is one location's calendar.
    trailing = Window.partitionBy("location").orderBy(F.unix_date("log_date")).rangeBetween(-6, 0)
    out = daily.select("location", "log_date",
                       F.sum("reviews").over(trailing).cast("long").alias("reviews_7d"),
                       F.sum("positives").over(trailing).cast("long").alias("positives_7d"))
    return out.withColumn("share_7d", _share("positives_7d", "reviews_7d"))


def location_monthly_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of locations by fact reviews within each month."""
    monthly = fact_rows(Inputs(spark, source_dir)).groupBy("month", "location").agg(_count().alias("reviews"))
    rank = F.dense_rank().over(Window.partitionBy("month").orderBy(F.col("reviews").desc()))
    return monthly.select("month", "location", "reviews", rank.cast("int").alias("rank"))


def review_length_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token-count mean, minimum and maximum of fact reviews per season."""
    from reelhouse.functions.text import token_count

    rows = fact_rows(Inputs(spark, source_dir), {"n_tokens": F.coalesce(token_count("review_str"), F.lit(0))})
    return rows.groupBy("season").agg(
        _count().alias("reviews"), F.avg("n_tokens").cast("double").alias("avg_tokens"),
        F.min("n_tokens").cast("int").alias("min_tokens"), F.max("n_tokens").cast("int").alias("max_tokens"))


def retain_recent_batches(spark: SparkSession, source_dir: str, as_of: str = "2023-12-31",
                          expiration_days: int = 90) -> DataFrame:
    """Raw review rows whose batch has not expired at the clock time."""
    from reelhouse.sources.sinks import retain_partitions

    return retain_partitions(Inputs(spark, source_dir).reviews, "batch_date", expiration_days, as_of)



def device_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each device's fact reviews per month and its share of that month."""
    counts = fact_rows(Inputs(spark, source_dir)).groupBy("month", "device").agg(_count().alias("reviews"))
    whole = F.sum("reviews").over(Window.partitionBy("month"))  # one row per device
    return counts.select("month", "device", "reviews", (F.col("reviews") / whole).cast("double").alias("share"))


def author_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the authors who first reviewed in a month, how many review again in each later month."""
    rows = fact_rows(Inputs(spark, source_dir)).where(F.col("user_id").isNotNull())
    active = rows.select("user_id", "month").distinct()
    # After the distinct, an author has one row per month, however much they write.
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = cohorts.groupBy("cohort_month", since).agg(_count().alias("active"))
    authors = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("authors", authors).select(
        "cohort_month", "months_since", "authors", "active", (F.col("active") / F.col("authors")).cast("double").alias("retention"))


def review_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch date: how many seconds after the start of their log date the logs arrived.

    The percentiles are exact: they come from the counts of each latency.
    """
    logs = stageable(extracted_logs(Inputs(spark, source_dir).logs)).select("batch_date", "arrived_at", parse_log_date("log_date").alias("log_date"))
    seconds = F.unix_seconds("arrived_at") - F.unix_date("log_date").cast("long") * 86400
    counts = logs.where(F.col("log_date").isNotNull()).groupBy("batch_date", seconds.alias("seconds")).agg(_count().alias("n"))
    batch = Window.partitionBy("batch_date")
    counts = counts.withColumn("up_to", F.sum("n").over(batch.orderBy("seconds"))).withColumn("all", F.sum("n").over(batch))
    shares = [F.min(F.when(100 * F.col("up_to") >= p * F.col("all"), F.col("seconds"))).alias(f"p{p}_seconds") for p in (50, 90, 99)]
    return counts.groupBy("batch_date").agg(F.sum("n").alias("logs"), F.min("seconds").alias("min_seconds"), *shares,
                                            F.max("seconds").alias("max_seconds"))
