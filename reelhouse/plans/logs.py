"""Log job: flatten each XML activity log into the staged fields.

One parse per log yields a status and the raw field texts. Staging keeps the
rows whose log is NULL or well-formed (a foreign root gives NULL fields);
logs that are not well-formed go to quarantine with their raw row. Both land
in one folder in a single pass, partitioned by ``outcome`` and
``batch_date``, so the XML is parsed once and a rerun of a batch replaces
only that batch's folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import parse_log_date
from reelhouse.functions.mapping import browser_for_os
from reelhouse.functions.xml import LOG_FIELDS, MALFORMED, NULL_LOG, WRONG_ROOT, parse_logs, staged_value, xpath_value
from reelhouse.plans.inputs import Inputs
from reelhouse.schemas import LOG_OUTCOMES, STAGED_LOGS
from reelhouse.session import work_dir
from reelhouse.sources.sinks import append_staged, read_staged, staged_dates

STAGED_OUTCOME = "staged"
QUARANTINED_OUTCOME = "quarantined"
FIELDS = list(LOG_FIELDS)


def extracted_logs(logs: DataFrame) -> DataFrame:
    """Every raw row with ``log_status`` and the trimmed fields (NULL unless well-formed)."""
    parsed = parse_logs(logs)
    status = F.col("log_status")
    return parsed.select(
        "id_review", "batch_date", "arrived_at", "log_status",
        *[staged_value(status, F.col(f"raw_{name}")).alias(name) for name in FIELDS],
    )


def keep_parsed(parsed: DataFrame, condition: Column) -> DataFrame:
    """The rows of parsed logs that meet a condition.

    Each row yields zero or one row (an explode of an empty or one-element
    array) instead of passing through a filter: a filter on what the parse found
    would be pushed below the projection that parses the XML and parse it twice.
    """
    keep = F.when(condition, F.array(F.struct(*[F.col(c) for c in parsed.columns])))
    return parsed.select(F.explode(F.coalesce(keep, F.array())).alias("_row")).select("_row.*")


def stageable(extracted: DataFrame) -> DataFrame:
    """Rows that reach staging: NULL or well-formed logs."""
    return keep_parsed(extracted, F.col("log_status") != MALFORMED)


def staged_logs(logs: DataFrame) -> DataFrame:
    """Staged log fields of every NULL or well-formed log, plus batch_date and arrived_at."""
    return stageable(extracted_logs(logs)).select(
        F.col("id_review").alias("log_id"), *FIELDS, "batch_date", "arrived_at")


def log_outcomes(logs: DataFrame) -> DataFrame:
    """Staged and quarantined rows together, told apart by ``outcome``.

    Quarantined rows keep the raw ``log`` text; staged rows keep their fields.
    """
    parsed = parse_logs(logs.withColumn("_raw_log", F.col("log")))
    status = F.col("log_status")
    bad = status == MALFORMED
    return parsed.select(
        F.when(bad, QUARANTINED_OUTCOME).otherwise(STAGED_OUTCOME).alias("outcome"),
        F.col("id_review").alias("log_id"),
        *[F.when(~bad, staged_value(status, F.col(f"raw_{name}"))).alias(name) for name in FIELDS],
        F.when(bad, F.col("_raw_log")).alias("log"),
        "arrived_at",
        "batch_date",
    )


def run_log_job(spark: SparkSession, inputs: Inputs, staging: str, batch_date: str | None = None,
                date_range: tuple[str, str] | None = None) -> None:
    """Stage (or quarantine) logs under their batch_date; the batches present are replaced."""
    rows = inputs.logs
    if batch_date is not None:
        rows = rows.where(F.col("batch_date") == F.lit(batch_date).cast("date"))
    if date_range is not None:
        rows = rows.where(F.col("batch_date").between(F.lit(date_range[0]).cast("date"),
                                                      F.lit(date_range[1]).cast("date")))
    append_staged(log_outcomes(rows), staging, "batch_date", salt_cols=["log_id", "arrived_at"], counted=rows,
                  dates=[batch_date] if batch_date else staged_dates(spark, staging, date_range))


def read_all_log_staging(spark: SparkSession, staging: str) -> DataFrame:
    """Staged and quarantined log rows of a staging folder, told apart by ``outcome``."""
    return read_staged(spark, staging, LOG_OUTCOMES)


def read_log_staging(spark: SparkSession, staging: str, outcome: str = STAGED_OUTCOME) -> DataFrame:
    """Staged (or quarantined) log rows of a staging folder."""
    return read_all_log_staging(spark, staging).where(F.col("outcome") == outcome)


def extract_review_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily log job over the whole table; returns the staged rows read back."""
    staging = work_dir(spark, "log-staging")
    run_log_job(spark, Inputs(spark, source_dir), staging)
    return read_log_staging(spark, staging).select(*[f.name for f in STAGED_LOGS.fields])


def log_quarantine(spark: SparkSession, staging: str) -> DataFrame:
    """Raw rows of the logs that were not well-formed, as the log job quarantined them."""
    return read_log_staging(spark, staging, QUARANTINED_OUTCOME).select(
        F.col("log_id").alias("id_review"), "log", "batch_date", "arrived_at")


def xml_log_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """XPath string values of the five fields: untrimmed, '' when missing, NULL for NULL or broken logs."""
    parsed = parse_logs(Inputs(spark, source_dir).logs)
    status = F.col("log_status")
    return parsed.select(F.col("id_review").alias("log_id"),
                         *[xpath_value(status, F.col(f"raw_{name}")).alias(name) for name in FIELDS])


def log_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw log rows that can never reach the warehouse, with the first reason that applies."""
    parsed = parse_logs(Inputs(spark, source_dir).logs)
    status = F.col("log_status")
    reason = (F.when(F.col("id_review").isNull(), "null_id")
              .when(status == NULL_LOG, "null_log")
              .when(status == MALFORMED, "malformed")
              .when(status == WRONG_ROOT, "wrong_root"))
    return keep_parsed(parsed.select("id_review", "batch_date", "arrived_at", reason.alias("reason")), F.col("reason").isNotNull())


def parse_log_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct staged log-date text with the date it denotes (or NULL) and how many rows carry it."""
    rows = stageable(extracted_logs(Inputs(spark, source_dir).logs)).where(F.col("log_date").isNotNull())
    counted = rows.groupBy(F.col("log_date").alias("log_date_text")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("log_date_text", parse_log_date("log_date_text").alias("log_date"), "rows")


def calendar_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day, month, year and season of every distinct valid log date of the raw logs."""
    from reelhouse.functions.dates import date_parts, season

    rows = stageable(extracted_logs(Inputs(spark, source_dir).logs))
    dates = rows.select(parse_log_date("log_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    return dates.select("date", *date_parts("date"), season("date").alias("season"))


def browser_for_os_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct staged operating system with its browser (or NULL) and row count."""
    rows = stageable(extracted_logs(Inputs(spark, source_dir).logs)).where(F.col("os").isNotNull())
    counted = rows.groupBy("os").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("os", browser_for_os("os").alias("browser"), "rows")


def unknown_os_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operating systems that map to no browser, with row and id counts; their fact rows are lost."""
    rows = stageable(extracted_logs(Inputs(spark, source_dir).logs))
    unknown = rows.where(F.col("os").isNotNull() & browser_for_os("os").isNull())
    return unknown.groupBy("os").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct("id_review").alias("ids"))
