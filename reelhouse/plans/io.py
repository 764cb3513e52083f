"""Round trips through the file formats the pipeline reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.inputs import Inputs
from reelhouse.plans.logs import staged_logs
from reelhouse.plans.warehouse import fact_movie_analytics
from reelhouse.schemas import RAW_REVIEWS, STAGED_LOGS
from reelhouse.session import work_dir
from reelhouse.sources.sinks import write_clustered, write_interleaved, write_partitioned
from reelhouse.sources.text import read_csv_text, write_csv_text


def raw_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw reviews written as headered CSV and read back by explicit schema."""
    target = work_dir(spark, "raw-csv")
    write_csv_text(Inputs(spark, source_dir).reviews, target, header=True)
    return read_csv_text(spark, target, RAW_REVIEWS, header=True)


def staged_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged log fields written as headerless CSV and read back by position with the same schema."""
    target = work_dir(spark, "staged-csv")
    rows = staged_logs(Inputs(spark, source_dir).logs).select(*[f.name for f in STAGED_LOGS.fields])
    write_csv_text(rows, target, header=False)
    return read_csv_text(spark, target, STAGED_LOGS, header=False)


def write_enriched_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched rows in one folder per month of log date (undated rows in their own folder)."""
    from reelhouse.plans.enrich import enriched_from_raw

    target = work_dir(spark, "enriched-by-month")
    rows = enriched_from_raw(Inputs(spark, source_dir))
    write_partitioned(rows, target, "log_date", "month", column="log_month")
    back = spark.read.schema("review_id bigint, user_id bigint, log_date date, location string, device string, "
                             "os string, browser string, positive_review int, log_month date").parquet(target)
    return back


def write_fact_clustered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact written range-clustered on (id_location, id_os) and read back."""
    target = work_dir(spark, "fact-clustered")
    fact = fact_movie_analytics(spark, source_dir)
    write_clustered(fact, target, ["id_location", "id_os"])
    return spark.read.schema(fact.schema).parquet(target)


def write_fact_interleaved(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact written so that a filter on its date, location or system alone skips files, and read back."""
    target = work_dir(spark, "fact-interleaved")
    fact = fact_movie_analytics(spark, source_dir).checkpoint(eager=True)
    write_interleaved(fact, target, ["id_log_date", "id_location", "id_os"])
    return spark.read.schema(fact.schema).parquet(target)
