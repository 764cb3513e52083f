"""Schemas of the raw inputs, the staging tables and the declared warehouse.

Raw tables are always read with these explicit schemas (no inference), and
staging is written and read back with the same schema, so a column can never
shift position between the two jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

RAW_REVIEWS = T.StructType([
    T.StructField("id_review", T.LongType()),
    T.StructField("cid", T.LongType()),
    T.StructField("review_str", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("arrived_at", T.TimestampType()),
])

RAW_LOGS = T.StructType([
    T.StructField("id_review", T.LongType()),
    T.StructField("log", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("arrived_at", T.TimestampType()),
])

REVIEW_LABELS = T.StructType([
    T.StructField("id_review", T.LongType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("sentiment", T.IntegerType()),
    T.StructField("labelled_at", T.TimestampType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("lang", T.StringType()),
])

# Staged review fields, in the order the review job writes them.
STAGED_REVIEWS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("positive_review", T.IntegerType()),
    T.StructField("review_id", T.LongType()),
])

# Staged log fields: one shared six-column schema for writing and reading.
STAGED_LOGS = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("log_date", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("phone_number", T.StringType()),
])

# What the log job writes: staged rows with their fields, quarantined ones with their raw text.
LOG_OUTCOMES = T.StructType([
    T.StructField("outcome", T.StringType()),
    *STAGED_LOGS.fields,
    T.StructField("log", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("batch_date", T.DateType()),
])

RAW_TABLES = {
    "movie_reviews": RAW_REVIEWS,
    "review_logs": RAW_LOGS,
    "review_labels": REVIEW_LABELS,
    "stop_words": STOP_WORDS,
}


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str  # "bigint", "date" or "string"
    mode: str = "NULLABLE"  # or "REQUIRED"


def _dim(key: str, value: str) -> tuple[ColumnSpec, ...]:
    return (ColumnSpec(key, "bigint"), ColumnSpec(value, "string"))


# Declared warehouse tables, in write order: dimensions first, the fact last.
WAREHOUSE_TABLES: dict[str, tuple[ColumnSpec, ...]] = {
    "dim_date": (
        ColumnSpec("id_date", "bigint"),
        ColumnSpec("log_date", "date"),
        ColumnSpec("day", "string"),
        ColumnSpec("month", "string"),
        ColumnSpec("year", "string"),
        ColumnSpec("season", "string"),
    ),
    "dim_device": _dim("id_device", "device"),
    "dim_location": _dim("id_location", "location"),
    "dim_os": _dim("id_os", "os"),
    "dim_browser": _dim("id_browser", "browser"),
    "fact_movie_analytics": tuple(
        ColumnSpec(name, "bigint", "REQUIRED")
        for name in ("id_movie_analytics", "id_log_date", "id_location", "id_os", "id_browser", "review_score")
    ),
}
