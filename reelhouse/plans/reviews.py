"""Review job: tokenise, drop stop words and flag the sentiment keyword.

The score is 1 when the review's words contain the keyword exactly. Removing
stop words never changes that test unless the keyword is itself a stop word,
so the job tests the tokens directly with one anchored regular expression
instead of materialising token arrays; ``prepare_text`` builds the arrays
for the queries that need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import (
    has_keyword,
    mentions_keyword,
    normalise_stop_words,
    remove_stop_words as drop_stop_words,
    to_flag,
    token_count,
    tokenize,
)
from reelhouse.plans.inputs import Inputs
from reelhouse.session import work_dir
from reelhouse.sources.sinks import append_staged, staged_dates
from reelhouse.schemas import STAGED_REVIEWS

KEYWORD = "good"
SENTIMENT_KEYWORDS = ("good", "great", "bad", "boring")


def positive_flag(text: str, stop_words: list[str], keyword: str = KEYWORD):
    """The 0/1 keyword score of a text column."""
    stops = set(normalise_stop_words(stop_words))
    if keyword.lower() not in stops and keyword == keyword.lower() and keyword.strip() == keyword \
            and not any(ch in keyword for ch in " \t\n\x0b\f\r"):
        return to_flag(mentions_keyword(text, keyword))
    return to_flag(has_keyword(drop_stop_words(tokenize(text), stop_words), keyword))


def with_score(reviews: DataFrame, stop_words: list[str], keyword: str = KEYWORD) -> DataFrame:
    """Raw review rows plus ``positive_review``."""
    return reviews.withColumn("positive_review", positive_flag("review_str", stop_words, keyword))


def staged_reviews(reviews: DataFrame, stop_words: list[str], keyword: str = KEYWORD,
                   extras: dict | None = None) -> DataFrame:
    """The staged fields of every raw row (repeats kept), plus batch_date and arrived_at."""
    extras = extras or {}
    return with_score(reviews, stop_words, keyword).select(
        F.col("cid").alias("user_id"),
        F.col("positive_review").cast("int"),
        F.col("id_review").alias("review_id"),
        "batch_date",
        "arrived_at",
        *[expr.alias(name) for name, expr in extras.items()],
    )


def prepare_text(reviews: DataFrame, stop_words: list[str], column: str = "review_str") -> DataFrame:
    """Add ``tokens`` and ``words`` (tokens without stop words, order and repeats kept)."""
    return (reviews.withColumn("tokens", tokenize(column))
            .withColumn("words", drop_stop_words(F.col("tokens"), stop_words)))


def run_review_job(spark: SparkSession, inputs: Inputs, staging: str, batch_date: str | None = None,
                   date_range: tuple[str, str] | None = None) -> None:
    """Stage the scored reviews under their batch_date partitions (a rerun replaces its own)."""
    rows = inputs.reviews
    if batch_date is not None:
        rows = rows.where(F.col("batch_date") == F.lit(batch_date).cast("date"))
    if date_range is not None:
        rows = rows.where(F.col("batch_date").between(F.lit(date_range[0]).cast("date"),
                                                      F.lit(date_range[1]).cast("date")))
    append_staged(staged_reviews(rows, inputs.stop_list), staging, salt_cols=["review_id", "arrived_at"], counted=rows,
                  dates=[batch_date] if batch_date else staged_dates(spark, staging, date_range))


STAGED_REVIEW_SCHEMA = "user_id bigint, positive_review int, review_id bigint, arrived_at timestamp, batch_date date"


def read_review_staging(spark: SparkSession, staging: str) -> DataFrame:
    """Staged review rows of a staging folder, read with the staging schema."""
    return spark.read.schema(STAGED_REVIEW_SCHEMA).parquet(staging)


def score_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily review job over the whole table; returns the staged rows read back."""
    inputs = Inputs(spark, source_dir)
    staging = work_dir(spark, "review-staging")
    run_review_job(spark, inputs, staging)
    return read_review_staging(spark, staging).select(*[f.name for f in STAGED_REVIEWS.fields])


def tokenize_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens and token count of every raw review row."""
    reviews = Inputs(spark, source_dir).reviews
    return reviews.select(F.col("id_review").alias("review_id"), tokenize("review_str").alias("tokens"),
                          token_count("review_str").alias("n_tokens"))


def remove_stop_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens and stop-word-free words of every raw review row."""
    inputs = Inputs(spark, source_dir)
    prepared = prepare_text(inputs.reviews, inputs.stop_list)
    return prepared.select(F.col("id_review").alias("review_id"), "tokens", "words")


def keyword_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact membership of the sentiment keywords among each review's words, and the score."""
    inputs = Inputs(spark, source_dir)
    prepared = prepare_text(inputs.reviews, inputs.stop_list)
    flags = [F.coalesce(has_keyword("words", k), F.lit(False)).alias(f"has_{k}") for k in SENTIMENT_KEYWORDS]
    return prepared.select(F.col("id_review").alias("review_id"), *flags).withColumn(
        "positive_review", to_flag(F.col("has_good")))
