"""The raw tables of one source folder, read lazily with explicit schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelhouse.schemas import RAW_LOGS, RAW_REVIEWS
from reelhouse.session import work_dir
from reelhouse.sources.tables import read_table, stop_word_list
from reelhouse.sources.text import read_raw_csv


class Inputs:
    """``movie_reviews``, ``review_logs``, ``review_labels`` and ``stop_words`` of a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.folder, "movie_reviews")

    @cached_property
    def logs(self) -> DataFrame:
        return read_table(self.spark, self.folder, "review_logs")

    @cached_property
    def labels(self) -> DataFrame:
        return read_table(self.spark, self.folder, "review_labels")

    @cached_property
    def stop_words(self) -> DataFrame:
        return read_table(self.spark, self.folder, "stop_words")

    @cached_property
    def stop_list(self) -> list[str]:
        return stop_word_list(self.stop_words)


class CsvInputs(Inputs):
    """Reviews and logs from headered comma-separated drops, the lookup tables from ``folder``.

    Text is slow to read and its records have to be found first, so each drop is parsed
    once and kept as Parquet for the several passes that a job makes.
    """

    def __init__(self, spark: SparkSession, folder: str, drops: str):
        super().__init__(spark, folder)
        self.drops = drops

    def _parsed(self, name: str, schema: StructType) -> DataFrame:
        path = work_dir(self.spark, f"parsed-{name}")
        read_raw_csv(self.spark, f"{self.drops}/{name}.csv", schema).write.parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    @cached_property
    def reviews(self) -> DataFrame:
        return self._parsed("movie_reviews", RAW_REVIEWS)

    @cached_property
    def logs(self) -> DataFrame:
        return self._parsed("review_logs", RAW_LOGS)
