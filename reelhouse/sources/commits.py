"""Versions of stored tables: readers see all of a change or nothing of it.

Data files are written first, under folders of their own that nothing refers to yet.
The change takes effect when a list of folders is added to the log of versions, which
is one file and so appears at once. Readers take the newest list. A job that fails
before that leaves only unused files behind.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CommitLog:
    """Numbered lists of rows under one folder. One job at a time may add to a log."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, f"version long, {schema}"

    def all(self) -> DataFrame:
        """The rows of every version; none before the first."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)

    def newest(self) -> tuple[int, list]:
        """The number of the newest version and its rows; 0 and none before the first."""
        rows = self.all()
        version = rows.agg(F.max("version")).first()[0]
        return (version, rows.where(F.col("version") == version).collect()) if version else (0, [])

    def add(self, version: int, rows: list[tuple]) -> None:
        """Adds a version in one file."""
        lines = self.spark.createDataFrame([(version, *row) for row in rows], self.schema)
        lines.coalesce(1).write.mode("append").parquet(self.path)
