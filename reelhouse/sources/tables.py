"""Raw input tables, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.schemas import RAW_TABLES

# Stop words are a fixed lookup list. It is pulled to the driver to become a
# literal set inside the filter expression, so its size is checked first.
MAX_STOP_WORDS = 100_000


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read ``{folder}/{name}.{fmt}`` with the table's declared schema."""
    schema = schema or RAW_TABLES[name]
    return spark.read.schema(schema).format(fmt).load(f"{folder.rstrip('/')}/{name}.{fmt}")


def stop_word_list(stop_words: DataFrame, column: str = "word", limit: int = MAX_STOP_WORDS) -> list[str]:
    """Distinct lower-cased stop words of a bounded lookup table."""
    distinct = stop_words.select(F.lower(F.col(column)).alias("w")).where(F.col("w").isNotNull()).distinct()
    rows = distinct.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"stop-word list exceeds {limit} entries; it is meant to be a small lookup table")
    return sorted(r["w"] for r in rows)
