"""Small column-level operators: projection with renames, casts, distinct values, previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, columns: dict[str, str | Column]) -> DataFrame:
    """Select, rename and reorder: ``{new_name: old_name_or_expression}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(new) for new, src in columns.items()])


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns in place, keeping column order."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of ``columns``; NULL counts as a value."""
    return df.select(*columns).distinct()


def preview(df: DataFrame, n: int = 20, order_by: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows in a total order (the whole row when none is given).

    Spark takes the top ``n`` per partition and merges them, so nothing but
    ``n`` rows per task reaches the final step.
    """
    order = order_by or df.columns
    return df.orderBy(*order).limit(n)
