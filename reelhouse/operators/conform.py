"""Declared table schemas: conversion, and checks before anything is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.schemas import ColumnSpec


def conform_to_schema(df: DataFrame, specs: tuple[ColumnSpec, ...], renames: dict[str, str] | None = None) -> DataFrame:
    """Rename, cast and reorder ``df`` into the declared columns, dropping others."""
    renames = renames or {}
    source = {renames.get(s.name, s.name): s for s in specs}
    missing = [name for name in source if name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the declared schema: {missing}")
    return df.select(*[F.col(src).cast(spec.type).alias(spec.name) for src, spec in source.items()])


_VALIDATION = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("declared_type", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("null_count", T.LongType()),
    T.StructField("ok", T.BooleanType()),
])


def validate_table(table_name: str, df: DataFrame, specs: tuple[ColumnSpec, ...]) -> DataFrame:
    """One row per declared column: its NULL count, and ok unless a REQUIRED column has NULLs.

    All NULL counts of a table come from one aggregation pass. A column whose
    type differs from the declaration fails as well.
    """
    counts = df.agg(*[F.count_if(F.col(s.name).isNull()).alias(s.name) for s in specs])
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for s in specs:
        type_ok = actual.get(s.name) == s.type
        nulls = F.col(s.name).cast("long")
        ok = F.lit(type_ok) & ((F.lit(s.mode) != "REQUIRED") | (nulls == 0))
        rows.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(s.name).alias("column_name"),
                             F.lit(s.type).alias("declared_type"), F.lit(s.mode).alias("mode"),
                             nulls.alias("null_count"), ok.alias("ok")))
    return counts.select(F.explode(F.array(*rows)).alias("v")).select("v.*")


def validate_tables(spark: SparkSession, tables: dict[str, DataFrame],
                    specs: dict[str, tuple[ColumnSpec, ...]]) -> DataFrame:
    """Validation rows (one per declared column) of every declared table."""
    out = spark.createDataFrame([], _VALIDATION)
    for name, columns in specs.items():
        out = out.unionByName(validate_table(name, tables[name], columns))
    return out


def check_tables(spark: SparkSession, tables: dict[str, DataFrame],
                 specs: dict[str, tuple[ColumnSpec, ...]]) -> None:
    """Raise before any write if a table breaks its declaration.

    The result has one row per declared column, so collecting it is bounded.
    """
    failures = validate_tables(spark, tables, specs).where(~F.col("ok")).collect()
    if failures:
        detail = ", ".join(f"{r.table_name}.{r.column_name} ({r.null_count} NULLs)" for r in failures)
        raise ValueError(f"declared schema check failed: {detail}")
