"""Parallelism for CPU-heavy row work on inputs with few splits."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread a batch input that has fewer partitions than the cluster has task slots.

    Per-row parsing of a small input held in one or two large row groups
    would otherwise run on one or two cores. A large input already has many
    splits and is returned unchanged, so nothing is shuffled at scale.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)
