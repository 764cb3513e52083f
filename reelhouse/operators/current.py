"""Current state of re-delivered records: the latest version per key.

Versions are picked with ``max_by`` inside an aggregate, so partial
aggregation on the map side collapses repeats before anything is shuffled,
and only the kept columns travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: str, values: list[str], versions: bool = False,
                  deliveries: bool = False) -> DataFrame:
    """One row per non-NULL ``key`` holding ``values`` of its row with the greatest ``order``.

    Rows equal in ``key`` and ``order`` must be identical (re-delivered copies),
    which makes the pick deterministic. ``versions`` adds the number of
    distinct ``order`` values, ``deliveries`` the number of rows.
    """
    keyed = df.where(F.col(key).isNotNull())
    payload = [c for c in values if c != order]
    if versions or deliveries:
        # Collapse exact copies first; then one row per key.
        per_version = keyed.groupBy(key, order).agg(
            F.count(F.lit(1)).alias("_copies"),
            *[F.first(c).alias(c) for c in payload],
        )
        aggs = [F.max_by(F.struct(*[F.col(c) for c in payload], F.col(order)), F.col(order)).alias("_latest")]
        if versions:
            aggs.append(F.count(F.lit(1)).alias("versions"))
        if deliveries:
            aggs.append(F.sum("_copies").alias("deliveries"))
        grouped = per_version.groupBy(key).agg(*aggs)
    else:
        grouped = keyed.groupBy(key).agg(
            F.max_by(F.struct(*[F.col(c) for c in payload], F.col(order)), F.col(order)).alias("_latest"))
    extra = [c for c in ("versions", "deliveries") if c in grouped.columns]
    return grouped.select(key, *[F.col(f"_latest.{c}").alias(c) for c in values], *extra)
