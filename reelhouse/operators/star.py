"""Star schema: dimensions with dense surrogate keys and the fact that refers to them.

Dimension keys number the distinct members 0, 1, 2, ... in ascending value
order with NULL first, so the same input gives the same keys however it is
partitioned. Fact rows resolve their keys by joining each dimension on its
value column (dimensions are bounded lookups and are broadcast after a size
check). A NULL attribute in any resolved column drops the fact row, as does
a NULL device, whose key is not kept by default.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import date_parts, season
from reelhouse.operators.keys import dense_keys, index_rows, lookup


@dataclass(frozen=True)
class Dimension:
    name: str
    value: str  # attribute column of the enriched rows
    key: str  # surrogate key column


DIMENSIONS = (
    Dimension("dim_date", "log_date", "id_date"),
    Dimension("dim_device", "device", "id_device"),
    Dimension("dim_location", "location", "id_location"),
    Dimension("dim_os", "os", "id_os"),
    Dimension("dim_browser", "browser", "id_browser"),
)
FACT_ATTRIBUTES = ("log_date", "device", "location", "os", "browser")


def build_dimension(enriched: DataFrame, value: str, key: str) -> DataFrame:
    """Distinct values of ``value`` (NULL included) with a dense key."""
    return dense_keys(enriched, [value], key)


def build_dim_date(enriched: DataFrame, column: str = "log_date") -> DataFrame:
    """Observed dates (NULL included), keyed in date order, with parts and season.

    The distinct dates are taken first, so parts are derived once per date.
    """
    keyed = dense_keys(enriched, [column], "id_date")
    return keyed.select("id_date", F.col(column).alias("date"), *date_parts(column), season(column).alias("season"))


def build_dimensions(enriched: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions of the enriched rows, dim_date in computed form."""
    dims = {"dim_date": build_dim_date(enriched)}
    for dim in DIMENSIONS[1:]:
        dims[dim.name] = build_dimension(enriched, dim.value, dim.key)
    return dims


def complete_rows(enriched: DataFrame) -> DataFrame:
    """Enriched rows whose five attributes are all present."""
    cond = None
    for c in FACT_ATTRIBUTES:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return enriched.where(cond)


def resolve_keys(rows: DataFrame, dims: dict[str, DataFrame], include_device: bool = False) -> DataFrame:
    """Swap each attribute for its dimension key (inner joins on the value columns)."""
    out = rows
    date_dim = dims["dim_date"].select("id_date", F.col("date").alias("log_date"))
    out = lookup(out, date_dim, "log_date")
    for dim in DIMENSIONS[1:]:
        if dim.value == "device" and not include_device:
            continue
        out = lookup(out, dims[dim.name], dim.value)
    return out


def build_fact(enriched: DataFrame, dims: dict[str, DataFrame], include_device: bool = False) -> DataFrame:
    """One row per complete enriched row: its keys and the 0/1 score, numbered by review_id."""
    keyed = resolve_keys(complete_rows(enriched), dims, include_device)
    key_cols = ["id_date", "id_location", "id_os", "id_browser"] + (["id_device"] if include_device else [])
    slim = keyed.select("review_id", *key_cols, F.col("positive_review").cast("long").alias("review_score"))
    numbered = index_rows(slim, ["review_id"], "id_movie_analytics")
    device = [F.col("id_device")] if include_device else []
    return numbered.select(
        "id_movie_analytics",
        F.col("id_date").alias("id_log_date"),
        "id_location",
        "id_os",
        "id_browser",
        *device,
        "review_score",
    )
