"""Warehouse job: five dimensions and the fact from the enriched rows.

The enriched rows are materialised once (checkpoint) and every table is
derived from that copy, so dimension keys and the fact's references come
from the same data. All tables are checked against their declarations before
the first write; the dimensions are then written, the fact last. The six
writes are not atomic as a group: a failure between them leaves earlier
tables replaced, and rerunning the job repairs that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.conform import check_tables, conform_to_schema, validate_tables
from reelhouse.operators.star import build_dim_date, build_dimension, build_dimensions, build_fact, complete_rows
from reelhouse.plans.enrich import enriched_from_raw
from reelhouse.plans.inputs import Inputs
from reelhouse.schemas import WAREHOUSE_TABLES
from reelhouse.session import work_dir
from reelhouse.sources.sinks import overwrite_table

PREVIEW_ROWS = 20


def conform_dim_date_frame(dim_date: DataFrame) -> DataFrame:
    """Declared form: ``date`` renamed ``log_date`` and the parts as unpadded text."""
    return conform_to_schema(dim_date, WAREHOUSE_TABLES["dim_date"], renames={"log_date": "date"})


def star_tables(enriched: DataFrame, include_device: bool = False) -> dict[str, DataFrame]:
    """The five dimensions (dim_date in computed form) and the fact."""
    dims = build_dimensions(enriched)
    tables = dict(dims)
    tables["fact_movie_analytics"] = build_fact(enriched, dims, include_device)
    return tables


def declared_tables(enriched: DataFrame) -> dict[str, DataFrame]:
    """The six warehouse tables in their declared form."""
    tables = star_tables(enriched)
    tables["dim_date"] = conform_dim_date_frame(tables["dim_date"])
    return tables


def write_warehouse(spark: SparkSession, tables: dict[str, DataFrame], target: str, fmt: str = "parquet",
                    **options: str) -> DataFrame:
    """Check, then replace the six tables (dimensions first); return their written row counts."""
    check_tables(spark, tables, WAREHOUSE_TABLES)
    for name in WAREHOUSE_TABLES:
        overwrite_table(tables[name], f"{target}/{name}", fmt, **options)
    return warehouse_counts(spark, target, fmt)


def save_named_tables(spark: SparkSession, tables: dict[str, DataFrame], dataset: str, fmt: str = "parquet") -> None:
    """Check, then replace the six tables ``dataset.name`` in the catalog, dimensions first."""
    check_tables(spark, tables, WAREHOUSE_TABLES)
    for name in WAREHOUSE_TABLES:
        tables[name].write.format(fmt).mode("overwrite").saveAsTable(f"{dataset}.{name}")


def readable_fact(spark: SparkSession, dataset: str) -> DataFrame:
    """The fact of a dataset, with the values its keys stand for."""
    rows = spark.table(f"{dataset}.fact_movie_analytics")
    dates = spark.table(f"{dataset}.dim_date").select(F.col("id_date").alias("id_log_date"), "log_date", "season")
    rows = rows.join(dates, "id_log_date")
    for value in ("location", "os", "browser"):
        rows = rows.join(spark.table(f"{dataset}.dim_{value}"), f"id_{value}")
    return rows.select("id_movie_analytics", "log_date", "season", "location", "os", "browser", "review_score")


def warehouse_counts(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Row count of each written warehouse table."""
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    out = spark.createDataFrame([], schema)
    for name in WAREHOUSE_TABLES:
        written = spark.read.format(fmt).load(f"{target}/{name}")
        out = out.unionByName(written.agg(F.count(F.lit(1)).alias("row_count"))
                              .select(F.lit(name).alias("table_name"), "row_count"))
    return out


def materialised_enriched(inputs: Inputs) -> DataFrame:
    """Enriched rows computed once and checkpointed for reuse."""
    return enriched_from_raw(inputs).checkpoint(eager=True)


def build_warehouse_at(spark: SparkSession, enriched: DataFrame, target: str) -> DataFrame:
    """Build and write the warehouse from enriched rows into ``target``."""
    return write_warehouse(spark, declared_tables(enriched), target)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all six tables from the raw inputs into a fresh warehouse folder."""
    target = work_dir(spark, "warehouse")
    return build_warehouse_at(spark, materialised_enriched(Inputs(spark, source_dir)), target)


def validate_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared-schema check of the six warehouse tables: NULL counts and verdict per column."""
    tables = declared_tables(materialised_enriched(Inputs(spark, source_dir)))
    return validate_tables(spark, tables, WAREHOUSE_TABLES)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension of the enriched rows."""
    return build_dim_date(enriched_from_raw(Inputs(spark, source_dir)))


def conform_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension in its declared form."""
    return conform_dim_date_frame(dim_date(spark, source_dir))


def _dimension(spark: SparkSession, source_dir: str, value: str) -> DataFrame:
    return build_dimension(enriched_from_raw(Inputs(spark, source_dir)), value, f"id_{value}")


def dim_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Device dimension of the enriched rows."""
    return _dimension(spark, source_dir, "device")


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension of the enriched rows."""
    return _dimension(spark, source_dir, "location")


def dim_os(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operating-system dimension of the enriched rows."""
    return _dimension(spark, source_dir, "os")


def dim_browser(spark: SparkSession, source_dir: str) -> DataFrame:
    """Browser dimension of the enriched rows."""
    return _dimension(spark, source_dir, "browser")


def fact_movie_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table: dimension keys and score of every complete enriched row."""
    return star_tables(materialised_enriched(Inputs(spark, source_dir)))["fact_movie_analytics"]


def fact_with_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table with the device key kept."""
    return star_tables(materialised_enriched(Inputs(spark, source_dir)), include_device=True)["fact_movie_analytics"]


def preview_fact(spark: SparkSession, source_dir: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The fact rows with the ``rows`` smallest keys (the console preview as a table)."""
    enriched = materialised_enriched(Inputs(spark, source_dir))
    # Keys follow the review ids, so only the first rows need one.
    first = complete_rows(enriched).orderBy("review_id").limit(rows)
    return build_fact(first, build_dimensions(enriched))


def unreferenced_members(tables: dict[str, DataFrame]) -> DataFrame:
    """Dimension members no fact row points to (NULL members, unknown systems, ...).

    ``tables`` must hold the fact with its device key. Each dimension is
    anti-joined with the distinct keys the fact uses; both sides are
    dimension-sized after the fact's keys are de-duplicated.
    """
    fact = tables["fact_movie_analytics"]
    parts = []
    for name, key, value, fact_key in (("dim_date", "id_date", "date", "id_log_date"),
                                       ("dim_device", "id_device", "device", "id_device"),
                                       ("dim_location", "id_location", "location", "id_location"),
                                       ("dim_os", "id_os", "os", "id_os"),
                                       ("dim_browser", "id_browser", "browser", "id_browser")):
        used = fact.select(F.col(fact_key).alias(key)).distinct()
        orphans = tables[name].join(used, key, "left_anti")
        parts.append(orphans.select(F.lit(name).alias("dimension"), F.col(key).alias("member_key"),
                                    F.col(value).cast("string").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def unreferenced_dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of each dimension that no fact row refers to, with their keys."""
    return unreferenced_members(star_tables(materialised_enriched(Inputs(spark, source_dir)), include_device=True))
