"""Staging and warehouse sinks.

Staging is partitioned by ``batch_date``: a daily run replaces only its own
partition (dynamic partition overwrite), so a rerun changes nothing and
reading the folder is the union of all runs. Warehouse tables are replaced
whole. Writes run in parallel; nothing is coalesced to one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.operators.keys import lookup
from reelhouse.session import checkpoint_dir

# Rows per written file before a partition value is split over several files.
TARGET_ROWS_PER_FILE = 2_000_000


def spread_by_partition(df: DataFrame, partition_cols: list[str], salt_cols: list[str],
                        target_rows: int = TARGET_ROWS_PER_FILE, counted: DataFrame | None = None) -> DataFrame:
    """Repartition so each partition value is written by ceil(rows / target_rows) tasks.

    Rows are counted per partition value first (a pruned, map-side-combined
    aggregate). Values above the target are looked up in that small table and get a
    salt from a hash of ``salt_cols``, so a hot value is split into target-sized files
    while small values stay one file each; tasks then write in parallel.
    ``counted`` may give rows with the same counts that are cheaper to read.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    value = F.to_json(F.struct(*partition_cols)).alias("_value")
    counts = (df if counted is None else counted).groupBy(*partition_cols).count().where(F.col("count") > target_rows)
    large = counts.select(value, F.ceil(F.col("count") / target_rows).alias("_files")).checkpoint(eager=True)
    files = large.agg(F.sum("_files")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")), files)
    if not files:
        return df.repartition(tasks, *partition_cols)
    salt = F.pmod(F.xxhash64(*salt_cols), F.coalesce("_files", F.lit(1)))
    return lookup(df.withColumn("_value", value), large, "_value", "left").repartition(tasks, *partition_cols, salt).select(df.columns)


def staged_dates(spark: SparkSession, path: str, date_range: tuple[str, str] | None = None,
                 column: str = "batch_date") -> list[dt.date]:
    """The dates that a staging folder holds rows of, within an inclusive range if one is given."""
    try:
        staged = spark.read.schema(f"{column} date").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    rows = staged.where(F.col(column).isNotNull())
    if date_range is not None:
        rows = rows.where(F.col(column).between(*[F.lit(d).cast("date") for d in date_range]))
    return [r[0] for r in rows.distinct().collect()]


def append_staged(df: DataFrame, path: str, partition_by: str | list[str] = "batch_date",
                  replace_partitions: bool = True, fmt: str = "parquet", salt_cols: list[str] | None = None,
                  target_rows: int = TARGET_ROWS_PER_FILE, counted: DataFrame | None = None,
                  dates: Sequence[dt.date | str] = ()) -> None:
    """Write rows under their partition folders.

    With ``replace_partitions`` (the default) the partitions present in ``df``
    are replaced and all others are left alone, which makes a rerun of a batch
    idempotent. Without it, rows are appended. ``dates`` names partitions of a
    single column to replace even if ``df`` has no row for them.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    salt_cols = salt_cols or [c for c in df.columns if c not in cols][:2]
    spread = spread_by_partition(df, cols, salt_cols, target_rows, counted)
    writer = spread.write.format(fmt).partitionBy(*cols)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.save(path)
    if dates:
        found = (df if counted is None else counted).where(F.col(cols[0]).cast("string").isin([str(d) for d in dates]))
        present = {str(r[0]) for r in found.select(cols[0]).distinct().collect()}
        for date in {str(d) for d in dates} - present:
            df.limit(0).drop(*cols).write.format(fmt).mode("overwrite").save(f"{path}/{cols[0]}={date}")


def read_staged(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                partition_filter: Column | None = None) -> DataFrame:
    """Read a staging folder with a fixed schema; the filter prunes partitions."""
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.where(partition_filter) if partition_filter is not None else df


def overwrite_table(df: DataFrame, target: str, fmt: str = "parquet", **options: str) -> None:
    """Replace a warehouse table. Format and options pass through to the writer."""
    df.write.format(fmt).options(**options).mode("overwrite").save(target)


def write_partitioned(df: DataFrame, target: str, field: str, granularity: str = "month",
                      column: str | None = None, fmt: str = "parquet") -> None:
    """Time-partitioned table: one folder per period of ``field``; NULL gets its own folder."""
    column = column or f"{field}_{granularity}"
    period = F.trunc(F.col(field), granularity) if granularity in ("month", "year", "week", "quarter") \
        else F.date_trunc(granularity, F.col(field)).cast("date")
    (spread_by_partition(df.withColumn(column, period), [column], df.columns)
       .write.format(fmt).mode("overwrite").partitionBy(column).save(target))


def write_clustered(df: DataFrame, target: str, columns: list[str], fmt: str = "parquet",
                    num_files: int | None = None) -> None:
    """Cluster by ``columns``: each file holds one contiguous range, sorted inside.

    Range partitioning gives non-overlapping key ranges per task and the sort
    within each partition orders the file, so Parquet min/max statistics skip
    files on those keys.
    """
    parts = num_files or df.sparkSession.sparkContext.defaultParallelism
    clustered = df.repartitionByRange(parts, *columns).sortWithinPartitions(*columns)
    clustered.write.format(fmt).mode("overwrite").option("maxRecordsPerFile", 0).save(target)


def interleaved(df: DataFrame, columns: list[str], bits: int = 6) -> Column:
    """A number that is close for rows close in every one of the numeric or date ``columns``.

    Each column is cut into up to ``2 ** bits`` ranges of about as many rows, and the bits of the
    range numbers are dealt in turn (a Z-order). NULL lies in the first range.
    """
    numbers = [F.unix_date(c) if df.schema[c].dataType.simpleString() == "date" else F.col(c) for c in columns]
    as_double = df.select(*[n.cast("double").alias(c) for n, c in zip(numbers, columns)])
    steps = [k / 2 ** bits for k in range(1, 2 ** bits)]
    order = F.lit(0).cast("long")
    for at, (number, cuts) in enumerate(zip(numbers, as_double.approxQuantile(columns, steps, 2.0 ** -bits / 4))):
        edges = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<double>")
        place = F.size(F.filter(edges, lambda edge: edge <= number.cast("double")))
        for bit in range(bits):
            order += F.shiftleft(F.shiftright(place, bit).bitwiseAND(1).cast("long"), bit * len(columns) + at)
    return order


def write_interleaved(df: DataFrame, target: str, columns: list[str], fmt: str = "parquet", num_files: int | None = None) -> None:
    """Cluster by all ``columns`` alike, so that a filter on any one of them skips files.

    Unlike ``write_clustered``, which serves filters on its first column best. Rows with equal
    values may be spread over several files, so a frequent value never fills a single task.
    """
    parts = num_files or df.sparkSession.sparkContext.defaultParallelism
    ordered = df.withColumn("_order", interleaved(df, columns))
    spread = ordered.repartitionByRange(parts, "_order", *columns, F.xxhash64(*df.columns)).sortWithinPartitions("_order", *columns)
    spread.drop("_order").write.format(fmt).mode("overwrite").option("maxRecordsPerFile", 0).save(target)


def retain_partitions(df: DataFrame, field: str, expiration_days: int, as_of: dt.date | str) -> DataFrame:
    """Keep rows whose period has not expired at ``as_of``.

    A period expires when ``field + expiration_days`` is on or before the
    clock, so the filter is ``field > as_of - expiration_days``; on a
    partition column it prunes folders.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    cutoff = as_of - dt.timedelta(days=expiration_days)
    return df.where(F.col(field) > F.lit(cutoff))
