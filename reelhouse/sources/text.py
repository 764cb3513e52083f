"""Comma-separated text: the format of the raw drops and of headerless staging files.

Reads never infer a schema: the caller passes one, and values are read by
position. Quoting and escaping are set so that commas, quotes and line breaks
inside a value survive a write and a read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.sources.csv_records import read_records

_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _options(header: bool) -> dict[str, str]:
    opts = {k: v for k, v in _CSV_OPTIONS.items() if v is not None}
    opts["header"] = "true" if header else "false"
    return opts


def write_csv_text(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists",
                   partition_by: list[str] | None = None) -> None:
    """Write comma-separated files in parallel (one file per task)."""
    writer = df.write.mode(mode).options(**_options(header))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv_text(spark: SparkSession, path: str, schema: StructType, header: bool = True,
                  multi_line: bool = True) -> DataFrame:
    """Read comma-separated files by position with an explicit schema.

    With ``multi_line``, values may hold line breaks. Large files are split either way.
    """
    opts = _options(header)
    # The writer leaves NULL as an unquoted empty field and writes '' as "".
    # Reading only unquoted empties as NULL keeps the two apart; the marker
    # below is a lone NUL character, which stands for nothing in the data.
    opts["nullValue"] = "\u0000"
    opts["multiLine"] = "true" if multi_line else "false"
    opts["mode"] = "FAILFAST"
    opts["enforceSchema"] = "true"
    if multi_line:
        opts["lineSep"] = "\n"
        parsed = F.from_csv("text", F.lit(schema.toDDL()), opts).alias("record")
        return read_records(spark, path, header).select(parsed).select("record.*")
    return spark.read.schema(schema).options(**opts).csv(path)


def read_raw_csv(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = True,
                 **options: str) -> DataFrame:
    """A headered raw drop. With no schema the types are inferred, which costs an extra pass.

    Jobs pass the table's schema; inference is for exploring a new drop.
    """
    if schema is not None:
        return read_csv_text(spark, path, schema, header=True, multi_line=multi_line)
    opts = _options(header=True)
    opts.update({"inferSchema": "true", "multiLine": "true" if multi_line else "false", "nullValue": "\u0000"})
    opts.update(options)
    return spark.read.options(**opts).csv(path)
