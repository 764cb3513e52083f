"""Readers and writers: raw tables, CSV text, staging and warehouse sinks."""

from reelhouse.sources.sinks import (
    append_staged,
    overwrite_table,
    read_staged,
    retain_partitions,
    write_clustered,
    write_partitioned,
)
from reelhouse.sources.tables import read_table, stop_word_list
from reelhouse.sources.text import read_csv_text, write_csv_text

__all__ = [
    "append_staged", "overwrite_table", "read_csv_text", "read_staged", "read_table",
    "retain_partitions", "stop_word_list", "write_clustered", "write_csv_text", "write_partitioned",
]
