"""Where and in how many parts streams keep their state."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STORE = "spark.sql.streaming.stateStore"
_PARTITIONS = "spark.sql.shuffle.partitions"


def start_stateful(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state lies in RocksDB, in at most one part per task slot.

    Every micro-batch opens and commits each part, however little is in it, so parts
    beyond the task slots only cost time. RocksDB keeps the state on disk, so that it may
    outgrow memory. A stream holds on to the settings of its first start; the session
    has its own back once the stream runs.
    """
    parts = min(int(spark.conf.get(_PARTITIONS)), spark.sparkContext.defaultParallelism)
    settings = {
        _PARTITIONS: str(parts),
        f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
