"""Session helpers: a configured builder and the shared work folder.

Jobs that must cut lineage or write intermediate tables put them under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting points at
shared storage; it is only filled in here when the session has none (local
runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Spark holds a row group in memory to write it and to read it, and by default looks at its size only after 100 rows.
SMALL_GROUPS = {"compression": "zstd", "parquet.block.size": 32 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "reelhouse", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are written for (AQE, UTC, ANSI)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up when it is missing.

    The cluster's ``spark.checkpoint.dir`` wins. Only when nothing is set (a
    local session) is a fresh local folder taken, so ``DataFrame.checkpoint``
    and work tables always have a home.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="reelhouse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/reelhouse-work/{purpose}-{uuid.uuid4().hex}"


class WorkTables:
    """Tables that a job writes on the way to its result, each in a new folder of the shared work folder.

    A job drops each table after its last use, and Spark removes the shuffle files of a
    table once it is written. So a long job takes the disk of its largest step, not
    that of all steps together.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        """The rows written to a new table and read back."""
        path, before = work_dir(self.spark, name), self.spark.conf.get(_DROP_SHUFFLES, None)
        self.spark.conf.set(_DROP_SHUFFLES, "true")
        try:
            rows.write.options(**SMALL_GROUPS).parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(_DROP_SHUFFLES)
            else:
                self.spark.conf.set(_DROP_SHUFFLES, before)
        self.paths[name] = path
        return self.spark.read.parquet(path)

    def drop(self, *names: str) -> None:
        """Removes tables that this object has stored; no later query may read them."""
        context = self.spark.sparkContext
        for name in names:
            path = context._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

    def drop_all_but(self, *names: str) -> None:
        self.drop(*[name for name in self.paths if name not in names])
