"""Spark session settings and the shared folder for intermediate tables.

Iterative jobs (graph reduction) and streaming queries need a folder that
every executor can reach.  It comes from ``spark.checkpoint.dir``; on a
cluster that setting must point at shared storage.  Only a local-mode
session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Iterative jobs checkpoint every round; let Spark remove the files of
    # checkpoints nothing refers to any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "provflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Root folder for intermediate tables, checkpoints and stream state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="provflow-")
        sc.setCheckpointDir(local)
        return local
    raise ValueError("set spark.checkpoint.dir to a folder on shared storage")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    root = shared_dir(spark)
    return f"{root.rstrip('/')}/provflow/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable target folder."""
    shared_dir(spark)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table to a new folder ``path`` and return it as stored.

    Ends the plan like a checkpoint, but columns are compressed and read singly, and
    the caller can remove the folder as soon as nothing refers to it.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate tables that the caller itself has written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def shuffle_partitions(spark: SparkSession) -> int:
    """Number of partitions the session uses for shuffles."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
