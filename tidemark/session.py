"""Session helpers: a configured SparkSession and the shared folder for written tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time for TIMESTAMP_NTZ stamps, AQE for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast conversion).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove reliable checkpoint files once their DataFrames are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tidemark",
                  driver_memory: str = "8g", extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, submit with the cluster's own master and shuffle-partition count instead.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Checkpoints and written tables go here. A cluster names this folder in its
    configuration; only when it is unset (a local session, a test) is a fresh local
    folder created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", configured)
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write (layers, raw batches, quarantine, profiles).

    ``tidemark.warehouse.dir`` overrides it; the default lives in the shared folder.
    """
    configured = spark.conf.get("tidemark.warehouse.dir", None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark) + "/tidemark-warehouse"
