"""Written tables: layer tables rebuilt in full, and append-only tables made of load batches.

A layer table (staged, features, check results) is written as a whole on each build, into a
folder of its own; a row in the list of versions then makes it the current one. Results of
earlier builds stay readable, and a build that fails changes nothing.
An append-only table (raw loans, quarantined lines) is a folder of ``batch=<id>``
partitions; writing a batch overwrites only that partition, so replaying a batch with the
same id (a retried task, a restarted stream) never duplicates rows.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.session import warehouse_dir

BATCH_COLUMN = "batch"


class TableStore:
    """Tables under one root folder, addressed as ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_dir(spark)).rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # -- layer tables -------------------------------------------------------------------
    def publish(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new version of table ``layer.name`` from ``df`` and return a scan of it.

        Reading the written table back cuts the lineage: later steps start from the files,
        not from a re-run of the plan that made them.
        """
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        folder = f"{self.path(layer, name)}/{version}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        (self.spark.createDataFrame([(version,)], "version string").coalesce(1)
         .write.mode("append").parquet(f"{self.path(layer, name)}/versions"))
        return self.spark.read.parquet(folder)

    def read(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame:
        """The current version of a layer table."""
        reader = self.spark.read
        current = reader.parquet(f"{self.path(layer, name)}/versions").agg(F.max("version")).first()[0]
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.path(layer, name)}/{current}")

    # -- append-only tables -------------------------------------------------------------
    @staticmethod
    def new_batch_id() -> str:
        return uuid.uuid4().hex

    def write_batch(self, df: DataFrame, layer: str, name: str, batch_id: str | int) -> None:
        """Write (or rewrite) one batch of an append-only table; idempotent per ``batch_id``."""
        df.write.mode("overwrite").parquet(f"{self.path(layer, name)}/{BATCH_COLUMN}={batch_id}")

    def read_batch(self, layer: str, name: str, batch_id: str | int, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.path(layer, name)}/{BATCH_COLUMN}={batch_id}")

    def read_appended(self, layer: str, name: str, schema: StructType) -> DataFrame:
        """All batches of an append-only table with ``schema``; empty when none was written."""
        base = self.path(layer, name)
        full = StructType(schema.fields + [StructField(BATCH_COLUMN, StringType(), True)])
        try:
            return self.spark.read.schema(full).option("basePath", base).parquet(base)
        except Exception as exc:  # the folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], full)
            raise
