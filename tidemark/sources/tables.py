"""Reading named tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Filters and projections applied later reach the Parquet scan (pushed filters,
    pruned read schema), so callers select only what they use.
    """
    return spark.read.parquet(table_path(data_dir, name))
