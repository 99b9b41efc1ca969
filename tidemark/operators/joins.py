"""Joins against summary tables, and tables computed once."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir


_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setting = threading.Lock()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    What was shuffled for it leaves the disks at once. Otherwise Spark keeps it until its driver
    collects garbage, and an operator of many steps would hold the shuffles of all of them.
    """
    spark = df.sparkSession
    shared_dir(spark)
    with _setting:  # the setting counts when a DataFrame is made, so other DataFrames keep theirs
        before = spark.conf.get(_CLEAN_SHUFFLES)
        spark.conf.set(_CLEAN_SHUFFLES, "true")
        try:
            own = df.select("*")
        finally:
            spark.conf.set(_CLEAN_SHUFFLES, before)
    return own.checkpoint(eager=True)


def measured(df: DataFrame) -> DataFrame:
    """``df`` computed once into a table in the shared folder, whose size Spark then knows.

    For a plan over many rows Spark expects a large result, even if it sums them up to a few. It
    would shuffle both sides of a join with that; by the size of the written files it decides right.
    Columns that repeat their values take far less room here than in a checkpoint.
    """
    path = f"{shared_dir(df.sparkSession)}/summary-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_summary(rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner",
                 null_safe: bool = False) -> DataFrame:
    """Join ``rows`` with a table of summaries or labels on the columns ``on``.

    Spark decides by the measured size in bytes whether the summary is sent to every task. With
    ``null_safe`` NULL keys match each other.
    """
    keys = list(on)
    if not null_safe:
        return rows.join(summary, keys, how)
    renamed = summary.select(*[F.col(f"`{c}`").alias(f"_r_{c}") if c in keys else F.col(f"`{c}`")
                               for c in summary.columns])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"`{k}`").eqNullSafe(F.col(f"`_r_{k}`"))
    return rows.join(renamed, same, how).drop(*[f"_r_{k}" for k in keys])
