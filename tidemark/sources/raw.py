"""Landing CSV files read straight from storage: audit stamps, width limits and raw appends."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalar import timestamp_ntz_literal


def source_path(landing_root: str | None = None) -> Column:
    """The file a row was read from (``_metadata.file_path``), relative to ``landing_root``.

    The metadata path is a full URI (``file:/...``, ``s3a://bucket/...``); with a root, the
    part up to and including the root is removed, so the landing layout (``data/x.csv``)
    remains.
    """
    path = F.col("_metadata.file_path")
    if not landing_root:
        return path
    root = landing_root.rstrip("/") + "/"
    return F.regexp_replace(path, "^.*?" + _regex_escape(root.split("://")[-1].lstrip("/")), "")


def _regex_escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)


def with_audit(df: DataFrame, now: datetime | None = None, landing_root: str | None = None,
               time_col: str = "loaded_at", file_col: str = "source_file") -> DataFrame:
    """Add the UTC load time and the source file of each row.

    Without ``now`` the load time is the query's own start time (in a stream: the
    micro-batch's), taken as UTC wall time.
    """
    stamp = timestamp_ntz_literal(now) if now is not None else \
        F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()).cast("timestamp_ntz")
    return df.withColumn(time_col, stamp).withColumn(file_col, source_path(landing_root))


def enforce_widths(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Fail the job on any text longer than its column's width (a bounded text column)."""
    out = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        if c in widths:
            n = widths[c]
            col = F.when(F.length(col) > n, F.raise_error(F.concat(
                F.lit(f"value too long for {c} (limit {n}): "), F.substring(col, 1, 80)))).otherwise(col)
        out.append(col.alias(c))
    return df.select(*out)


def append_raw(df: DataFrame, target: str, widths: Mapping[str, int] | None = None) -> None:
    """Append rows as received, duplicates included, to the Parquet table at ``target``."""
    checked = enforce_widths(df, widths) if widths else df
    checked.write.mode("append").parquet(target)
