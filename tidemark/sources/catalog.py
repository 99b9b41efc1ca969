"""Catalog access: register a folder of Parquet tables and scan tables by name pattern."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import warehouse_dir
from tidemark.sources.tables import table_path


def register_tables(spark: SparkSession, database: str, data_dir: str, names: Iterable[str]) -> None:
    """Create ``database`` and one external Parquet table per name, pointing at ``data_dir``.

    Only catalog entries are created; the data stays where it is. A table that exists already
    is left alone, so use a database of your own for each folder.
    """
    location = f"{warehouse_dir(spark)}/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name in names:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet "
                  f"LOCATION '{table_path(data_dir, name)}'")


def like_to_regex(pattern: str) -> re.Pattern:
    """Case-insensitive regex for a SQL LIKE pattern: ``%`` any text, ``_`` one character,
    ``\\`` makes the next character literal."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.compile("^" + "".join(out) + "$", re.IGNORECASE | re.DOTALL)


def matching_tables(spark: SparkSession, database_pattern: str, table_pattern: str,
                    exclude: str = "") -> list[tuple[str, str]]:
    """(database, table) pairs whose database matches ``database_pattern`` and whose table
    matches ``table_pattern`` but not ``exclude`` (LIKE patterns, case-insensitive), sorted."""
    db_match = like_to_regex(database_pattern)
    keep = like_to_regex(table_pattern)
    drop = like_to_regex(exclude) if exclude else None
    found = []
    for db in spark.catalog.listDatabases():
        if not db_match.match(db.name):
            continue
        for t in spark.catalog.listTables(db.name):
            if keep.match(t.name) and not (drop and drop.match(t.name)):
                found.append((db.name, t.name))
    return sorted(found)


def scan_matching(spark: SparkSession, database_pattern: str, table_pattern: str, exclude: str = "",
                  column_override: Mapping[str, str] | None = None,
                  source_column_name: str | None = "_source_relation") -> DataFrame:
    """All tables whose names match, in the databases whose names match, stacked by column
    name and tagged with the table name (``database.table`` when several databases match).

    No matching table is an error rather than an empty result.
    """
    from tidemark.operators.reshape import union_tables

    pairs = matching_tables(spark, database_pattern, table_pattern, exclude)
    if not pairs:
        raise ValueError(f"no table matching {table_pattern!r} in databases matching {database_pattern!r}")
    qualify = len({db for db, _ in pairs}) > 1
    frames = {(f"{db}.{t}" if qualify else t): spark.table(f"`{db}`.`{t}`") for db, t in pairs}
    return union_tables(frames, column_override=column_override, source_column_name=source_column_name)
