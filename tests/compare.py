"""Helpers for tests: run reference SQL in DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

# Tables registered as DuckDB views for the reference SQL.
TABLES = ["bank_loans_raw", "loan_csv_lines", "loan_file_events", "repayments", "loan_status_history",
          "loan_applications", "legacy_loans", "branches"]


# DuckDB result type names and the Spark type each corresponds to.
DUCKDB_TO_SPARK = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "DATE": "date",
                   "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean"}


def duckdb_types(sql: str, data_dir: str) -> list[str]:
    """Spark names of the column types of ``sql``'s result."""
    con = _connect(data_dir)
    return [DUCKDB_TO_SPARK.get(str(d[1]), str(d[1])) for d in con.execute(sql).description]


def _connect(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = _connect(data_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows, digits: int = 6, ignore=()):
    keep = [c for c in spark_cols if c not in ignore]
    assert keep == [c for c in duck_cols if c not in ignore], (spark_cols, duck_cols)
    si = [spark_cols.index(c) for c in keep]
    di = [duck_cols.index(c) for c in keep]
    a = normalize([tuple(r[i] for i in si) for r in spark_rows], digits)
    b = normalize([tuple(r[i] for i in di) for r in duck_rows], digits)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"rows differ: spark-only {only_a} duckdb-only {only_b} "
                             f"(spark {sum(a.values())} rows, duckdb {sum(b.values())} rows)")
