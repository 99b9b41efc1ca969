"""Column selection and value cleaning: projections and filters, no shuffles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def select_except(df: DataFrame, exclude: Sequence[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but those named in ``exclude`` (ignoring case), in order, renamed with prefix/suffix.

    Names in ``exclude`` that match no column are ignored.
    """
    drop = {e.lower() for e in exclude}
    kept = [c for c in df.columns if c.lower() not in drop]
    return df.select(*[_q(c).alias(f"{prefix}{c}{suffix}") for c in kept])


def nullify_sentinels(df: DataFrame, tokens: Mapping[str, str | Sequence[str]],
                      casts: Mapping[str, str] | None = None) -> DataFrame:
    """Exact, case-sensitive token -> NULL per column, then the optional casts.

    Casts are strict: a value that is neither a token nor convertible fails the job
    rather than silently becoming NULL.
    """
    casts = dict(casts or {})
    out = []
    for c in df.columns:
        col = _q(c)
        if c in tokens:
            t = tokens[c]
            values = [t] if isinstance(t, str) else list(t)
            col = F.when(col.isin(values), F.lit(None).cast("string")).otherwise(col)
        if c in casts:
            col = col.cast(casts[c])
        out.append(col.alias(c))
    return df.select(*out)


def nullify_empty(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Empty string -> NULL in string columns (all of them by default). No trimming."""
    targets = set(cols) if cols is not None else {f.name for f in df.schema.fields
                                                  if f.dataType.simpleString() == "string"}
    return df.select(*[F.nullif(_q(c), F.lit("")).alias(c) if c in targets else _q(c)
                       for c in df.columns])


def merge_categories(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Map synonyms to one label; other values and NULL are kept."""
    expr = _q(column)
    result = None
    for src, dst in mapping.items():
        result = (F.when(expr == F.lit(src), F.lit(dst)) if result is None
                  else result.when(expr == F.lit(src), F.lit(dst)))
    if result is None:
        return df
    return df.withColumn(column, result.otherwise(expr))


def completeness(cols: Sequence[str]) -> Column:
    """Number of non-NULL values among ``cols`` in the row."""
    return sum((_q(c).isNotNull().cast("bigint") for c in cols), F.lit(0).cast("bigint"))


def with_completeness(df: DataFrame, cols: Sequence[str], name: str = "completeness_score") -> DataFrame:
    return df.withColumn(name, completeness(cols))


def require_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols`` (NaN is a value and is kept)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & _q(c).isNotNull()
    return df.where(cond)


def null_shares(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``null_share`` (NULL rows / all rows), from one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(_q(c).isNull()).alias(f"n{i}")
                                                 for i, c in enumerate(df.columns)]
    stacked = F.stack(F.lit(len(df.columns)), *[x for i, c in enumerate(df.columns)
                                                for x in (F.lit(c), F.lit(i), F.col(f"n{i}"))])
    return (df.agg(*aggs)
            .select(F.col("_rows"), stacked.alias("column_name", "position", "nulls"))
            .select("column_name", "position",
                    F.try_divide(F.col("nulls").cast("double"), F.col("_rows")).alias("null_share")))


def drop_sparse_columns(df: DataFrame, max_null_share: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Drop the columns more than ``max_null_share`` NULL.

    Returns ``(report, kept)``: the report has ``column_name``, ``null_share`` and
    ``dropped`` per column, in table order; ``kept`` is ``df`` without the dropped columns.
    The shares come from one aggregate over ``df``; the report holds one row per column, so
    it is built from that single result.
    """
    shares = sorted(null_shares(df).collect(), key=lambda r: r["position"])
    rows = [(r["column_name"], r["null_share"], r["null_share"] is not None and r["null_share"] > max_null_share)
            for r in shares]
    report = df.sparkSession.createDataFrame(rows, "column_name string, null_share double, dropped boolean")
    dropped = {name for name, _, flag in rows if flag}
    kept = df.select(*[_q(c) for c in df.columns if c not in dropped])
    return report, kept
