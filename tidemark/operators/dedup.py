"""Deduplication: exact copies, newest load per key, and one best row per key.

``best_row_per_key`` is the workhorse: ``row_number() == 1`` over the key, ordered by the
given sort keys. Spark plans that filter as a *partial* group limit before the shuffle and
a final one after it, so each map task forwards at most one row per key: a key holding a
third of the table arrives at its reducer as one candidate per input partition, not as a
third of the table.

``order_struct`` encodes the same order as a struct for ``min`` aggregates, which is how
streaming queries (where windows are not allowed) keep the best row per key in state.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType


@dataclass(frozen=True)
class Order:
    """One sort key: a column name or expression, direction and NULL placement."""

    expr: str | Column
    descending: bool = False
    nulls_last: bool = True

    def column(self) -> Column:
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


def asc(expr: str | Column, nulls_last: bool = True) -> Order:
    return Order(expr, False, nulls_last)


def desc(expr: str | Column, nulls_last: bool = True) -> Order:
    return Order(expr, True, nulls_last)


def order_fields(df: DataFrame, order: Order) -> list[Column]:
    """Struct fields that sort ascending exactly as ``order`` asks, NULL placement included."""
    c = order.column()
    data_type = df.select(c).schema.fields[0].dataType
    if order.descending:
        if isinstance(data_type, TimestampNTZType):
            # Wall-clock microseconds, computed without the session time zone.
            value = -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
        elif isinstance(data_type, TimestampType):
            value = -F.unix_micros(c)
        elif isinstance(data_type, DateType):
            value = -F.unix_date(c)
        elif isinstance(data_type, NumericType):
            value = -c
        else:
            raise TypeError(f"descending order needs a numeric, date or timestamp column, got {data_type}")
    else:
        value = c
    null_flag = c.isNull() if order.nulls_last else c.isNotNull()
    return [null_flag, value]


def order_struct(df: DataFrame, order: Sequence[Order]) -> Column:
    """A struct whose ascending order is ``order`` (NULL placement included), for ``min``."""
    fields = []
    for i, o in enumerate(order):
        for j, field in enumerate(order_fields(df, o)):
            fields.append(field.alias(f"o{i}_{j}"))
    return F.struct(*fields)


def sort_columns(order: Sequence[Order]) -> list[Column]:
    """``order`` as sort expressions for windows and ``orderBy``."""
    out = []
    for o in order:
        c = o.column()
        if o.descending:
            out.append(c.desc_nulls_last() if o.nulls_last else c.desc_nulls_first())
        else:
            out.append(c.asc_nulls_last() if o.nulls_last else c.asc_nulls_first())
    return out


def best_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Order]) -> DataFrame:
    """Exactly one row per ``keys`` value: the first row under ``order``; NULL keys form one group.

    Rows that tie on the whole order are interchangeable only when they are equal, so give
    an order that ends in enough columns to be total when the choice must be reproducible.
    """
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*sort_columns(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (NULL equals NULL)."""
    return df.distinct()


def keep_latest(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Every row tied for the newest ``time_col`` of its key (NULL keys form one group).

    ``rank() == 1`` lets Spark insert a partial group limit before the shuffle, so each
    map task forwards only its own newest rows per key.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(time_col).desc_nulls_last())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Order]) -> DataFrame:
    """Exactly one row per ``partition_by`` value, the first in ``order_by``."""
    return best_row_per_key(df, partition_by, order_by)


def keep_most_complete(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                       tie_break: Sequence[Order] = ()) -> DataFrame:
    """One row per key: the one with the most non-NULL ``cols``, then ``tie_break``."""
    score = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    return best_row_per_key(df, keys, [desc(score), *tie_break])
