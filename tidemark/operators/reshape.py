"""Reshaping: conditional pivots, unpivot, grouped aggregates, value lists and unions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, StringType

from tidemark.operators.features import slugify

_AGGS: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg, "count": F.count,
}

_CMPS: dict[str, Callable[[Column, Column], Column]] = {
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<>": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
}


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def pivot(df: DataFrame, by: Sequence[str], column: str, values: Sequence, agg: str = "sum",
          cmp: str = "=", prefix: str = "", suffix: str = "", then_value=1, else_value=0,
          distinct: bool = False, slug_names: bool = False) -> DataFrame:
    """One aggregate column per value: ``agg(CASE WHEN column <cmp> value THEN then ELSE else END)``.

    The ELSE value takes part in the aggregate, so ``count`` with ``else_value=0`` counts every
    row and ``avg`` includes the zeros. Unlike ``GroupedData.pivot`` no cell is left NULL and no
    ``null`` column is added. ``cmp`` may be ``like`` or ``ilike`` for patterns.
    """
    if agg not in _AGGS:
        raise ValueError(f"unknown aggregate {agg!r}")
    outs = []
    for v in values:
        if cmp in ("like", "ilike"):
            cond = _q(column).like(str(v)) if cmp == "like" else _q(column).ilike(str(v))
        else:
            cond = _CMPS[cmp](_q(column), F.lit(v))
        case = F.when(cond, F.lit(then_value)).otherwise(F.lit(else_value) if else_value is not None else F.lit(None))
        text = "NULL" if v is None else str(v)
        name = f"{prefix}{slugify(text) if slug_names else text}{suffix}"
        if agg == "count" and distinct:
            aggregated = F.count_distinct(case)
        elif distinct and agg == "sum":
            aggregated = F.sum_distinct(case)
        else:
            aggregated = _AGGS[agg](case)
        outs.append(aggregated.alias(name))
    return df.groupBy(*[_q(b) for b in by]).agg(*outs)


def _text(c: Column, data_type: DataType) -> Column:
    """Value as text: booleans as ``true``/``false``, doubles as the shortest round-trip text."""
    if isinstance(data_type, BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(data_type, (DoubleType, FloatType)):
        return double_text(c)
    return c.cast("string")


def double_text(c: Column) -> Column:
    """Shortest decimal text that reads back to the same double, always in plain digits.

    Spark's own text has an exponent below 0.001 and from 1e7 on; its digits are kept and the
    point is moved. All other numbers, nearly all in practice, take Spark's text as it is.
    """
    text = F.abs(c).cast("string")
    digits = F.regexp_replace(F.regexp_replace(F.split_part(text, F.lit("E"), F.lit(1)), r"\.0$", ""), r"\.", "")
    shift = F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int")
    whole = F.greatest(shift + 1, F.lit(0))
    fraction = F.substr(digits, whole + 1, F.lit(400))
    large = F.concat(F.rpad(F.substr(digits, F.lit(1), whole), whole, F.lit("0")), F.lit("."),
                     F.when(fraction == "", "0").otherwise(fraction))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
    plain = F.concat(F.when(c < 0, "-").otherwise(""), F.when(shift < 0, small).otherwise(large))
    moved = F.when(shift.isNull(), c.cast("string")).otherwise(plain)
    return F.when((c == 0) | F.abs(c).between(0.001, 9_999_999), c.cast("string")).otherwise(moved)


def unpivot(df: DataFrame, cast_to: str = "string", exclude: Sequence[str] = (), remove: Sequence[str] = (),
            field_name: str = "field_name", value_name: str = "value") -> DataFrame:
    """Wide to long: one row per input row and remaining column.

    ``exclude`` columns are kept on every row as identifiers; ``remove`` columns are dropped.
    Name lists ignore case. NULL values stay as rows. Values are cast to ``cast_to``; with
    text, booleans become ``true``/``false``.
    """
    excl = {e.lower() for e in exclude}
    rem = {r.lower() for r in remove}
    ids = [c for c in df.columns if c.lower() in excl]
    melt = [c for c in df.columns if c.lower() not in excl and c.lower() not in rem]
    if not melt:
        raise ValueError("no column left to unpivot")
    casted = df.select(*[_q(c) for c in ids],
                       *[(_text(_q(c), df.schema[c].dataType) if cast_to == "string" else _q(c).cast(cast_to)).alias(c)
                         for c in melt])
    return casted.unpivot([_q(c) for c in ids], [_q(c) for c in melt], field_name, value_name)


def group_by_first(df: DataFrame, n: int, *aggs: Column) -> DataFrame:
    """Aggregate by the first ``n`` columns of ``df``."""
    return df.groupBy(*[_q(c) for c in df.columns[:n]]).agg(*aggs)


def column_values(df: DataFrame, column: str, order_by: str = "count desc", max_records: int | None = None,
                  where: str | Column | None = None) -> DataFrame:
    """Distinct values of ``column`` (NULL included) with their row counts, most frequent first.

    Ties are broken by value (NULL last). ``max_records`` keeps the top k; ``where`` filters first.
    """
    src = df.where(where) if where is not None else df
    counts = src.groupBy(_q(column)).agg(F.count(F.lit(1)).alias("row_count"))
    if order_by == "count desc":
        ordered = counts.orderBy(F.col("row_count").desc(), _q(column).asc_nulls_last())
    elif order_by == "value":
        ordered = counts.orderBy(_q(column).asc_nulls_last())
    else:
        ordered = counts.orderBy(F.expr(order_by), _q(column).asc_nulls_last())
    return ordered.limit(max_records) if max_records is not None else ordered


def union_tables(frames: Mapping[str, DataFrame], column_override: Mapping[str, str] | None = None,
                 include: Sequence[str] = (), exclude: Sequence[str] = (),
                 source_column_name: str | None = "_source_relation",
                 where: str | Column | None = None) -> DataFrame:
    """UNION ALL by column name over every column seen, tagging rows with their input's name.

    Columns appear in first-seen order (names compared ignoring case) with the type they
    first had, unless ``column_override`` names one; a column an input lacks is NULL there.
    ``where`` filters each input on its own columns first. Values are cast explicitly, so
    Spark's type widening never decides a type.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    order: list[str] = []
    types: dict[str, DataType | str] = {}
    for df in frames.values():
        for field in df.schema.fields:
            key = field.name.lower()
            if inc and key not in inc or key in exc:
                continue
            if key not in types:
                order.append(field.name)
                types[key] = override.get(key, field.dataType)
    if not order:
        raise ValueError("no columns left to union")
    parts = []
    for name, df in frames.items():
        src = df.where(where) if where is not None else df
        present = {f.name.lower(): f.name for f in src.schema.fields}
        cols = []
        if source_column_name:
            cols.append(F.lit(name).cast(StringType()).alias(source_column_name))
        for col in order:
            target = types[col.lower()]
            if col.lower() in present:
                c = _q(present[col.lower()])
                if target != src.schema[present[col.lower()]].dataType:
                    c = _text(c, src.schema[present[col.lower()]].dataType) if target in ("string", StringType()) \
                        else c.cast(target)
                cols.append(c.alias(col))
            else:
                cols.append(F.lit(None).cast(target).alias(col))
        parts.append(src.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
