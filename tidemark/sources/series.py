"""Generated sequences: integer series and calendar spines, built with ``spark.range``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Units accepted by date_spine and the Spark interval unit each maps to.
_DATE_PARTS = {
    "microsecond": "MICROSECOND", "millisecond": "MILLISECOND", "second": "SECOND",
    "minute": "MINUTE", "hour": "HOUR", "day": "DAY", "week": "WEEK", "month": "MONTH",
    "quarter": "QUARTER", "year": "YEAR",
}
_DAY_OR_LONGER = {"day", "week", "month", "quarter", "year"}


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound`` inclusive, in order; ``upper_bound`` must be > 0."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def _periods_between(start, end, datepart: str) -> int:
    """Number of ``datepart`` boundaries crossed from ``start`` to ``end``."""
    def as_dt(v):
        if isinstance(v, dt.datetime):
            return v
        return dt.datetime(v.year, v.month, v.day)

    s, e = as_dt(start), as_dt(end)
    if datepart == "year":
        return e.year - s.year
    if datepart == "quarter":
        return (e.year - s.year) * 4 + (e.month - 1) // 3 - (s.month - 1) // 3
    if datepart == "month":
        return (e.year - s.year) * 12 + e.month - s.month
    if datepart == "week":
        s_monday = s.date() - dt.timedelta(days=s.weekday())
        e_monday = e.date() - dt.timedelta(days=e.weekday())
        return (e_monday - s_monday).days // 7
    if datepart == "day":
        return (e.date() - s.date()).days
    unit_seconds = {"hour": 3600, "minute": 60, "second": 1, "millisecond": 1e-3, "microsecond": 1e-6}[datepart]
    trunc = {"hour": lambda t: t.replace(minute=0, second=0, microsecond=0),
             "minute": lambda t: t.replace(second=0, microsecond=0),
             "second": lambda t: t.replace(microsecond=0),
             "millisecond": lambda t: t.replace(microsecond=t.microsecond // 1000 * 1000),
             "microsecond": lambda t: t}[datepart]
    return int(round((trunc(e) - trunc(s)).total_seconds() / unit_seconds))


def date_spine(spark: SparkSession, datepart: str, start_date, end_date) -> DataFrame:
    """One ``date_<datepart>`` row per period from ``start_date`` (included) to ``end_date`` (excluded).

    The row count is the number of ``datepart`` boundaries between the two ends; a count of
    zero or less is an error. Values are dates for a day or longer, timestamps otherwise.
    """
    part = datepart.lower()
    if part not in _DATE_PARTS:
        raise ValueError(f"unknown datepart {datepart!r}")
    n = _periods_between(start_date, end_date, part)
    if n <= 0:
        raise ValueError("end_date must lie at least one period after start_date")
    start = F.lit(start_date).cast("timestamp_ntz")
    value = F.timestamp_add(_DATE_PARTS[part], F.col("id"), start)
    if part in _DAY_OR_LONGER:
        value = value.cast("date")
    return spark.range(0, n).select(value.alias(f"date_{part}"))
