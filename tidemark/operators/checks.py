"""Data-quality checks.

Each check takes the table first and returns its violations as a DataFrame; no rows means
the check passed. ``run_checks`` evaluates a list of checks and reports one status row per
check, optionally saving the violating rows.

Grouped checks are aggregates (partial aggregation before the shuffle), so a dominant
group costs no more than any other. Checks comparing neighbouring rows find the neighbours
over range partitions, so a dominant group is split over many tasks as well.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.functions.scalar import timestamp_ntz_literal
from tidemark.operators.dedup import asc
from tidemark.operators.ordered import with_neighbors


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _expr(e: str | Column) -> Column:
    return F.expr(e) if isinstance(e, str) else e


# -- row-level checks ------------------------------------------------------------------

def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(_q(column).isNull())


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Rows whose value lies outside the bounds; bounds may be values or SQL expressions. NULL passes."""
    c = _q(column)
    cond = None
    if min_value is not None:
        lo = _expr(min_value) if isinstance(min_value, (str, Column)) else F.lit(min_value)
        part = (c < lo) if inclusive else (c <= lo)
        cond = part if cond is None else cond | part
    if max_value is not None:
        hi = _expr(max_value) if isinstance(max_value, (str, Column)) else F.lit(max_value)
        part = (c > hi) if inclusive else (c >= hi)
        cond = part if cond is None else cond | part
    if cond is None:
        return df.limit(0)
    # WHERE drops rows whose condition is unknown, so NULL passes and the plain
    # comparison stays pushable to the Parquet scan.
    return df.where(cond)


def expression_is_true(df: DataFrame, expression: str | Column, column: str | None = None) -> DataFrame:
    """Rows where the predicate is false; NULL (unknown) passes.

    With ``column``, ``expression`` is a suffix such as ``">= 0"`` applied to it.
    """
    pred = F.expr(f"`{column}` {expression}") if column is not None else _expr(expression)
    # NOT of an unknown predicate is unknown, and WHERE drops it: NULL passes.
    return df.where(~pred)


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is the empty string, after trimming spaces by default. NULL passes."""
    c = F.trim(_q(column)) if trim_whitespace else _q(column)
    return df.where(c == F.lit(""))


@dataclass(frozen=True)
class RowRule:
    """A rule for the rows that meet ``where`` (all by default): a row fails when ``rule`` is false.

    ``warn_if`` and ``error_if`` are SQL predicates on ``failures`` and ``checked_rows``.
    """

    name: str
    where: str | Column = "true"
    rule: str | Column = "true"
    warn_if: str = "failures > 0"
    error_if: str = "failures > 0"


def _counts(rule: RowRule) -> tuple[Column, Column]:
    """How many rows meet the condition of a rule, and how many of them fail."""
    return F.count_if(_expr(rule.where)), F.count_if(_expr(rule.where) & ~_expr(rule.rule))


def _status(rules: Sequence[RowRule]) -> Column:
    """``error``, ``warn`` or ``pass`` for a row with ``check_name``, ``checked_rows`` and ``failures``."""
    return F.coalesce(*[F.when(F.col("check_name") == r.name, F.when(F.expr(r.error_if), "error")
                               .when(F.expr(r.warn_if), "warn").otherwise("pass")) for r in rules])


def judge_rows(df: DataFrame, rules: Sequence[RowRule], by: Sequence[str] = ()) -> DataFrame:
    """One row per rule (and ``by`` group), all from one scan: ``check_name``, ``checked_rows`` (rows
    that meet its condition), ``failures`` and ``status``. An unknown condition is not met; an
    unknown rule does not fail."""
    counts = [F.struct(F.lit(r.name).alias("check_name"), checked.alias("checked_rows"), failures.alias("failures"))
              for r in rules for checked, failures in [_counts(r)]]
    keys = [_q(b) for b in by]
    return df.groupBy(*keys).agg(F.array(*counts).alias("found")).select(*keys, F.inline("found")).select(
        "*", _status(rules).alias("status"))


def failing_rows(df: DataFrame, rules: Sequence[RowRule], name_column: str = "check_name") -> DataFrame:
    """The rows that fail, once for each rule they break, with its name in front."""
    broken = F.array_compact(F.array(*[F.when(_expr(r.where) & ~_expr(r.rule), F.lit(r.name)) for r in rules]))
    return df.select(F.explode(broken).alias(name_column), *[_q(c) for c in df.columns if c != name_column])


# -- value-level checks ----------------------------------------------------------------

def unique(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """Non-NULL values that occur in more than one row, with their row counts."""
    return (df.where(_q(column).isNotNull()).groupBy(_q(column))
            .agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1))


def accepted_values(df: DataFrame, column: str, values: Sequence, count_name: str = "n_records") -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), as ``value_field`` with row counts."""
    return (df.where(_q(column).isNotNull() & ~_q(column).isin(list(values)))
            .groupBy(_q(column).alias("value_field")).agg(F.count(F.lit(1)).alias(count_name)))


def not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct values that belong to the forbidden ``values``."""
    return df.where(_q(column).isin(list(values))).select(_q(column)).distinct()


def unique_combination(df: DataFrame, columns: Sequence[str], count_name: str = "n_records") -> DataFrame:
    """Key tuples that occur in more than one row; NULLs group together."""
    return (df.groupBy(*[_q(c) for c in columns]).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


# -- grouped checks --------------------------------------------------------------------

def at_least_one(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """The table, or each ``by`` group, without a single non-NULL value.

    Ungrouped, the scan stops as soon as one non-NULL value is found.
    """
    if not by:
        found = df.where(_q(column).isNotNull()).limit(1).groupBy().agg(F.count(F.lit(1)).alias("n"))
        return found.where(F.col("n") == 0).select(F.lit(0).cast("bigint").alias(f"{column}_count"))
    return (df.groupBy(*[_q(b) for b in by]).agg(F.count(_q(column)).alias(f"{column}_count"))
            .where(F.col(f"{column}_count") == 0))


def not_constant(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-NULL values are all one value; groups of only NULLs pass.

    Reports the single value. Uses min and max, not a distinct count, so it stays a
    fixed-size partial aggregate.
    """
    g = df.groupBy(*[_q(b) for b in by]).agg(F.min(_q(column)).alias("_lo"), F.max(_q(column)).alias("_hi"))
    return (g.where(F.col("_lo").isNotNull() & (F.col("_lo") == F.col("_hi")))
            .select(*[_q(b) for b in by], F.col("_lo").alias(column)))


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        by: Sequence[str] = ()) -> DataFrame:
    """Groups whose share of non-NULL values lies outside ``[at_least, at_most]``."""
    share = F.try_divide(F.count(_q(column)).cast("double"), F.count(F.lit(1)))
    g = df.groupBy(*[_q(b) for b in by]).agg(share.alias("not_null_proportion"))
    return g.where((F.col("not_null_proportion") < at_least) | (F.col("not_null_proportion") > at_most))


def recency(df: DataFrame, field: str, datepart: str, interval: int, now: datetime,
            ignore_time_component: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Groups whose newest ``field`` is older than ``now`` minus ``interval`` ``datepart``s.

    With ``ignore_time_component`` both sides are compared as dates. An empty table passes.
    """
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), timestamp_ntz_literal(now))
    newest = F.max(_q(field)).alias("most_recent")
    g = df.groupBy(*[_q(b) for b in by]).agg(newest)
    if ignore_time_component:
        cond = F.col("most_recent").cast("date") < threshold.cast("date")
    else:
        cond = F.col("most_recent").cast("timestamp_ntz") < threshold
    if not by:
        g = g.where(F.col("most_recent").isNotNull())
    return g.where(cond)


def relationships_where(df: DataFrame, column: str, to: DataFrame, field: str,
                        from_condition: str | Column | None = None,
                        to_condition: str | Column | None = None) -> DataFrame:
    """One row (``id``) per child whose non-NULL key matches no parent, after both filters.

    A left anti join: only the parents' distinct keys are shuffled, and every child row
    is reported, repeats included.
    """
    child = df.where(_q(column).isNotNull())
    if from_condition is not None:
        child = child.where(_expr(from_condition))
    parent = to.where(_expr(to_condition)) if to_condition is not None else to
    parent_keys = parent.select(_q(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return (child.select(_q(column).alias("id"))
            .join(parent_keys, F.col("id") == F.col("_parent_key"), "left_anti"))


def sequential_values(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                      by: Sequence[str] = ()) -> DataFrame:
    """Rows whose value is not the previous value (in ``column`` order) plus the step.

    The first row of each group passes; a repeated value fails once per extra row.
    Reports ``by`` columns, the value and ``previous_<column>``. Neighbours are found over
    range partitions (``with_neighbors``), so one large group does not land on one task.
    """
    base = df.select(*[_q(b) for b in by], _q(column))
    nb = with_neighbors(base, list(by), [asc(column)], lag_cols=[column])
    prev = F.col(f"`prev_{column}`")
    step = F.timestamp_add(datepart.upper(), F.lit(interval), prev) if datepart else prev + F.lit(interval)
    return (nb.where(prev.isNotNull() & (_q(column) != step))
            .select(*[_q(b) for b in by], _q(column), prev.cast(df.schema[column].dataType).alias(f"previous_{column}")))


def mutually_exclusive_ranges(df: DataFrame, lower: str | Column, upper: str | Column,
                              partition_by: Sequence[str] = (), gaps: str = "allowed",
                              zero_length_range_allowed: bool = False) -> DataFrame:
    """Ranges that are inverted, have a NULL bound, overlap the next range or break the gap rule.

    Rows of each partition are ordered by (lower, upper), NULLs last; only neighbours are
    compared, the earlier row is reported, and the last row is exempt from the gap rule.
    ``gaps``: ``allowed`` (upper <= next lower), ``not_allowed`` (=) or ``required`` (<).
    Neighbours are found over range partitions, so one large partition is split over tasks.
    """
    lo = _q(lower) if isinstance(lower, str) else lower
    hi = _q(upper) if isinstance(upper, str) else upper
    base = df.select(*[_q(p) for p in partition_by], lo.alias("lower_bound"), hi.alias("upper_bound"))
    nb = with_neighbors(base, list(partition_by), [asc("lower_bound"), asc("upper_bound")],
                        lead_cols=["lower_bound"])
    windowed = nb.select(*[_q(p) for p in partition_by], "lower_bound", "upper_bound",
                         F.col("next_lower_bound"), (~F.col("_has_next")).alias("is_last_record"))
    inside = (F.col("lower_bound") <= F.col("upper_bound")) if zero_length_range_allowed \
        else (F.col("lower_bound") < F.col("upper_bound"))
    cmp = {"allowed": F.col("upper_bound") <= F.col("next_lower_bound"),
           "not_allowed": F.col("upper_bound") == F.col("next_lower_bound"),
           "required": F.col("upper_bound") < F.col("next_lower_bound")}[gaps]
    checked = windowed.select(
        "*",
        F.coalesce(inside, F.lit(False)).alias("lower_bound_less_than_upper_bound"),
        F.coalesce(cmp, F.col("is_last_record"), F.lit(False)).alias("upper_bound_less_than_or_equal_next_lower_bound"),
    )
    return checked.where(~F.col("lower_bound_less_than_upper_bound")
                         | ~F.col("upper_bound_less_than_or_equal_next_lower_bound"))


# -- table comparisons -----------------------------------------------------------------

def _grouped_counts(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*[_q(b) for b in by]).agg(F.count(F.lit(1)).alias(name))


def _compare_counts(a: DataFrame, b: DataFrame, by: Sequence[str], strict: bool) -> DataFrame:
    ca = _grouped_counts(a, by, "count_a")
    cb = _grouped_counts(b, by, "count_b")
    if not by:
        row_a = ca.withColumn("_k", F.lit(1))
        row_b = cb.withColumn("_k", F.lit(1))
        joined = row_a.join(row_b, "_k", "full").drop("_k")
    else:
        cond = None
        rb = cb.select(*[_q(k).alias(f"_b_{k}") for k in by], "count_b")
        for k in by:
            part = _q(k).eqNullSafe(F.col(f"_b_{k}")) if strict else _q(k) == F.col(f"_b_{k}")
            cond = part if cond is None else cond & part
        joined = ca.join(rb, cond, "full")
        joined = joined.select(*[F.coalesce(_q(k), F.col(f"_b_{k}")).alias(k) for k in by], "count_a", "count_b")
    if strict:
        joined = joined.select(*[_q(k) for k in by], F.coalesce("count_a", F.lit(0)).alias("count_a"),
                               F.coalesce("count_b", F.lit(0)).alias("count_b"))
    return joined


def equal_rowcount(a: DataFrame, b: DataFrame, by: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """Groups whose row counts differ, with ``count_a``, ``count_b`` and ``diff``.

    Strict: a group missing on one side counts 0 and NULL keys match. Non-strict keeps
    the looser comparison in which a missing count scores nothing.
    """
    j = _compare_counts(a, b, by, strict)
    diff = F.abs(F.col("count_a") - F.col("count_b"))
    return j.select("*", F.coalesce(diff, F.lit(0)).alias("diff")).where(F.col("diff") > 0)


def fewer_rows_than(a: DataFrame, b: DataFrame, by: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """Groups where ``a`` is not strictly smaller than ``b``; ``failures`` is the excess, or 1 if equal."""
    j = _compare_counts(a, b, by, strict)
    failures = F.when(F.col("count_a") > F.col("count_b"), F.col("count_a") - F.col("count_b")) \
        .when(F.col("count_a") == F.col("count_b"), F.lit(1)).otherwise(F.lit(0))
    return j.select("*", F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures")).where(F.col("failures") > 0)


def _stacked(a: DataFrame, b: DataFrame) -> DataFrame:
    """The rows of both tables, with ``_is_a`` telling the first one's."""
    return a.withColumn("_is_a", F.lit(True)).union(b.withColumn("_is_a", F.lit(False)))


def equality(a: DataFrame, b: DataFrame, compare_columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows found on one side only, tagged ``a_minus_b`` or ``b_minus_a`` in ``which_diff``.

    Duplicates are ignored and NULL equals NULL (set difference). Columns default to ``a``'s.
    """
    cols = list(compare_columns) if compare_columns else list(a.columns)
    # Both sides in one aggregate: copies collapse map-side, so a value combination held by a
    # third of the rows reaches the shuffle as one row per task.
    both = _stacked(a.select(*[_q(c) for c in cols]), b.select(*[_q(c) for c in cols]))
    found = both.groupBy(*[_q(c) for c in cols]).agg(F.bool_or("_is_a").alias("_a"), F.bool_or(~F.col("_is_a")).alias("_b"))
    return found.where(F.col("_a") != F.col("_b")).select(
        *[_q(c) for c in cols], F.when(F.col("_a"), "a_minus_b").otherwise("b_minus_a").alias("which_diff"))


def cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """``(value, num_rows)`` pairs present on one side only, unlabelled; NULL is a value."""
    both = _stacked(a.select(_q(column).alias(column)), b.select(_q(field).alias(column)))
    counts = both.groupBy(_q(column)).agg(F.count_if("_is_a").alias("_a"), F.count_if(~F.col("_is_a")).alias("_b"))
    differing = F.filter(F.array("_a", "_b"), lambda n: n > 0)
    return counts.where(F.col("_a") != F.col("_b")).select(_q(column), F.explode(differing).alias("num_rows"))


def freshness(df: DataFrame, column: str, now: datetime, warn_after_hours: float = 12,
              error_after_hours: float = 24) -> DataFrame:
    """One row: newest ``column`` value, its age in whole seconds, and pass / warn / error.

    An age exactly at a limit is not beyond it. An empty table is an error.
    """
    newest = df.agg(F.max(_q(column)).alias("newest_loaded_at"))
    now_lit = timestamp_ntz_literal(now)
    # Whole seconds between two wall-clock times, computed without the session time zone.
    age = F.floor(F.timestamp_diff("MICROSECOND", F.col("newest_loaded_at").cast("timestamp_ntz"), now_lit)
                  / F.lit(1_000_000)).cast("bigint")
    with_age = newest.select(F.col("newest_loaded_at").cast("timestamp_ntz").alias("newest_loaded_at"),
                             age.alias("age_seconds"))
    status = (F.when(F.col("age_seconds").isNull(), F.lit("error"))
              .when(F.col("age_seconds") > F.lit(int(error_after_hours * 3600)), F.lit("error"))
              .when(F.col("age_seconds") > F.lit(int(warn_after_hours * 3600)), F.lit("warn"))
              .otherwise(F.lit("pass")))
    return with_age.select("*", status.alias("status"))


# -- running many checks ----------------------------------------------------------------

@dataclass
class Check:
    """A named check: a function returning violations, with its severity rules.

    ``failures`` turns the violations into one number (row count by default).
    ``error_if`` / ``warn_if`` are predicates on that number (for example ``lambda n: n > 10``).
    ``store_failures`` says whether ``run_checks`` saves the violating rows of this check.
    To check only part of a table, filter the table inside ``violations``.
    """

    name: str
    violations: Callable[[], DataFrame]
    severity: str = "error"
    failures: Callable[[DataFrame], int] | None = None
    error_if: Callable[[int], bool] = field(default=lambda n: n > 0)
    warn_if: Callable[[int], bool] = field(default=lambda n: n > 0)
    store_failures: bool = True


@dataclass
class RowChecks:
    """Rules for the rows of one table, all judged in one scan by ``run_checks``."""

    table: DataFrame
    rules: Sequence[RowRule]


CHECK_RESULT_SCHEMA = StructType([
    StructField("check_name", StringType(), False),
    StructField("failures", LongType(), False),
    StructField("status", StringType(), False),
])


def failures_column(df: DataFrame, name: str = "failures") -> int:
    """Failures stored in a column of a one-row result (0 when there is no row)."""
    row = df.agg(F.sum(_q(name)).alias("n")).first()
    return int(row["n"] or 0)


def evaluate(check: Check, store_failures: Callable[[str, DataFrame], DataFrame] | None = None) -> tuple[int, str]:
    """Count a check's failures, decide its status, and save the violations when it does not pass."""
    violations = check.violations()
    if store_failures is not None and check.store_failures:
        violations = store_failures(check.name, violations)
    n = check.failures(violations) if check.failures else violations.count()
    if check.severity == "error" and check.error_if(n):
        status = "error"
    elif check.warn_if(n):
        status = "warn"
    else:
        status = "pass"
    return n, status


def _judge(check: Check | RowChecks, store_failures: Callable[[str, DataFrame], DataFrame] | None) -> list[tuple]:
    """The result rows of one entry of a list of checks."""
    if isinstance(check, Check):
        n, status = evaluate(check, store_failures)
        return [(check.name, int(n), status)]
    found = judge_rows(check.table, check.rules).collect()
    failed = {f.check_name for f in found if f.status != "pass"}
    for rule in check.rules if store_failures is not None else ():
        if rule.name in failed:
            store_failures(rule.name, check.table.where(_expr(rule.where) & ~_expr(rule.rule)))
    return [(f.check_name, f.failures, f.status) for f in found]


def run_checks(spark, checks: Sequence[Check | RowChecks],
               store_failures: Callable[[str, DataFrame], DataFrame] | None = None,
               stop_on_error: bool = False, parallelism: int = 1) -> DataFrame:
    """One ``(check_name, failures, status)`` row per check, in the given order. ``RowChecks`` give
    one for each of their rules.

    With ``store_failures`` each check's violations are written once and counted from the
    written copy. With ``stop_on_error`` the remaining checks are skipped after an error.
    Otherwise up to ``parallelism`` checks run at once: each is an independent Spark job, and
    submitting them together keeps the cluster busy while small checks finish.
    """
    rows: list[tuple] = []
    if stop_on_error or parallelism <= 1:
        for check in checks:
            rows += _judge(check, store_failures)
            if stop_on_error and any(status == "error" for *_, status in rows):
                break
    else:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            rows = [r for found in pool.map(lambda c: _judge(c, store_failures), checks) for r in found]
    return spark.createDataFrame(rows, CHECK_RESULT_SCHEMA)
