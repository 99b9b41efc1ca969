"""Previous and next rows, and running counts, within ordered groups without one task per group.

``lag`` and ``lead`` over ``Window.partitionBy(g).orderBy(o)`` send each group ``g`` to one
task, so a group holding a third of the table is processed by one task. The functions here
compute the same values with range partitions instead:

1. rows are range-partitioned on ``(g, o)``; Spark samples the keys to choose the
   boundaries, so a large group is split over many partitions, and each row is tagged with
   its partition number;
2. the window runs per ``(partition, g)``, a unit no larger than one range partition;
3. a partition boundary cuts through at most one group, so only the first and last rows of
   each partition can have a neighbour in another partition. One edge row per partition
   (first and last row) is aggregated, each partition learns the last row of the nearest
   non-empty partition before it and the first row of the one after it, and that table,
   one row per partition (a fixed bound), is broadcast back.

Everything stays in built-in DataFrame operations in one query, so the range exchange is
computed once and shared by both branches. Rows with equal ``(g, o)`` keep an arbitrary
order among themselves, as with a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import materialize, measured
from tidemark.operators.dedup import Order, order_struct, sort_columns

_PID = "_pid"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


_TIE = "_tie"


def _partition_count(df: DataFrame) -> int:
    """The session's shuffle partition count, or the default parallelism when it is not a number."""
    # Without a default of our own, an unset count reads as Spark's; an empty text would be refused.
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if str(setting).isdigit() else df.sparkSession.sparkContext.defaultParallelism


def _range_tagged(df: DataFrame, keys: list[str], order_by: Sequence[Order], num_partitions: int | None) -> DataFrame:
    """Rows range-partitioned on (keys, order, row id) and tagged with their partition.

    The row id breaks ties, so even a run of rows with one and the same (key, order) value,
    however long, can be split between partitions; tied rows are interchangeable anyway.
    """
    n = num_partitions or _partition_count(df)
    with_tie = df.withColumn(_TIE, F.monotonically_increasing_id())
    sort = [_q(k).asc_nulls_first() for k in keys] + sort_columns(order_by) + [F.col(_TIE)]
    # Written once: every later step must see the same partition numbers.
    return materialize(with_tie.repartitionByRange(n, *sort).withColumn(_PID, F.spark_partition_id()))


def _position(df: DataFrame, keys: list[str], order_by: Sequence[Order]) -> Column:
    """A struct whose order is the global row order: group keys (NULL first), then ``order_by``."""
    group_fields = []
    for i, k in enumerate(keys):
        group_fields += [_q(k).isNotNull().alias(f"g{i}_0"), _q(k).alias(f"g{i}_1")]
    if not group_fields:
        group_fields = [F.lit(0).alias("g")]
    return F.struct(F.struct(*group_fields).alias("g"), order_struct(df, order_by).alias("o"), F.col(_TIE).alias("t"))


def _null_safe_same(a: Sequence[Column], b: Sequence[Column]) -> Column:
    out = F.lit(True)
    for x, y in zip(a, b):
        out = out & x.eqNullSafe(y)
    return out


def with_neighbors(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Order],
                   lag_cols: Sequence[str] = (), lead_cols: Sequence[str] = (),
                   num_partitions: int | None = None) -> DataFrame:
    """``df`` with ``prev_<c>`` (lag) and ``next_<c>`` (lead) columns within ``partition_by``
    groups in ``order_by`` order, plus ``_has_prev`` / ``_has_next``: whether a previous /
    next row of the same group exists.

    ``order_by`` entries must name columns. The work per task is bounded by the size of a
    range partition, not by the largest group.
    """
    keys = list(partition_by)
    lag_cols, lead_cols = list(lag_cols), list(lead_cols)
    tagged = _range_tagged(df, keys, order_by, num_partitions)
    position = _position(tagged, keys, order_by)

    # Edge rows: the first and last row of every partition, one row per partition.
    edge_first = F.struct(*[_q(c).alias(c) for c in keys + lead_cols]) if keys + lead_cols else F.lit(None)
    edge_last = F.struct(*[_q(c).alias(c) for c in keys + lag_cols]) if keys + lag_cols else F.lit(None)
    edges = tagged.groupBy(_PID).agg(F.min_by(edge_first, position).alias("_first"),
                                     F.max_by(edge_last, position).alias("_last"),
                                     F.lit(True).alias("_present"))
    # Each partition's neighbours across its boundaries: one row per partition. The window
    # without a partition runs over those few rows only.
    over_pids = Window.orderBy(_PID)
    edges = edges.select(_PID, F.lag("_last").over(over_pids).alias("_before"),
                         F.lead("_first").over(over_pids).alias("_after"),
                         F.lag("_present").over(over_pids).isNotNull().alias("_has_before"),
                         F.lead("_present").over(over_pids).isNotNull().alias("_has_after"))

    w = Window.partitionBy(_PID, *[_q(k) for k in keys]).orderBy(*sort_columns(order_by), F.col(_TIE))
    local = [_q(c) for c in tagged.columns]
    local.append(F.lag(F.lit(1)).over(w).isNull().alias("_first_in_unit"))
    local.append(F.lead(F.lit(1)).over(w).isNull().alias("_last_in_unit"))
    local += [F.lag(_q(c)).over(w).alias(f"_lag_{c}") for c in lag_cols]
    local += [F.lead(_q(c)).over(w).alias(f"_lead_{c}") for c in lead_cols]
    windowed = tagged.select(*local).join(F.broadcast(edges), _PID, "left")

    same_before = F.col("_has_before") & _null_safe_same([_q(k) for k in keys], [F.col(f"_before.`{k}`") for k in keys])
    same_after = F.col("_has_after") & _null_safe_same([_q(k) for k in keys], [F.col(f"_after.`{k}`") for k in keys])
    prev_from_edge = F.col("_first_in_unit") & same_before
    next_from_edge = F.col("_last_in_unit") & same_after
    out = [_q(c) for c in df.columns]
    if lag_cols:
        out += [F.when(~F.col("_first_in_unit"), F.col(f"_lag_{c}"))
                .when(prev_from_edge, F.col(f"_before.`{c}`")).alias(f"prev_{c}") for c in lag_cols]
        out.append((~F.col("_first_in_unit") | prev_from_edge).alias("_has_prev"))
    if lead_cols:
        out += [F.when(~F.col("_last_in_unit"), F.col(f"_lead_{c}"))
                .when(next_from_edge, F.col(f"_after.`{c}`")).alias(f"next_{c}") for c in lead_cols]
        out.append((~F.col("_last_in_unit") | next_from_edge).alias("_has_next"))
    return windowed.select(*out)


def running_count(df: DataFrame, partition_by: Sequence[str], order_col: str, count_col: str,
                  num_partitions: int | None = None) -> DataFrame:
    """``df`` with ``_cum``, the running sum of ``count_col`` within ``partition_by`` groups in
    ``order_col`` order (ascending, NULL last), and ``_total``, the group's sum.

    Sums are taken per (range partition, group) and offset by the sums of the earlier
    partitions; a group spans several partitions only where it crosses their boundaries.
    """
    keys = list(partition_by)
    parts = num_partitions or _partition_count(df)
    tagged = _range_tagged(df, keys, [Order(order_col)], parts)
    key_cols = [_q(k) for k in keys]
    # Several rows may share an order value here; the row id keeps the running sum per row.
    unit_sums = tagged.groupBy(_PID, *key_cols).agg(F.sum(count_col).alias("_unit_sum"))
    by_pid = Window.partitionBy(*key_cols).orderBy(_PID)
    offsets = unit_sums.select(
        _PID, *key_cols,
        F.coalesce(F.sum("_unit_sum").over(by_pid.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_unit_sum").over(Window.partitionBy(*key_cols)).alias("_total"))
    w = Window.partitionBy(_PID, *key_cols).orderBy(_q(order_col).asc_nulls_last(), F.col(_TIE)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Each range goes to a task of its own; by a hash several could meet in one.
    local = tagged.repartitionById(parts, F.col(_PID)).select("*", F.sum(count_col).over(w).alias("_local_cum"))
    renamed = offsets.select(F.col(_PID).alias("_o_pid"), *[_q(k).alias(f"_o_{k}") for k in keys], "_offset", "_total")
    cond = F.col(_PID) == F.col("_o_pid")
    for k in keys:
        cond = cond & _q(k).eqNullSafe(F.col(f"`_o_{k}`"))
    # With the size of the sums known, the rows are not shuffled again to meet a few of them.
    joined = local.join(measured(renamed), cond, "left")
    return joined.select(*[_q(c) for c in df.columns],
                         (F.col("_local_cum") + F.col("_offset")).alias("_cum"), F.col("_total"))
