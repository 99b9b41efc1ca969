"""Neighbour rows over range partitions equal window lag/lead, and a dominant group is split."""

import random
import re
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import checks
from tidemark.operators.dedup import asc
from tidemark.operators.ordered import running_count, with_neighbors


def _rows():
    rnd = random.Random(7)
    rows = []
    for _ in range(6000):
        r = rnd.random()
        # One group holds about a third of the rows; some group keys and values are NULL.
        g = "hot" if r < 0.34 else (None if r < 0.38 else f"g{rnd.randint(1, 40)}")
        rows.append((g, rnd.choice([None] + list(range(200))), rnd.random()))
    return rows


def test_neighbors_equal_window_lag_and_lead(spark):
    df = spark.createDataFrame(_rows(), "g string, v int, x double")
    nb = with_neighbors(df, ["g"], [asc("v")], lag_cols=["v"], lead_cols=["v"], num_partitions=12)
    got = Counter(tuple(r) for r in nb.select("g", "v", "prev_v", "next_v", "_has_prev", "_has_next").collect())
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last())
    ref = df.select("g", "v", F.lag("v").over(w), F.lead("v").over(w),
                    F.lag(F.lit(1)).over(w).isNotNull(), F.lead(F.lit(1)).over(w).isNotNull())
    assert got == Counter(tuple(r) for r in ref.collect())


def test_dominant_group_spans_several_tasks(spark):
    df = spark.createDataFrame(_rows(), "g string, v int, x double")
    nb = with_neighbors(df, ["g"], [asc("v")], lag_cols=["v"], num_partitions=12)
    tasks = nb.where("g = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks >= 3


def test_running_count_shuffles_its_rows_once_after_the_ranges(spark):
    rows = [(g, v, 1 + v % 3) for g in ("hot", None, "x") for v in range(900 if g == "hot" else 40)]
    df = spark.createDataFrame(rows + [("x", None, 5)], "g string, v int, n long")
    counted = running_count(df, ["g"], "v", "n", num_partitions=6)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("(?<!Broadcast)Exchange ", plan)) == 1  # for the window
    got = {(r.g, r.v): (r._cum, r._total) for r in counted.collect()}
    total, expected = Counter(), {}
    for g, v, n in [*rows, ("x", None, 5)]:
        total[g] += n
        expected[g, v] = total[g]
    assert got == {(g, v): (cum, total[g]) for (g, v), cum in expected.items()}


def test_without_groups(spark):
    df = spark.createDataFrame([(i,) for i in [5, 1, 3, 3, None, 9]], "v int")
    nb = with_neighbors(df, [], [asc("v")], lag_cols=["v"], lead_cols=["v"], num_partitions=3)
    got = sorted(((r.v, r.prev_v, r.next_v) for r in nb.collect()), key=str)
    assert got == sorted([(1, None, 3), (3, 1, 3), (3, 3, 5), (5, 3, 9), (9, 5, None), (None, 9, None)], key=str)


def test_run_of_equal_keys_spans_several_tasks(spark):
    # A third of the rows carry one and the same group and order value.
    rows = [("hot", 7, float(i)) for i in range(2000)] + [(f"g{i % 50}", i % 90, float(i)) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, v int, x double")
    nb = with_neighbors(df, ["g"], [asc("v")], lag_cols=["v"], lead_cols=["v"], num_partitions=12)
    tasks = nb.where("g = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks >= 2
    got = Counter(tuple(r) for r in nb.select("g", "v", "prev_v", "next_v", "_has_prev", "_has_next").collect())
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last())
    ref = df.select("g", "v", F.lag("v").over(w), F.lead("v").over(w),
                    F.lag(F.lit(1)).over(w).isNotNull(), F.lead(F.lit(1)).over(w).isNotNull())
    assert got == Counter(tuple(r) for r in ref.collect())


def test_installment_order_without_a_set_partition_count(plain_spark):
    df = plain_spark.createDataFrame([("x", 1), ("x", 2), ("x", 4), ("y", 3), ("y", 4)], "loan_id string, installment_no int")
    found = checks.sequential_values(df, "installment_no", 1, by=["loan_id"]).collect()
    assert [tuple(r) for r in found] == [("x", 4, 2)]


def test_exclusive_ranges_without_a_set_partition_count(plain_spark):
    df = plain_spark.createDataFrame([("x", 1, 3), ("x", 2, 5), ("x", 5, 6), ("y", 1, 2)], "loan_id string, a int, b int")
    found = checks.mutually_exclusive_ranges(df, "a", "b", partition_by=["loan_id"]).collect()
    assert [(r.loan_id, r.lower_bound, r.next_lower_bound) for r in found] == [("x", 1, 2)]
