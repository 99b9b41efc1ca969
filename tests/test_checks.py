"""Each check on a passing, a failing, an all-NULL and an empty input built here."""

import datetime as dt

from tidemark.operators import checks as chk


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_accepted_range_inclusive_bounds_and_null(spark):
    df = _df(spark, [(-1,), (11,), (None,), (5,)], "id long")
    assert chk.accepted_range(df, "id", -1, 11).count() == 0
    assert chk.accepted_range(df, "id", 0, 10).count() == 2
    assert chk.accepted_range(df, "id", 0, 10, inclusive=False).count() == 2
    assert chk.accepted_range(df.limit(0), "id", 0, 10).count() == 0


def test_expression_is_true_null_passes(spark):
    df = _df(spark, [(0.5, 0.5), (0.2, 0.8), (None, 1.0), (0.3, 0.3)], "a double, b double")
    assert chk.expression_is_true(df, "a + b = 1").count() == 1
    assert chk.expression_is_true(df, ">= 0.3", column="a").count() == 1


def test_not_empty_string(spark):
    df = _df(spark, [(1, ""), (2, "  "), (3, None), (4, " card ")], "id int, s string")
    assert sorted(r.id for r in chk.not_empty_string(df, "s").collect()) == [1, 2]
    assert [r.id for r in chk.not_empty_string(df, "s", trim_whitespace=False).collect()] == [1]


def test_unique_and_combination(spark):
    df = _df(spark, [(1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "a")], "k long, v string")
    assert [(r.k, r.n_records) for r in chk.unique(df, "k").collect()] == [(1, 2)]
    assert [(r.k, r.v, r.n_records) for r in chk.unique_combination(df, ["k", "v"]).collect()] == [(None, "a", 2)]


def test_accepted_and_forbidden_values(spark):
    df = _df(spark, [("Fully Paid",), ("fully paid",), (None,), ("Charged Off",), ("fully paid",)], "s string")
    rows = chk.accepted_values(df, "s", ["Fully Paid", "Charged Off"]).collect()
    assert [(r.value_field, r.n_records) for r in rows] == [("fully paid", 2)]
    assert chk.not_accepted_values(df, "s", ["fully paid"]).count() == 1


def test_at_least_one_grouped_and_whole_table(spark):
    df = _df(spark, [("a", None), ("a", None), ("b", 1), ("b", None)], "g string, v long")
    assert [r.g for r in chk.at_least_one(df, "v", by=["g"]).collect()] == ["a"]
    assert chk.at_least_one(df, "v").count() == 0
    assert chk.at_least_one(df.where("v is null"), "v").count() == 1


def test_not_constant(spark):
    df = _df(spark, [(1, 1), (1, 1), (1, 2), (2, 3), (2, 3), (3, None)], "g long, v long")
    assert [(r.g, r.v) for r in chk.not_constant(df, "v", by=["g"]).collect()] == [(2, 3)]
    assert chk.not_constant(df, "v").count() == 0


def test_not_null_proportion_closed_range(spark):
    df = _df(spark, [(1,), (None,), (2,), (None,)], "v long")
    assert chk.not_null_proportion(df, "v", 0.5).count() == 0
    assert chk.not_null_proportion(df, "v", 0.51).count() == 1


def test_recency_date_versus_timestamp(spark):
    now = dt.datetime(2025, 1, 15, 12, 0)
    df = _df(spark, [(dt.datetime(2025, 1, 14, 0, 0),)], "t timestamp_ntz")
    assert chk.recency(df, "t", "day", 1, now).count() == 1
    assert chk.recency(df, "t", "day", 1, now, ignore_time_component=True).count() == 0
    assert chk.recency(df.limit(0), "t", "day", 1, now).count() == 0


def test_relationships_where(spark):
    child = _df(spark, [(1,), (2,), (4,), (None,), (4,)], "id long")
    parent = _df(spark, [(1,), (2,), (3,)], "id long")
    assert sorted(r.id for r in chk.relationships_where(child, "id", parent, "id").collect()) == [4, 4]
    assert chk.relationships_where(child, "id", parent, "id", from_condition="id < 4").count() == 0


def test_sequential_values(spark):
    df = _df(spark, [("x", 2), ("x", 4), ("x", 6), ("x", 6), ("x", 10), ("y", 5)], "g string, v int")
    rows = chk.sequential_values(df, "v", 2, by=["g"]).collect()
    assert sorted((r.v, r.previous_v) for r in rows) == [(6, 6), (10, 6)]
    ts = _df(spark, [(dt.datetime(2025, 1, 1, h),) for h in (0, 1, 3)], "t timestamp_ntz")
    assert chk.sequential_values(ts, "t", 1, datepart="hour").count() == 1


def test_mutually_exclusive_ranges(spark):
    d = dt.date
    df = _df(spark, [(1, d(2024, 1, 1), d(2024, 2, 1)), (1, d(2024, 2, 1), d(2024, 3, 1)),
                     (1, d(2024, 2, 15), d(2024, 2, 15)), (2, d(2024, 1, 1), d(2024, 5, 1)),
                     (2, d(2024, 4, 1), None), (3, None, d(2024, 1, 1))],
             "k int, lo date, hi date")
    bad = chk.mutually_exclusive_ranges(df, "lo", "hi", partition_by=["k"]).collect()
    got = sorted((r.k, r.lower_bound, r.lower_bound_less_than_upper_bound,
                  r.upper_bound_less_than_or_equal_next_lower_bound) for r in bad if r.k != 3)
    assert got == [(1, d(2024, 2, 1), True, False), (1, d(2024, 2, 15), False, True),
                   (2, d(2024, 1, 1), True, False), (2, d(2024, 4, 1), False, True)]
    assert [r.k for r in bad if r.k == 3] == [3]


def test_row_count_comparisons(spark):
    a = _df(spark, [(1, "x"), (2, "x"), (3, None)], "id long, g string")
    b = _df(spark, [(1, "x"), (2, "y"), (3, None), (4, None)], "id long, g string")
    assert chk.equal_rowcount(a, a).count() == 0
    assert chk.equal_rowcount(a, b).first().diff == 1
    grouped = {r.g: r.diff for r in chk.equal_rowcount(a, b, by=["g"]).collect()}
    assert grouped == {"x": 1, "y": 1, None: 1}
    assert chk.fewer_rows_than(a, b).count() == 0
    assert chk.fewer_rows_than(b, a).first().failures == 1
    assert chk.fewer_rows_than(a, a).first().failures == 1


def test_equality_and_cardinality(spark):
    a = _df(spark, [(1, "x"), (1, "x"), (2, None)], "id long, v string")
    b = _df(spark, [(1, "x"), (3, "z")], "id long, v string")
    rows = sorted((r.id, r.which_diff) for r in chk.equality(a, b).collect())
    assert rows == [(2, "a_minus_b"), (3, "b_minus_a")]
    assert chk.equality(a, a).count() == 0
    c = chk.cardinality_equality(a, "id", b, "id").collect()
    assert sorted((r.id, r.num_rows) for r in c) == [(1, 1), (1, 2), (2, 1), (3, 1)]


def test_freshness_limits(spark):
    df = _df(spark, [(dt.datetime(2025, 1, 1, 0, 0),)], "t timestamp_ntz")
    at = lambda h: chk.freshness(df, "t", dt.datetime(2025, 1, 1) + dt.timedelta(hours=h)).first().status
    assert [at(12), at(12.01), at(24), at(24.01)] == ["pass", "warn", "warn", "error"]
    empty = chk.freshness(df.limit(0), "t", dt.datetime(2025, 1, 1)).first()
    assert empty.status == "error" and empty.age_seconds is None


def test_run_checks_reports_status(spark):
    df = _df(spark, [(1,), (None,)], "v long")
    results = chk.run_checks(spark, [
        chk.Check("nulls", lambda: chk.not_null(df, "v")),
        chk.Check("soft", lambda: chk.not_null(df, "v"), severity="warn"),
        chk.Check("fine", lambda: chk.accepted_range(df, "v", 0, 5)),
    ]).collect()
    assert [(r.check_name, r.failures, r.status) for r in results] == [
        ("nulls", 1, "error"), ("soft", 1, "warn"), ("fine", 0, "pass")]


def test_mutually_exclusive_ranges_gap_rules(spark):
    # Ranges (lower, upper): touching, a gap, a zero-length range, then an open end.
    df = _df(spark, [(1, 0, 5), (1, 5, 7), (1, 9, 9), (1, 9, 12)], "k int, lo int, hi int")

    def failing(**kw):
        return sorted((r.lower_bound, r.upper_bound) for r in
                      chk.mutually_exclusive_ranges(df, "lo", "hi", partition_by=["k"], **kw).collect())

    assert failing(gaps="allowed") == [(9, 9)]
    assert failing(gaps="not_allowed") == [(5, 7), (9, 9)]
    assert failing(gaps="required") == [(0, 5), (9, 9)]
    assert failing(gaps="allowed", zero_length_range_allowed=True) == []
