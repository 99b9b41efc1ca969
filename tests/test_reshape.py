"""Reshaping, cleaning and generated series on small rows built here."""

import datetime as dt

import pytest

from tidemark.operators.clean import drop_sparse_columns, nullify_empty, select_except
from tidemark.operators.dedup import asc, best_row_per_key, deduplicate, desc, keep_latest
from tidemark.operators.reshape import column_values, group_by_first, pivot, union_tables, unpivot
from tidemark.sources.series import date_spine, generate_series
from pyspark.sql import functions as F


def test_pivot_counts_and_names(spark):
    df = spark.createDataFrame([("S", "red"), ("M", "red"), ("M", "blue's"), ("S", "blue's"), ("S", None)],
                               "size string, color string")
    out = {r["size"]: r.asDict() for r in pivot(df, ["size"], "color", ["red", "blue's"], slug_names=True).collect()}
    assert out["M"]["red"] == 1 and out["M"]["blues"] == 1 and out["S"]["red"] == 1
    counted = pivot(df, ["size"], "color", ["red"], agg="count").collect()
    assert sorted((r["size"], r["red"]) for r in counted) == [("M", 2), ("S", 3)]
    like = pivot(df, ["size"], "color", ["%blue%"], cmp="like", prefix="c_").collect()
    assert sorted((r["size"], r["c_%blue%"]) for r in like) == [("M", 1), ("S", 1)]


def test_unpivot_keeps_nulls_and_booleans(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), "a", None, True), (2, dt.date(2024, 1, 2), "b", "x", False),
                                (3, dt.date(2024, 1, 3), "c", "y", None)],
                               "customer_id long, created_at date, status string, segment string, is_updated boolean")
    out = unpivot(df, exclude=["CUSTOMER_ID", "created_at"]).collect()
    assert len(out) == 9
    assert {(r.customer_id, r.field_name, r.value) for r in out if r.field_name == "is_updated"} == {
        (1, "is_updated", "true"), (2, "is_updated", "false"), (3, "is_updated", None)}
    removed = unpivot(df, exclude=["customer_id"], remove=["created_at"])
    assert removed.count() == 9 and removed.columns == ["customer_id", "field_name", "value"]


def test_union_tables_by_name(spark):
    a = spark.createDataFrame([(1, "x", "3")], "id long, name string, favorite_number string")
    b = spark.createDataFrame([(2, "red", 4), (3, "blue", 5)], "id long, favorite_color string, FAVORITE_NUMBER long")
    out = union_tables({"a": a, "b": b})
    assert out.columns == ["_source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert dict(out.dtypes)["favorite_number"] == "string"
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, "x", "3", None), ("b", 2, None, "4", "red"),
                                                       ("b", 3, None, "5", "blue")]
    with pytest.raises(ValueError):
        union_tables({"a": a}, include=["id"], exclude=["name"])
    filtered = union_tables({"a": a, "b": b}, exclude=["name"], where="id > 1", source_column_name=None)
    assert filtered.count() == 2 and "name" not in filtered.columns


def test_column_values_top_k_and_filter(spark):
    df = spark.createDataFrame([(v, c) for v, c in zip("abcdefgabc", ["left"] * 7 + ["right"] * 3)] + [(None, "x")],
                               "field string, condition string")
    vals = column_values(df, "field", where="condition = 'left'", order_by="value").collect()
    assert [r.field for r in vals] == list("abcdefg")
    top = column_values(df, "field", max_records=3).collect()
    assert [(r.field, r.row_count) for r in top] == [("a", 2), ("b", 2), ("c", 2)]


def test_group_by_first(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 1, 5), ("b", 2, 1)], "k string, j int, v int")
    out = sorted(tuple(r) for r in group_by_first(df, 2, F.sum("v").alias("s")).collect())
    assert out == [("a", 1, 15), ("b", 2, 1)]


def test_series_and_spine(spark):
    assert [r[0] for r in generate_series(spark, 10).collect()] == list(range(1, 11))
    with pytest.raises(ValueError):
        generate_series(spark, 0)
    days = [r[0] for r in date_spine(spark, "day", dt.date(2018, 1, 1), dt.date(2018, 1, 10)).collect()]
    assert len(days) == 9 and days[0] == dt.date(2018, 1, 1) and days[-1] == dt.date(2018, 1, 9)
    months = [r[0] for r in date_spine(spark, "month", dt.date(2024, 1, 31), dt.date(2024, 4, 1)).collect()]
    assert len(months) == 3
    with pytest.raises(ValueError):
        date_spine(spark, "day", dt.date(2018, 1, 2), dt.date(2018, 1, 1))


def test_select_except_and_nullify_empty(spark):
    df = spark.createDataFrame([("a", "", 1), ("", " ", None)], "field_1 string, field_2 string, field_3 long")
    assert select_except(df, ["FIELD_3", "nope"], prefix="p_").columns == ["p_field_1", "p_field_2"]
    once = nullify_empty(df)
    assert [tuple(r) for r in once.collect()] == [("a", None, 1), (None, " ", None)]
    assert [tuple(r) for r in nullify_empty(once).collect()] == [tuple(r) for r in once.collect()]


def test_drop_sparse_columns(spark):
    df = spark.createDataFrame([(1, None, None), (2, 3, None), (3, None, 1), (4, 5, None)], "a long, b long, c long")
    report, kept = drop_sparse_columns(df, 0.5)
    assert [(r.column_name, r.dropped) for r in report.collect()] == [("a", False), ("b", False), ("c", True)]
    assert kept.columns == ["a", "b"]


def test_deduplicate_and_keep_latest(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 3), (1, "c", 3), (2, "d", None), (None, "e", 1)],
                               "user_id long, event string, version long")
    best = {r.user_id: r.event for r in deduplicate(df, ["user_id"], [desc("version"), asc("event")]).collect()}
    assert best == {1: "b", 2: "d", None: "e"}
    latest = sorted(r.event for r in keep_latest(df, ["user_id"], "version").collect())
    assert latest == ["b", "c", "d", "e"]
    assert best_row_per_key(df, ["user_id"], [asc("version", nulls_last=False)]).where("user_id = 2").count() == 1


def test_scan_matching_tables_by_pattern(spark, scratch):
    from tidemark.sources.catalog import register_tables, scan_matching

    data = f"{scratch}/tables"
    spark.createDataFrame([(1, "a"), (2, "b")], "user_id long, event string").write.parquet(f"{data}/events_one.parquet")
    spark.createDataFrame([(3, "c")], "user_id long, event string").write.parquet(f"{data}/Events_Two.parquet")
    spark.createDataFrame([(4, "d")], "user_id long, event string").write.parquet(f"{data}/other.parquet")
    register_tables(spark, "scan_one", data, ["events_one", "other"])
    register_tables(spark, "scan_two", data, ["Events_Two"])
    out = scan_matching(spark, "scan\\_%", "events%")
    assert sorted((r._source_relation, r.user_id) for r in out.collect()) == [
        ("scan_one.events_one", 1), ("scan_one.events_one", 2), ("scan_two.events_two", 3)]
    assert scan_matching(spark, "scan_one", "%", exclude="other").count() == 2
    with pytest.raises(ValueError):
        scan_matching(spark, "scan_one", "nothing%")
