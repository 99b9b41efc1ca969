"""Column functions on small rows built here, including NULLs and edge values."""

import pytest

from tidemark.functions import (
    composite_key,
    haversine_distance,
    normalize_label,
    safe_add,
    safe_divide,
    safe_subtract,
    surrogate_key,
    url_host,
    url_parameter,
    url_path,
    width_bucket,
)


def test_normalize_label(spark):
    df = spark.createDataFrame([("small_business",), ("Buy a Car",), ("Médical Bills",), ("Take a Trip ",),
                                (None,), ("Debt Consolidation",), ("x--y",)], "p string")
    got = [r[0] for r in df.select(normalize_label("p")).collect()]
    assert got == ["Small Business", "Buy A Car", "M Dical Bills", "Take A Trip ", None, "Debt Consolidation",
                   "X  Y"]
    # Cleaning a clean label changes nothing.
    again = [r[0] for r in df.select(normalize_label(normalize_label("p"))).collect()]
    assert again == got


def test_composite_key_null_if_any_part_null(spark):
    df = spark.createDataFrame([("L1", "C1"), ("L2", None)], "a string, b string")
    assert [r[0] for r in df.select(composite_key(["a", "b"])).collect()] == ["L1|C1", None]


def test_surrogate_key_golden_hashes(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "c1 string, c2 string, c3 string")
    got = [r[0] for r in df.select(surrogate_key(["c1", "c2", "c3"])).collect()]
    assert got == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(None, None, 2), (None, None, None), (1, 2, 3)], "a long, b long, c long")
    rows = df.select(safe_add(["a", "b", "c"]).alias("s"), safe_subtract(["a", "b", "c"]).alias("d")).collect()
    assert [(r.s, r.d) for r in rows] == [(2, -2), (0, 0), (6, -4)]
    div = spark.createDataFrame([(6, 0), (0, 5), (None, 2), (7, None)], "n long, d long")
    got = [r[0] for r in div.select(safe_divide("n", "d")).collect()]
    assert got == [None, 0.0, None, None]


def test_width_bucket(spark):
    df = spark.createDataFrame([(190000.0,), (400000.0,), (610000.0,), (200000.0,), (600000.0,)], "v double")
    got = [r[0] for r in df.select(width_bucket("v", 200000, 600000, 4)).collect()]
    assert got == [0, 3, 5, 1, 5]


def test_haversine(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    r = df.select(haversine_distance("a", "b", "c", "d").alias("mi"),
                  haversine_distance("a", "b", "c", "d", "km").alias("km")).first()
    assert round(r.mi) == 267 and round(r.km) == 430
    with pytest.raises(ValueError):
        haversine_distance("a", "b", "c", "d", "nm")


def test_url_parts(spark):
    # Made-up URLs covering the splitting rules.
    urls = ["https://www.example.com/apply/loan?utm_source=google&x=1", "example.com/?utm_source=",
            "android-app://com.example.app/path", "HTTP://Upper.example.com/a", "host.example?x=/a",
            "host.example", "http://h.example:8080/p#frag?utm_source=a%20b", None]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    rows = df.select(url_host("u").alias("h"), url_path("u").alias("p"),
                     url_parameter("u", "utm_source").alias("s")).collect()
    assert [r.h for r in rows] == ["www.example.com", "example.com", "com.example.app", "HTTP:", "host.example",
                                   "host.example", "h.example:8080", None]
    assert [r.p for r in rows] == ["apply/loan", "", "/com.example.app/path", "/Upper.example.com/a", "a",
                                   "host.example", "p#frag", None]
    assert rows[0].s == "google" and rows[1].s is None and rows[6].s == "a%20b" and rows[5].s is None
