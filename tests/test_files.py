"""CSV files in a landing folder: typed reads with audit stamps, width limits, streaming ingest
with restarts, inferred reads and file profiles. The files are made up for the test."""

import datetime as dt
import os

import pytest

from tidemark.plans.profiling import profile_file
from tidemark.schemas import RAW_BUSINESS_COLUMNS, RAW_LOAN_SCHEMA, RAW_TEXT_WIDTHS
from tidemark.sources.csv import read_inferred_csv, read_typed_csv
from tidemark.sources.raw import append_raw, with_audit
from tidemark.streaming.files import ingest_csv_stream
from pyspark.sql.types import StructType

BUSINESS_SCHEMA = StructType([f for f in RAW_LOAN_SCHEMA.fields if f.name in RAW_BUSINESS_COLUMNS])
HEADER = ",".join(RAW_BUSINESS_COLUMNS)


def _line(i, purpose="Other"):
    return (f"L{i}, C{i % 3} ,Fully Paid,{1000 + i},Short Term,{600 + i},{50000 + i},2 years,Rent,{purpose},"
            f"{i}.5,7.0,NA,3,0,500,2000,0,0")


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join([HEADER] + lines) + "\n")


def test_typed_read_with_audit(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _write(os.path.join(landing, "data"), "a.csv", [_line(1), _line(2, '"Buy a Car, used"')])
    now = dt.datetime(2025, 3, 1, 12, 0)
    df = with_audit(read_typed_csv(spark, os.path.join(landing, "data"), BUSINESS_SCHEMA), now=now,
                    landing_root=landing)
    rows = sorted(df.collect(), key=lambda r: r.loan_id)
    assert [r.customer_id for r in rows] == ["C1", "C2"] and rows[1].purpose == "Buy a Car, used"
    assert {r.source_file for r in rows} == {"data/a.csv"} and {r.loaded_at for r in rows} == {now}
    assert rows[0].months_since_last_delinquent == "NA"


def test_append_raw_enforces_widths(spark, scratch):
    target = os.path.join(scratch, "raw")
    ok = spark.createDataFrame([("L1", "Other")], "loan_id string, purpose string")
    append_raw(ok, target, RAW_TEXT_WIDTHS)
    append_raw(ok, target, RAW_TEXT_WIDTHS)
    assert spark.read.parquet(target).count() == 2
    too_long = spark.createDataFrame([("L2", "x" * 21)], "loan_id string, purpose string")
    with pytest.raises(Exception):
        append_raw(too_long, target, RAW_TEXT_WIDTHS)


def test_stream_ingest_reads_each_file_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    target, checkpoint = os.path.join(scratch, "raw"), os.path.join(scratch, "ck")
    _write(os.path.join(landing, "data"), "a.csv", [_line(i) for i in range(5)])
    _write(os.path.join(landing, "data"), "notes.txt", ["not a loan file"])
    ingest_csv_stream(spark, landing, BUSINESS_SCHEMA, target, checkpoint, RAW_TEXT_WIDTHS, max_files_per_trigger=1)
    assert spark.read.parquet(target).count() == 5
    # Made-up damaged lines: a short row, a letter in a number, text over its width.
    bad = [_line(8).rsplit(",", 2)[0], _line(9).replace("609", "6O9"), _line(10, "x" * 25)]
    _write(os.path.join(landing, "data"), "b.csv", [_line(i) for i in range(5, 8)] + bad)
    ingest_csv_stream(spark, landing, BUSINESS_SCHEMA, target, checkpoint, RAW_TEXT_WIDTHS, max_files_per_trigger=1)
    ingest_csv_stream(spark, landing, BUSINESS_SCHEMA, target, checkpoint, RAW_TEXT_WIDTHS, max_files_per_trigger=1)
    loaded = spark.read.parquet(target)
    assert loaded.count() == 8
    assert {r.source_file for r in loaded.select("source_file").distinct().collect()} == {"data/a.csv", "data/b.csv"}
    assert loaded.select("loaded_at").distinct().count() == 2
    rejected = spark.read.parquet(target + "_rejects").collect()
    assert sorted(r.reason for r in rejected) == ["malformed", "malformed", "too_long"]
    assert {r.source_file for r in rejected} == {"data/b.csv"}


def test_inferred_read_and_profile(spark, scratch):
    folder = os.path.join(scratch, "landing", "data")
    _write(folder, "a.csv", [_line(i) for i in range(6)] + [_line(6).replace("600", "n/a", 1)])
    df = read_inferred_csv(spark, folder)
    types = dict(df.dtypes)
    assert types["current_loan_amount"] == "bigint" and types["monthly_debt"] == "double"
    assert types["months_since_last_delinquent"] == "bigint"
    profile = profile_file(spark, folder, os.path.join(scratch, "profiles"), now=dt.datetime(2025, 1, 2, 3, 4, 5))
    assert os.path.isdir(os.path.join(scratch, "profiles", "profile_20250102030405000"))
    sections = {r.section for r in profile.select("section").distinct().collect()}
    assert sections == {"overview", "missing", "duplicates", "frequencies", "alerts", "numeric", "histogram", "correlations"}


def test_grouped_profile_matches_python(spark):
    from tidemark.plans.profiling import profile_table

    data = [("f1", 1, "x"), ("f1", 1, "x"), ("f1", None, "y"), ("f2", 5, None), ("f2", 7, "z")]
    df = spark.createDataFrame(data, "source_file string, n long, s string")
    rows = profile_table(df, by=["source_file"]).collect()
    got = {(r.source_file, r.section, r.column_name, r.metric): (r.value, r.text) for r in rows}
    assert got[("f1", "overview", "*", "rows")][0] == 3 and got[("f2", "overview", "*", "rows")][0] == 2
    assert got[("f1", "missing", "n", "null_count")][0] == 1 and got[("f2", "missing", "s", "null_count")][0] == 1
    assert got[("f1", "duplicates", "*", "surplus_rows")][0] == 1 and got[("f2", "duplicates", "*", "surplus_rows")][0] == 0
    assert got[("f1", "frequencies", "s", "top1")] == (2 / 3, "x")
    assert got[("f2", "numeric", "n", "max")][0] == 7 and got[("f1", "numeric", "n", "n")][0] == 2
    assert got[("f2", "numeric", "n", "mean")][0] == 6 and got[("f1", "numeric", "n", "stddev")][0] == 0
    # Equal values have one bin, others ten.
    assert {k[3]: v for k, v in got.items() if k[:3] == ("f1", "histogram", "n")} == {"bin1": (2, "1.0")}
    assert [got[("f2", "histogram", "n", f"bin{i}")][0] for i in range(1, 11)] == [1] + [0] * 8 + [1]
    assert {k[3]: v[0] for k, v in got.items() if k[:3] == ("f1", "alerts", "n")} == {"impute": 1 / 3, "dominant_value": 2 / 3}
    whole = {(r.section, r.column_name, r.metric): r.value for r in profile_table(df).collect()}
    assert whole[("overview", "*", "rows")] == 5 and whole[("overview", "*", "missing_cells")] == 2


def test_correlations_of_groups(spark):
    from tidemark.operators.profile import profile_correlations

    rows = [("a", 1, 2.0), ("a", 2, 4.0), ("a", 3, 6.0), ("b", 1, 3.0), ("b", 2, 1.0), (None, 1, 1.0), ("b", None, 9.0)]
    df = spark.createDataFrame(rows, "g string, x long, y double")
    found = {r.g: (r.column_a, r.column_b, r.n_pairs, r.correlation and round(r.correlation, 9))
             for r in profile_correlations(df, ["x", "y"], by=["g"]).collect()}
    assert found == {"a": ("x", "y", 3, 1.0), "b": ("x", "y", 2, -1.0), None: ("x", "y", 1, None)}
    empty = profile_correlations(df.limit(0), ["x", "y"]).collect()
    assert [tuple(r) for r in empty] == [("x", "y", 0, None)]
    assert profile_correlations(df, ["x"], by=["g"]).count() == 0
