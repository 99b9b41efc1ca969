"""The check suite agrees with the checks run one by one; landing lines read with inferred types."""

from pyspark.sql import functions as F

from tidemark.operators import checks as chk
from tidemark.plans import loan_checks, loans
from tidemark.plans.landing import read_inferred_loan_csv
from tidemark.plans.loans import check_features_fewer_than_staged
from tidemark.sources.store import TableStore
from tidemark.sources.tables import read_table


def test_suite_matches_individual_checks(spark, sf001):
    suite = {r.check_name: (r.failures, r.status) for r in loan_checks.loan_check_suite(spark, sf001).collect()}
    assert set(suite) == set(loan_checks.SUITE)
    store = TableStore(spark)
    for name, job in loan_checks.SUITE.items():
        rows = job(spark, sf001)
        if name in loan_checks.FAILURES_FROM_COLUMN:
            expected = sum(r.failures for r in rows.collect())
        else:
            expected = rows.count()
        failures, status = suite[name]
        assert failures == expected, name
        severity = "error" if name in loan_checks.ERROR_CHECKS else "warn"
        assert status == ("pass" if expected == 0 else severity), name
        assert store.read("check_failures", name).count() == rows.count(), name


def test_suite_stages_the_loans_once(spark, scratch, sf0001, monkeypatch):
    """On invented rows with missing and repeated keys, each check finds what it finds alone."""
    raw = read_table(spark, sf0001, "bank_loans_raw").limit(60)
    no_key = raw.limit(5).withColumn("loan_id", F.lit(None).cast("string"))
    raw.union(raw.limit(9)).union(no_key).union(no_key).write.parquet(f"{scratch}/bank_loans_raw.parquet")
    for name in ("repayments", "loan_status_history", "legacy_loans"):
        read_table(spark, sf0001, name).limit(50).write.parquet(f"{scratch}/{name}.parquet")
    alone = {name: [r.asDict() for r in loan_checks.SUITE[name](spark, scratch).collect()] for name in loan_checks.STAGED_CHECKS}
    calls, stage = [], loans.stage_loans
    monkeypatch.setattr(loans, "stage_loans", lambda *a, **b: calls.append(1) or stage(*a, **b))
    loan_checks.loan_check_suite(spark, scratch)
    assert len(calls) == 1
    store = TableStore(spark)
    assert alone == {name: [r.asDict() for r in store.read("check_failures", name).collect()] for name in alone}


def test_features_fewer_than_staged(spark, sf001):
    assert check_features_fewer_than_staged(spark, sf001).count() == 0


def test_inferred_read_of_landing_lines(spark, sf001):
    lines = read_table(spark, sf001, "loan_csv_lines")
    df = read_inferred_loan_csv(spark, sf001)
    data_lines = lines.where("line_number != 1").where(F.trim(F.regexp_replace("line", "\\r$", "")) != "").count()
    assert df.count() == data_lines
    types = dict(df.dtypes)
    assert types["loan_id"] == "string" and types["monthly_debt"] == "double"
    # 'NA' is a missing-value token, so the column holds whole numbers only.
    assert types["months_since_last_delinquent"] == "bigint"


def test_checks_run_together_without_a_set_partition_count(plain_spark):
    df = plain_spark.createDataFrame([("x", 1), ("x", 3), ("y", 2)], "loan_id string, installment_no int")
    found = [chk.Check(name=name, violations=(lambda by=by: chk.sequential_values(df, "installment_no", 1, by=by)), severity="warn")
             for name, by in (("by_loan", ["loan_id"]), ("all", []))]
    assert [tuple(r) for r in chk.run_checks(plain_spark, found, parallelism=2).collect()] == [
        ("by_loan", 1, "warn"), ("all", 0, "pass")]
