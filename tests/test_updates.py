"""Later loads: merging, history, drift, the refresh from landing files, and conditional row rules."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tidemark.operators import checks as chk
from tidemark.plans import landing, loan_updates
from tidemark.plans.loans import STAGED_COLUMNS, stage_loans
from tidemark.schemas import EVENT_SCHEMA, RAW_BUSINESS_COLUMNS, RAW_LOAN_SCHEMA
from tidemark.sources.tables import read_table

DAY = dt.datetime(2025, 1, 1)


def _loan(loan_id, day, source_file="a.csv", **values):
    row = dict.fromkeys(RAW_LOAN_SCHEMA.names) | {"loan_id": loan_id, "customer_id": "c", **values}
    return tuple((row | {"loaded_at": DAY + dt.timedelta(days=day), "source_file": source_file}).values())


def _rows(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_merge_equals_staging_everything(spark, sf0001):
    raw, updates = (read_table(spark, sf0001, t) for t in ("bank_loans_raw", "loan_updates"))
    before = stage_loans(raw)
    after = loan_updates.merge_staged_loans(before, updates)
    columns = STAGED_COLUMNS[:-1]
    assert _rows(after, columns) == _rows(stage_loans(raw.unionByName(updates)), columns)
    again = loan_updates.staged_changes(after, loan_updates.merge_staged_loans(after, updates), updates)
    assert {r.action for r in again.select("action").distinct().collect()} == {"none"}
    report = loan_updates.merge_loan_updates(spark, sf0001)
    assert report.count() == updates.select("loan_id", "customer_id").distinct().count()


def test_changes_of_a_merge(spark):
    raw = spark.createDataFrame([_loan("x", 0, term="Short Term", credit_score=700), _loan("y", 0), _loan(None, 0)],
                                RAW_LOAN_SCHEMA)
    updates = spark.createDataFrame([_loan("x", 1, credit_score=710), _loan("y", 1), _loan("z", 1), _loan(None, 1)],
                                    RAW_LOAN_SCHEMA)
    before = stage_loans(raw)
    report = loan_updates.staged_changes(before, loan_updates.merge_staged_loans(before, updates), updates)
    assert {r.loan_id: tuple(r)[2:] for r in report.collect()} == {
        "x": ("update", ["term", "credit_score"], 4, 3), "y": ("none", [], 2, 2), "z": ("insert", [], None, 2),
        None: ("none", [], 1, 1)}


def test_history_versions(spark):
    rows = [_loan("x", 0, term="a"), _loan("x", 0), _loan("x", 1, term="a"), _loan("x", 2, term="b"),
            _loan("x", 3, term="a"), _loan("y", 1), _loan("y", 1)]
    found = loan_updates.record_history(spark.createDataFrame(rows, RAW_LOAN_SCHEMA)).orderBy("loan_id", "version")
    assert [(r.loan_id, r.term, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current)
            for r in found.collect()] == [("x", "a", 1, 1, 3, False), ("x", "b", 2, 3, 4, False),
                                          ("x", "a", 3, 4, None, True), ("y", None, 1, 2, None, True)]


def test_current_history_is_the_staged_table(spark, sf0001):
    history = loan_updates.loan_record_history(spark, sf0001)
    raw = read_table(spark, sf0001, "bank_loans_raw").unionByName(read_table(spark, sf0001, "loan_updates"))
    assert _rows(history.where("is_current"), RAW_BUSINESS_COLUMNS) == _rows(stage_loans(raw), RAW_BUSINESS_COLUMNS)


def test_drift_equals_plain_shares(spark, sf0001):
    report = {r.column_name: r for r in loan_updates.loan_drift_report(spark, sf0001).collect()}
    assert set(report) == set(loan_updates.ATTRIBUTES)
    old, new = (stage_loans(read_table(spark, sf0001, t)).collect() for t in ("bank_loans_raw", "loan_updates"))
    for c, r in report.items():
        a, b = ([x[c] for x in side if x[c] is not None] for side in (old, new))
        assert abs(r.old_missing - (1 - len(a) / len(old))) < 1e-9 and abs(r.new_missing - (1 - len(b) / len(new))) < 1e-9
        steps, ca, cb = [], Counter(a), Counter(b)
        for v in sorted({*a, *b}):
            steps.append(ca[v] / len(a) - cb[v] / len(b))
        sums = [sum(steps[:i + 1]) for i in range(len(steps))]
        expected = sum(map(abs, steps)) / 2 if isinstance((a + b)[0], str) else max(map(abs, sums))
        assert abs(r.distance - expected) < 1e-9, c


def test_drift_of_equal_and_empty_tables(spark):
    rows = spark.createDataFrame([("a", 1, 0.5), ("b", 2, None), (None, 2, None)], "t string, n long, d double")
    same = loan_updates.column_drift(rows, rows.union(rows), ["t", "n", "d"]).collect()
    assert [r.distance for r in same] == [0, 0, 0]
    none = loan_updates.column_drift(rows, rows.limit(0), ["t", "n", "d"]).collect()
    assert [r.distance for r in none] == [None] * 3


def _landing(spark, folder):
    """Made-up landing tables: one file to load, one loaded before, one that is rejected."""
    def line(loan_id, term="Short Term"):
        return ",".join([loan_id, "c", "Fully Paid", "1", term] + [""] * 14)

    spark.createDataFrame([_loan("x", 0, "old.csv", term="a", credit_score=700), _loan("y", 0, "old.csv"),
                           _loan("y", 1, "twice.csv"), _loan("y", 2, "twice.csv")],
                          RAW_LOAN_SCHEMA).write.parquet(f"{folder}/bank_loans_raw.parquet")
    lines = [("data/new.csv", 1, "header"), ("data/new.csv", 2, line("x")), ("data/new.csv", 2, line("x")),
             ("data/new.csv", 3, "short"), ("old.csv", 1, "header"), ("old.csv", 2, line("late")),
             ("bad.csv", 1, "header"), ("bad.csv", 2, "1,2")]
    spark.createDataFrame(lines, "source_file string, line_number long, line string").write.parquet(
        f"{folder}/loan_csv_lines.parquet")
    events = [(1, DAY, DAY, "b", "data/new.csv", "ObjectCreated:Put", 1, "e"),
              (2, DAY, DAY, "b", "data/lost.csv", "ObjectCreated:Put", 1, "e"),
              (3, DAY, DAY, "b", "data/gone.csv", "ObjectRemoved:Delete", 1, "e")]
    spark.createDataFrame(events + events[:1], EVENT_SCHEMA).write.parquet(f"{folder}/loan_file_events.parquet")


def test_refresh_loads_new_files_once(spark, scratch):
    _landing(spark, scratch)
    first = landing.refresh_loans_from_landing(spark, scratch, now=DAY)
    rows = {r.loan_id: r for r in first.collect()}
    assert set(rows) == {"x", "y"}
    # The load counts as newer than all before, whatever the clock says.
    assert rows["x"].source_file == "data/new.csv" and rows["x"].loaded_at > DAY + dt.timedelta(days=2)
    second = landing.refresh_loans_from_landing(spark, scratch)
    assert _rows(second, STAGED_COLUMNS[:-1]) == _rows(first, STAGED_COLUMNS[:-1])


def test_landed_loans_reach_the_features(spark, scratch):
    values = {"current_loan_amount": 1, "max_open_credit": 5, "bankruptcies": 0, "tax_liens": 0}
    texts = {"bankruptcies": "0", "tax_liens": "0"}  # these columns are text in the raw table
    spark.createDataFrame([_loan("x", 0, "old.csv", term="Long Term", **(values | texts))], RAW_LOAN_SCHEMA).write.parquet(
        f"{scratch}/bank_loans_raw.parquet")
    landed = {"loan_id": "y", "customer_id": "c", "term": "Short Term"} | values | {"current_loan_amount": 2}
    line = ",".join(str(landed.get(c, "")) for c in RAW_BUSINESS_COLUMNS)
    spark.createDataFrame([("new.csv", 1, "header"), ("new.csv", 2, line)],
                          "source_file string, line_number long, line string").write.parquet(f"{scratch}/loan_csv_lines.parquet")
    rows = landing.refresh_loan_features(spark, scratch).collect()
    assert sorted(r.current_loan_amount for r in rows) == [1, 2]
    [is_short] = [c for c in rows[0].asDict() if "short" in c.lower()]
    assert {r.current_loan_amount: r[is_short] for r in rows} == {1: 0, 2: 1}


def test_reconcile_landing_files(spark, scratch):
    _landing(spark, scratch)
    found = {r.source_file: tuple(r)[1:] for r in landing.reconcile_landing_loads(spark, scratch).collect()}
    assert found == {"data/new.csv": (True, 2, 1, 0, 0, "pending"), "data/lost.csv": (True, 0, 0, 0, 0, "missing"),
                     "data/gone.csv": (False, 0, 0, 0, 0, "deleted"), "old.csv": (False, 1, 0, 2, 1, "loaded"),
                     "twice.csv": (False, 0, 0, 2, 2, "reloaded"), "bad.csv": (False, 1, 1, 0, 0, "unloadable")}


def test_rules_under_a_condition(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (None, 7), (3, 1)], "a int, b int")
    rules = [chk.RowRule("large", "a > 1", "b > 3"), chk.RowRule("never", F.col("a") > 9, F.lit(False))]
    assert [tuple(r) for r in chk.judge_rows(df, rules).collect()] == [("large", 2, 1, "error"), ("never", 0, 0, "pass")]
    assert [tuple(r) for r in chk.failing_rows(df, rules).collect()] == [("large", 3, 1)]
    assert [r.failures for r in chk.judge_rows(df.limit(0), rules).collect()] == [0, 0]


def test_drift_without_a_set_partition_count(plain_spark):
    old, new = (plain_spark.createDataFrame([(float(x),) for x in xs], "d double") for xs in ((1, 2, 3, 4), (3, 4, 5, 6)))
    assert [(r.column_name, r.distance) for r in loan_updates.column_drift(old, new, ["d"]).collect()] == [("d", 0.5)]
