"""Landing files are checked before they are loaded, and read by their own headers."""

from tidemark.plans.landing import LOADS_TABLE, gate_landing_files, read_inferred_csv_lines, read_loads
from tidemark.schemas import RAW_BUSINESS_COLUMNS
from tidemark.sources.store import TableStore

LINES = "source_file string, line_number long, line string"


def _line(loan="l1", customer="c1", status="Fully Paid", amount="100", score="700") -> str:
    values = {"loan_id": loan, "customer_id": customer, "loan_status": status, "current_loan_amount": amount,
              "credit_score": score}
    return ",".join(values.get(c, "") for c in RAW_BUSINESS_COLUMNS)


def test_only_files_without_an_error_are_loaded(spark, scratch):
    """Invented loan lines, one kind of fault for each file."""
    files = {
        "good": [_line(), _line("l2"), _line("l2", "c2")],
        "warned": [_line(), _line(), _line("l3", score="900"), "one,two"],
        "no key": [_line(loan="")],
        "unreadable": ["one,two"] * 6 + [_line()],
        "unpaid placeholder": [_line(amount="99999999"), _line("l4", amount="99999999", status="")],
        "empty": [],
    }
    rows = [(name, number, line) for name, lines in files.items() for number, line in enumerate(["header", *lines], 1)]
    spark.createDataFrame([*rows, rows[1]], LINES).write.parquet(f"{scratch}/loan_csv_lines.parquet")
    store = TableStore(spark)
    before = read_loads(store, LOADS_TABLE).count()
    found = {(r.source_file, r.check_name): tuple(r[2:]) for r in gate_landing_files(spark, scratch).collect()}
    assert len(found) == 5 * len(files)
    assert found["good", "key_once"] == (3, 0, "pass", True) and found["empty", "line_loads"] == (0, 0, "pass", True)
    assert found["warned", "line_loads"] == (4, 1, "warn", True) and found["warned", "key_once"] == (3, 2, "warn", True)
    assert found["warned", "score_in_range"] == (3, 1, "warn", True)
    assert found["no key", "key_known"] == (1, 1, "error", False) and found["no key", "key_once"] == (0, 0, "pass", False)
    assert found["unreadable", "line_loads"] == (7, 6, "error", False)
    assert found["unpaid placeholder", "placeholder_is_paid"] == (2, 1, "error", False)
    assert read_loads(store, LOADS_TABLE).count() == before + 7
    failing = store.read("check_failures", "landing_rows").where("source_file = 'warned'").collect()
    assert sorted(r.check_name for r in failing) == ["key_once", "key_once", "line_loads", "score_in_range"]


def test_every_file_is_read_by_its_own_header(spark):
    """A hundred different headers, one with a comma in a name, in one scan of the lines."""
    lines = [(f"f{k}", n, x) for k in range(100) for n, x in ((1, f"id,extra{k}"), (2, f"{k},a"))]
    lines += [("q", 1, '﻿"income, yearly" ,term,,Term'), ("q", 2, '5,"a,b",x,y\r'), ("q", 3, "1,2"), ("q", 4, " ")]
    read = read_inferred_csv_lines(spark.createDataFrame(lines, LINES), keep_file=True)
    assert len(read.columns) == 1 + 101 + 4 + 1 and dict(read.dtypes)["id"] == "bigint"
    rows = {(r["source_file"], r["_unread"]): r for r in read.collect()}
    assert len(rows) == 102 and rows["f7", None]["extra7"] == "a" and rows["f7", None]["extra8"] is None
    quoted = rows["q", None]
    assert (quoted["income, yearly"], quoted["term"], quoted["_c2"], quoted["_c3"]) == (5, "a,b", "x", "y")
    assert ("q", "1,2") in rows
    plan = read._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Scan ExistingRDD") == 1
