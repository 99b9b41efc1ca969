"""The command line lists the jobs and runs one."""

from tidemark.__main__ import jobs, main


def test_lists_jobs(capsys):
    names = jobs()
    assert {"stage_bank_loans", "loan_check_suite", "ingest_loan_files", "stream_latest_loans",
            "train_charge_off_model", "profile_numeric"} <= set(names)
    assert main(["list"]) == 0
    assert "stage_bank_loans" in capsys.readouterr().out


def test_runs_a_job(spark, sf001, scratch, capsys):
    out = f"{scratch}/statuses"
    assert main(["run", "check_loan_status_values", sf001, "--show", "5", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["value_field", "n_records"]
    assert main(["run", "no_such_job", sf001]) == 2


def test_every_job_says_what_it_does():
    for name, fn in jobs().items():
        assert (fn.__doc__ or "").strip(), name
