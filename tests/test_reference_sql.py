"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from compare import assert_same_rows, duckdb_rows, duckdb_types
from tidemark.plans import applications, landing, loan_checks, loan_tables, loans, profiling, repayments
from tidemark.plans.reference_sql import reference_sql

JOBS = {}
for module in (applications, landing, loan_checks, loan_tables, loans, profiling, repayments):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))

# Columns holding the build time, which no two runs share.
VOLATILE = ("loaded_at_trans",)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, dataset):
    data_dir = os.path.join(data_root, dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {dataset} tables under {data_root}")
    df = JOBS[name](spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(reference_sql()[name], data_dir)
    assert_same_rows(df.columns, rows, cols, expected, ignore=VOLATILE)
    assert [t for _, t in df.dtypes] == duckdb_types(reference_sql()[name], data_dir)
