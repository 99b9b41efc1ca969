"""Every job runs on tables without rows and returns its usual columns."""

import os

import pytest

from tidemark.plans import applications, landing, loan_checks, loan_tables, loans, profiling, repayments
from tidemark.streaming import incremental, ingest

JOBS = [
    loans.stage_bank_loans, loans.build_loan_layers, loans.build_loan_features, loans.drop_sparse_loan_columns,
    loans.customer_loan_exposure, loans.check_staged_rowcount_equal, loans.check_features_fewer_than_staged,
    loans.check_staged_loan_key_unique, repayments.stage_repayments,
    *loan_checks.SUITE.values(), loan_checks.loan_check_suite,
    landing.ingest_loan_files, landing.quarantine_loan_lines, landing.landing_file_manifest,
    landing.read_inferred_loan_csv,
    loan_tables.raw_freshness_check, loan_tables.select_loan_columns_except, loan_tables.union_loan_sources,
    loan_tables.scan_loan_tables, loan_tables.purpose_labels_normalized, loan_tables.purpose_value_counts,
    loan_tables.unpivot_loan_attributes, loan_tables.loan_safe_ratios, loan_tables.credit_score_buckets,
    loan_tables.approx_distinct_keys_per_file, loan_tables.approx_frequent_purposes,
    loan_tables.approx_amount_deciles_by_term, loan_tables.loan_status_as_of,
    repayments.nullify_empty_strings, repayments.deduplicate_repayments, repayments.drop_duplicate_repayment_rows,
    repayments.repayment_channel_pivot, repayments.repayment_monthly_totals, repayments.daily_repayment_calendar,
    repayments.missing_installments, repayments.repayment_surrogate_keys, repayments.repayment_delinquency,
    applications.applicant_branch_distance, applications.application_url_parts, applications.campaign_source_counts,
    profiling.profile_overview, profiling.profile_missing, profiling.profile_duplicates, profiling.profile_loan_key,
    profiling.profile_frequencies, profiling.profile_alerts, profiling.profile_numeric,
    profiling.profile_numeric_approx, profiling.profile_histograms, profiling.profile_correlations,
    profiling.profile_loan_file,
    incremental.stream_latest_loans, incremental.stream_repayment_totals, incremental.stream_file_event_dedup,
    ingest.ingest_loan_file_stream,
]

# Jobs whose answer on an empty table is one summary row rather than none.
ONE_ROW = {"raw_freshness_check", "profile_overview", "profile_duplicates", "profile_loan_key",
           "loan_check_suite", "build_loan_layers", "drop_sparse_loan_columns", "profile_missing",
           "profile_numeric", "profile_numeric_approx", "profile_correlations", "daily_repayment_calendar",
           "check_features_fewer_than_staged"}


@pytest.fixture(scope="module")
def empty_dir(spark, sf0001):
    import tempfile

    folder = tempfile.mkdtemp(prefix="tidemark-empty-")
    for name in os.listdir(sf0001):
        if name.endswith(".parquet"):
            spark.read.parquet(os.path.join(sf0001, name)).limit(0).coalesce(1) \
                .write.parquet(os.path.join(folder, name))
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_on_empty_tables(spark, empty_dir, sf0001, job):
    out = job(spark, empty_dir)
    n = out.count()
    if job.__name__ not in ONE_ROW:
        assert n == 0, job.__name__
    # Columns that come from the data (header names, one indicator per category) differ.
    if job.__name__ not in ("read_inferred_loan_csv", "profile_loan_file", "build_loan_features"):
        assert out.columns == job(spark, sf0001).columns
