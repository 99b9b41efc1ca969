"""Plan shape: built-in expressions only, pruned scans, and partial per-key limits before shuffles."""

import pytest

from tidemark.plans import applications, landing, loan_checks, loan_tables, loans, profiling, repayments
from tidemark.sources.tables import read_table

BATCH_JOBS = [
    loans.customer_loan_exposure, loans.check_staged_rowcount_equal,
    loan_checks.check_repayment_recency, loan_checks.check_repayment_loan_exists,
    loan_checks.check_installments_sequential, loan_checks.check_status_ranges_exclusive,
    loan_checks.check_legacy_equality, loan_checks.check_loan_key_unique,
    landing.quarantine_loan_lines, landing.landing_file_manifest,
    loan_tables.unpivot_loan_attributes, loan_tables.loan_safe_ratios, loan_tables.loan_status_as_of,
    loan_tables.approx_amount_deciles_by_term,
    repayments.deduplicate_repayments, repayments.daily_repayment_calendar, repayments.missing_installments,
    repayments.repayment_delinquency, applications.application_url_parts, applications.campaign_source_counts,
    profiling.profile_frequencies, profiling.profile_loan_key, profiling.profile_duplicates,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_staging_limits_each_key_before_the_shuffle(spark, sf001):
    plan = _plan(loans.stage_loans(read_table(spark, sf001, "bank_loans_raw")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_checks_read_only_the_columns_they_use(spark, sf001):
    plan = _plan(loan_checks.check_loan_key_unique(spark, sf001))
    read_schema = plan[plan.index("ReadSchema"):]
    assert "loan_id" in read_schema and "purpose" not in read_schema


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(loan_checks.check_credit_score_range(spark, sf001))
    assert "PushedFilters: [Or(LessThan(credit_score,300),GreaterThan(credit_score,850))]" in plan \
        or "PushedFilters: [Or(" in plan


def test_features_never_shuffle_the_staged_rows(spark, sf001, scratch):
    from tidemark.plans.loans import loan_features, stage_loans
    from tidemark.sources.store import TableStore

    store = TableStore(spark, scratch)
    staged = store.publish(stage_loans(read_table(spark, sf001, "bank_loans_raw")), "staged", "loans")
    features = loan_features(staged)
    features.write.format("noop").mode("overwrite").save()
    plan = _plan(features)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # The only scan of the staged table feeding the output goes straight into the broadcast join.
    assert "Exchange hashpartitioning(loan_id" not in plan
