"""Data checks over the loan tables, and the suite that runs them together.

Each ``check_*`` job returns the violating rows of one rule (no rows = pass).
``loan_check_suite`` runs them all, stores the violations of every failing check, and
reports one status row per check.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import checks as chk
from tidemark.plans.loans import check_features_fewer_than_staged, check_staged_rowcount_equal, staged_for_checks
from tidemark.sources.store import TableStore
from tidemark.sources.tables import read_table

# Loan status values accepted in the raw table.
ACCEPTED_LOAN_STATUSES = ["Fully Paid", "Charged Off"]
# Raw purpose spellings that should have been cleaned before reaching the raw table.
FORBIDDEN_PURPOSES = ["other", "small_business", "major_purchase", "renewable_energy"]
# Valid credit score range, inclusive.
CREDIT_SCORE_MIN, CREDIT_SCORE_MAX = 300, 850
# Clock used by the repayment recency check, and how stale a loan may be (days).
RECENCY_NOW = datetime(2025, 1, 15)
RECENCY_DAYS = 30
# Accepted share of rows with a known income in each load file.
INCOME_SHARE_MIN, INCOME_SHARE_MAX = 0.85, 1.0
# Upper bound used for open-ended status ranges.
OPEN_END_DATE = "9999-12-31"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def check_repayment_recency(spark: SparkSession, data_dir: str, now: datetime = RECENCY_NOW) -> DataFrame:
    """Loans whose latest recorded repayment is older than 30 days before ``now``."""
    return chk.recency(_t(spark, data_dir, "repayments"), "recorded_at", "day", RECENCY_DAYS, now, by=["loan_id"]) \
        .select("loan_id", F.col("most_recent").cast("timestamp_ntz").alias("most_recent"))


def check_repayment_loan_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid repayment rows whose loan id matches no loan (with a status) in the raw table."""
    return chk.relationships_where(_t(spark, data_dir, "repayments"), "loan_id", _t(spark, data_dir, "bank_loans_raw"),
                                   "loan_id", from_condition=F.col("paid_at").isNotNull(),
                                   to_condition=F.col("loan_status").isNotNull())


def check_installments_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment rows whose installment number is not the previous one plus one, per loan."""
    return chk.sequential_values(_t(spark, data_dir, "repayments"), "installment_no", 1, by=["loan_id"])


def check_status_ranges_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status ranges of a loan that are inverted, empty, incomplete or overlap the next range."""
    history = _t(spark, data_dir, "loan_status_history")
    return chk.mutually_exclusive_ranges(
        history, F.col("valid_from"), F.coalesce(F.col("valid_to"), F.lit(OPEN_END_DATE).cast("date")),
        partition_by=["loan_id"], gaps="allowed", zero_length_range_allowed=False)


def check_legacy_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """(loan_id, customer_id, loan_status) triples found in only one of legacy and raw loans."""
    return chk.equality(_t(spark, data_dir, "legacy_loans"), _t(spark, data_dir, "bank_loans_raw"),
                        ["loan_id", "customer_id", "loan_status"])


def check_repayment_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """(loan_id, num_rows) pairs that differ between repayments and the status history."""
    return chk.cardinality_equality(_t(spark, data_dir, "repayments"), "loan_id",
                                    _t(spark, data_dir, "loan_status_history"), "loan_id")


def check_payment_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment ids on more than one repayment row."""
    return chk.unique(_t(spark, data_dir, "repayments"), "payment_id")


def check_loan_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loan status values outside the accepted set, with row counts."""
    return chk.accepted_values(_t(spark, data_dir, "bank_loans_raw"), "loan_status", ACCEPTED_LOAN_STATUSES)


def check_purpose_not_forbidden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncleaned purpose spellings present in the raw table."""
    return chk.not_accepted_values(_t(spark, data_dir, "bank_loans_raw"), "purpose", FORBIDDEN_PURPOSES)


def check_credit_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loan rows with a credit score outside 300..850."""
    return chk.accepted_range(_t(spark, data_dir, "bank_loans_raw"), "credit_score",
                              CREDIT_SCORE_MIN, CREDIT_SCORE_MAX)


def check_amount_paid_not_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment rows where ``amount_paid >= 0`` is false."""
    return chk.expression_is_true(_t(spark, data_dir, "repayments"), ">= 0", column="amount_paid")


def check_channel_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment rows whose channel is empty after trimming."""
    return chk.not_empty_string(_t(spark, data_dir, "repayments"), "channel")


def check_loans_with_a_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans in the repayments table without any recorded payment time."""
    return chk.at_least_one(_t(spark, data_dir, "repayments"), "paid_at", by=["loan_id"]) \
        .select("loan_id", F.col("paid_at_count").cast("bigint").alias("paid_count"))


def check_term_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw load files in which every loan has the same term."""
    return chk.not_constant(_t(spark, data_dir, "bank_loans_raw"), "term", by=["source_file"])


def check_income_not_null_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw load files whose share of rows with a known income is outside 0.85..1."""
    return chk.not_null_proportion(_t(spark, data_dir, "bank_loans_raw"), "anual_income",
                                   INCOME_SHARE_MIN, INCOME_SHARE_MAX, by=["source_file"])


def check_loan_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """(loan_id, customer_id) pairs on more than one raw row."""
    return chk.unique_combination(_t(spark, data_dir, "bank_loans_raw"), ["loan_id", "customer_id"])


# Checks whose failure is an error (the others only warn).
ERROR_CHECKS = {
    "check_loan_status_values", "check_credit_score_range", "check_repayment_loan_exists",
    "check_status_ranges_exclusive", "check_staged_rowcount_equal",
}

SUITE: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "check_repayment_recency": check_repayment_recency,
    "check_repayment_loan_exists": check_repayment_loan_exists,
    "check_installments_sequential": check_installments_sequential,
    "check_status_ranges_exclusive": check_status_ranges_exclusive,
    "check_staged_rowcount_equal": check_staged_rowcount_equal,
    "check_features_fewer_than_staged": check_features_fewer_than_staged,
    "check_legacy_equality": check_legacy_equality,
    "check_repayment_cardinality": check_repayment_cardinality,
    "check_payment_id_unique": check_payment_id_unique,
    "check_loan_status_values": check_loan_status_values,
    "check_purpose_not_forbidden": check_purpose_not_forbidden,
    "check_credit_score_range": check_credit_score_range,
    "check_amount_paid_not_negative": check_amount_paid_not_negative,
    "check_channel_not_empty": check_channel_not_empty,
    "check_loans_with_a_payment": check_loans_with_a_payment,
    "check_term_not_constant": check_term_not_constant,
    "check_income_not_null_share": check_income_not_null_share,
    "check_loan_key_unique": check_loan_key_unique,
}

# Checks of the staged loans; the suite stages once for all of them.
STAGED_CHECKS = {"check_staged_rowcount_equal", "check_features_fewer_than_staged"}

FAILURES_FROM_COLUMN = {"check_features_fewer_than_staged": "failures"}
# Checks submitted to Spark at the same time by the suite (``tidemark.checks.parallelism``
# overrides it).
SUITE_PARALLELISM = 6


def loan_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every loan check; store the violations of each check that fails; one status row per check.

    Violations are written once to ``checks/<check name>`` in the warehouse and counted from
    the written copy, so no check is evaluated twice. The loans are staged once for all checks.
    """
    store = TableStore(spark)

    def save(name: str, violations: DataFrame) -> DataFrame:
        return store.publish(violations, "check_failures", name)

    staged = staged_for_checks(spark, data_dir)
    checks = []
    for name, job in SUITE.items():
        given = {"staged": staged} if name in STAGED_CHECKS else {}
        column = FAILURES_FROM_COLUMN.get(name)
        checks.append(chk.Check(
            name=name,
            violations=(lambda job=job, given=given: job(spark, data_dir, **given)),
            severity="error" if name in ERROR_CHECKS else "warn",
            failures=(lambda df, column=column: chk.failures_column(df, column)) if column else None,
        ))
    parallelism = int(spark.conf.get("tidemark.checks.parallelism", str(SUITE_PARALLELISM)))
    return chk.run_checks(spark, checks, store_failures=save, parallelism=parallelism)


# Payment channels as they should be written.
_KNOWN_CHANNEL = "channel in ('direct_debit', 'card', 'bank_transfer', 'cash')"
_HAS_CHANNEL = "channel is not null and trim(channel) <> ''"
REPAYMENT_RULES = [
    chk.RowRule("paid_has_loan", "paid_at is not null", "loan_id is not null"),
    chk.RowRule("paid_has_amount", "paid_at is not null", "amount_paid is not null"),
    chk.RowRule("unpaid_has_no_amount", "paid_at is null", "amount_paid is null"),
    chk.RowRule("paid_has_channel", "paid_at is not null", _HAS_CHANNEL),
    chk.RowRule("known_channel", _HAS_CHANNEL, _KNOWN_CHANNEL),
    chk.RowRule("recorded_in_time", "paid_at is not null",
                "recorded_at between paid_at and paid_at + interval 720 hours"),
    chk.RowRule("not_overpaid", "amount_paid > 0", "amount_paid <= amount_due"),
]


def repayment_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check repayment rows with rules that apply under a condition; store the failing rows with
    the name of the check, and report one row per check."""
    repayments = _t(spark, data_dir, "repayments")
    TableStore(spark).publish(chk.failing_rows(repayments, REPAYMENT_RULES), "check_failures", "repayment_rows")
    return chk.judge_rows(repayments, REPAYMENT_RULES)
