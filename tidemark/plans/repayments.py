"""Repayment jobs: versions, copies, pivots, calendars, gaps, keys and delinquency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalar import surrogate_key
from tidemark.operators.clean import nullify_empty
from tidemark.operators.dedup import asc, best_row_per_key, desc, drop_exact_duplicates
from tidemark.operators.reshape import pivot
from tidemark.sources.series import date_spine
from tidemark.sources.store import TableStore
from tidemark.sources.tables import read_table

# The standard payment channels, one pivot column each, in output order.
STANDARD_CHANNELS = ["direct_debit", "card", "bank_transfer", "cash"]
# Installment numbers generated per row when filling a loan's range; ranges are split into
# chunks of this size so a loan with a very long range is spread over many tasks.
INSTALLMENT_CHUNK = 1024
# Calendar year covered by the daily repayment calendar.
CALENDAR_YEAR = 2024

REPAYMENT_COLUMNS = ["payment_id", "loan_id", "customer_id", "installment_no", "due_date", "paid_at",
                     "amount_due", "amount_paid", "channel", "recorded_at"]


def _repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repayments")


def latest_payment_versions(repayments: DataFrame) -> DataFrame:
    """One row per payment id: its most recently recorded version.

    Versions tied on ``recorded_at`` are ordered by the other columns in table order,
    smallest first, NULLs last, so exact copies are interchangeable.
    """
    others = [c for c in repayments.columns if c not in ("payment_id", "recorded_at")]
    return best_row_per_key(repayments, ["payment_id"], [desc("recorded_at")] + [asc(c) for c in others])


def deduplicate_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each payment's latest recorded version."""
    return latest_payment_versions(_repayments(spark, data_dir))


def clean_channel(c: Column) -> Column:
    """Payment channel as a lower-case token without surrounding spaces; empty becomes NULL."""
    return F.nullif(F.lower(F.trim(c)), F.lit(""))


def stage_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged repayments: the latest version of each payment, with its channel spelled the
    standard way (``" Card "`` and ``"CARD"`` become ``"card"``, empty becomes NULL) and empty
    ids as NULL; written as the staged repayment table, replacing the previous one."""
    latest = latest_payment_versions(nullify_empty(_repayments(spark, data_dir)))
    staged = latest.withColumn("channel", clean_channel(F.col("channel")))
    return TableStore(spark).publish(staged, "staged", "repayments")


def drop_duplicate_repayment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact copies; corrections (rows differing in any column) all stay."""
    return drop_exact_duplicates(_repayments(spark, data_dir))


def nullify_empty_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty strings become NULL in every string column; nothing else changes."""
    return nullify_empty(_repayments(spark, data_dir))


def repayment_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan, rows paid through each standard channel (exact spelling), one column each."""
    out = pivot(_repayments(spark, data_dir), ["loan_id"], "channel", STANDARD_CHANNELS, agg="sum",
                then_value=1, else_value=0)
    return out.select("loan_id", *[F.col(c).cast("bigint").alias(c) for c in STANDARD_CHANNELS])


def repayment_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount paid per due month and channel (as stored; NULL is a channel)."""
    rep = _repayments(spark, data_dir)
    return rep.groupBy(F.trunc("due_date", "month").alias("due_month"), "channel").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount_paid").alias("amount_paid_sum"))


def daily_repayment_calendar(spark: SparkSession, data_dir: str, year: int = CALENDAR_YEAR) -> DataFrame:
    """Every day of ``year`` with payments due, payments made and amount paid (zeros on quiet days),
    over the latest version of each payment."""
    latest = latest_payment_versions(_repayments(spark, data_dir))
    first, after = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    days = date_spine(spark, "day", first, after)
    in_year = lambda c: (c >= F.lit(first.isoformat()).cast("date")) & (c < F.lit(after.isoformat()).cast("date"))
    due = latest.where(in_year(F.col("due_date"))).groupBy(F.col("due_date").alias("date_day")) \
        .agg(F.count(F.lit(1)).alias("due_payments"))
    paid_day = F.to_date("paid_at")
    paid = latest.where(in_year(paid_day)).groupBy(paid_day.alias("date_day")).agg(
        F.count(F.lit(1)).alias("paid_payments"), F.sum("amount_paid").alias("amount_paid"))
    # Both sides hold at most one row per day of the year, a fixed bound.
    return (days.join(F.broadcast(due), "date_day", "left").join(F.broadcast(paid), "date_day", "left")
            .select("date_day", F.coalesce("due_payments", F.lit(0)).cast("bigint").alias("due_payments"),
                    F.coalesce("paid_payments", F.lit(0)).cast("bigint").alias("paid_payments"),
                    F.coalesce("amount_paid", F.lit(0.0)).alias("amount_paid")))


def missing_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """(loan_id, installment_no) pairs between a loan's first and last installment with no row.

    Each loan's range is cut into chunks that are spread over tasks before the numbers are
    generated; the recorded pairs are removed with an anti join on both columns.
    """
    rep = _repayments(spark, data_dir).where(F.col("loan_id").isNotNull())
    present = rep.select("loan_id", "installment_no").distinct()
    ranges = present.groupBy("loan_id").agg(F.min("installment_no").alias("lo"), F.max("installment_no").alias("hi"))
    chunks = (ranges.select("loan_id", "hi", F.explode(F.sequence("lo", "hi", F.lit(INSTALLMENT_CHUNK))).alias("start"))
              .repartition("loan_id", "start"))
    expected = chunks.select("loan_id", F.explode(F.sequence(
        "start", F.least(F.col("start") + F.lit(INSTALLMENT_CHUNK - 1), F.col("hi")))).alias("installment_no"))
    return expected.join(present, ["loan_id", "installment_no"], "left_anti")


def repayment_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repayment row's payment id and a hashed key of loan, installment number and due date."""
    rep = _repayments(spark, data_dir)
    return rep.select("payment_id", surrogate_key(["loan_id", "installment_no", "due_date"]).alias("row_key"))


def repayment_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan, over the latest payment versions: payments, late payments (paid after the due
    date), unpaid payments and the largest number of days late."""
    latest = latest_payment_versions(_repayments(spark, data_dir)).where(F.col("loan_id").isNotNull())
    days_late = F.datediff(F.to_date("paid_at"), F.col("due_date"))
    late = F.to_date("paid_at") > F.col("due_date")
    return latest.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(late).cast("bigint").alias("late"),
        F.count_if(F.col("paid_at").isNull()).cast("bigint").alias("unpaid"),
        F.max(F.when(late, days_late)).cast("int").alias("max_days_late"))
