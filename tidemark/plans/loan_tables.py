"""Jobs over the raw loan table and its neighbours: projections, unions, label cleaning,
value counts, reshaping, ratios, bands, freshness, sketches and status history."""

from __future__ import annotations

import hashlib

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scalar import date_literal, normalize_label, safe_add, safe_divide, safe_subtract, width_bucket
from tidemark.operators.checks import freshness
from tidemark.operators.clean import select_except
from tidemark.operators.dedup import asc, best_row_per_key, desc
from tidemark.operators.reshape import column_values, union_tables, unpivot
from tidemark.plans.loans import PLACEHOLDER_AMOUNT
from tidemark.sources.catalog import register_tables, scan_matching
from tidemark.sources.csv import utc_now
from tidemark.sources.tables import read_table

# Columns left out by select_loan_columns_except (matched ignoring case) and the prefix added.
EXCEPT_COLUMNS = ["LOADED_AT", "Source_File", "no_such_column"]
EXCEPT_PREFIX = "raw_"
# Type forced on credit_score when stacking loan sources (legacy stores it as text).
UNION_OVERRIDE = {"credit_score": "string"}
# Catalog database under which the loan tables are registered for pattern scans.
LOAN_DATABASE_PREFIX = "tidemark_loans_"
LOAN_TABLES = ["bank_loans_raw", "legacy_loans", "repayments", "loan_status_history", "loan_applications",
               "branches", "loan_csv_lines", "loan_file_events"]
# Credit score bands: 11 equal bands between 300 and 850, with under- and overflow bands.
SCORE_MIN, SCORE_MAX, SCORE_BANDS = 300, 850, 11
# Freshness limits of the raw table, in hours.
FRESHNESS_WARN_HOURS, FRESHNESS_ERROR_HOURS = 12, 24
# Share of rows above which a purpose value counts as frequent.
FREQUENT_SHARE = 0.01
# Day on which loan statuses are looked up.
STATUS_AS_OF = "2024-06-30"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_loans_raw")


def select_loan_columns_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw loans without the audit columns (names matched ignoring case), prefixed ``raw_``."""
    return select_except(_raw(spark, data_dir), EXCEPT_COLUMNS, prefix=EXCEPT_PREFIX)


def union_loan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and legacy loans stacked by column name and tagged with their table name."""
    frames = {"bank_loans_raw": _raw(spark, data_dir), "legacy_loans": read_table(spark, data_dir, "legacy_loans")}
    return union_tables(frames, column_override=UNION_OVERRIDE)


def scan_loan_tables(spark: SparkSession, data_dir: str, pattern: str = "%_loans%") -> DataFrame:
    """Every loan table of the folder whose name matches ``pattern`` (LIKE, ignoring case), stacked.

    The tables are registered in a database of their own, so no other table is touched.
    """
    database = LOAN_DATABASE_PREFIX + hashlib.md5(data_dir.encode()).hexdigest()
    register_tables(spark, database, data_dir, LOAN_TABLES)
    return scan_matching(spark, database, pattern, column_override=UNION_OVERRIDE)


def purpose_labels_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw purpose spelling with its cleaned label and row count."""
    raw = _raw(spark, data_dir)
    return raw.groupBy("purpose").agg(F.count(F.lit(1)).alias("row_count")).select(
        "purpose", normalize_label("purpose").alias("clean_purpose"), "row_count")


def purpose_value_counts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw purpose values (NULL included) with their positions."""
    top = column_values(_raw(spark, data_dir), "purpose", max_records=k)
    # The window runs over the k rows left after the top-k limit, never over the table.
    order = Window.orderBy(F.col("row_count").desc(), F.col("purpose").asc_nulls_last())
    return top.select(F.row_number().over(order).cast("int").alias("position"), "purpose", "row_count")


def unpivot_loan_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw loan row and business attribute, values as text, identifiers kept."""
    return unpivot(_raw(spark, data_dir), exclude=["loan_id", "customer_id", "loaded_at", "source_file"])


def loan_safe_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debt-to-income, total exposure and credit headroom per raw row, NULL-safe, never dividing by 0."""
    raw = _raw(spark, data_dir)
    return raw.select(
        "loan_id", "customer_id", "source_file",
        safe_divide(F.lit(12) * F.col("monthly_debt"), F.col("anual_income").cast("double")).alias("debt_to_income"),
        safe_add(["current_loan_amount", "current_credit_balance"]).cast("bigint").alias("total_exposure"),
        safe_subtract(["max_open_credit", "current_credit_balance"]).cast("bigint").alias("credit_headroom"))


def credit_score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per credit score band: 0 below 300, 1..11 in 50-point bands, 12 at 850 or above."""
    raw = _raw(spark, data_dir).where(F.col("credit_score").isNotNull())
    bucket = width_bucket("credit_score", SCORE_MIN, SCORE_MAX, SCORE_BANDS).cast("int")
    return raw.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("row_count"))


def raw_freshness_check(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Age of the newest raw load against the 12-hour warning and 24-hour error limits."""
    return freshness(_raw(spark, data_dir), "loaded_at", now or utc_now(), FRESHNESS_WARN_HOURS, FRESHNESS_ERROR_HOURS)


def approx_distinct_keys_per_file(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per load file: exact rows, and HyperLogLog++ estimates of distinct loans and customers
    (relative standard deviation ``rsd``; a 5% bound is 5 standard deviations)."""
    return _raw(spark, data_dir).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("loan_id", rsd).cast("bigint").alias("approx_loans"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"))


def approx_frequent_purposes(spark: SparkSession, data_dir: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Purpose values (as stored) making up more than ``share`` of the non-NULL rows.

    Counts are combined map-side per value, so the result is exact, which is within any
    stated error.
    """
    purposes = _raw(spark, data_dir).where(F.col("purpose").isNotNull())
    counts = purposes.groupBy("purpose").agg(F.count(F.lit(1)).alias("approx_count"))
    total = purposes.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("approx_count") > F.lit(share) * F.col("_n")) \
        .select("purpose", "approx_count")


def approx_amount_deciles_by_term(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of known loan amounts per term (placeholder amount left out); the
    rank error is at most n / ``accuracy``."""
    raw = _raw(spark, data_dir)
    amounts = raw.where(F.col("current_loan_amount").isNotNull() & (F.col("current_loan_amount") != PLACEHOLDER_AMOUNT))
    deciles = [d / 10 for d in range(1, 10)]
    g = amounts.groupBy("term").agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx("current_loan_amount", deciles, accuracy).alias("q"))
    return g.select("term", "n", F.posexplode("q").alias("i", "amount")).select(
        "term", ((F.col("i") + 1) * 10).cast("int").alias("decile"), F.col("n").cast("bigint"),
        F.col("amount").cast("bigint"))


def loan_status_as_of(spark: SparkSession, data_dir: str, as_of: str = STATUS_AS_OF) -> DataFrame:
    """Each loan's status valid on ``as_of``: the valid range starting last (ties by status,
    then customer)."""
    history = read_table(spark, data_dir, "loan_status_history")
    day = date_literal(as_of)
    valid = history.where(F.col("valid_from").isNotNull() & (F.col("valid_from") <= day)
                          & (F.col("valid_to").isNull() | (day < F.col("valid_to"))))
    best = best_row_per_key(valid.select("loan_id", "customer_id", "status", "valid_from"), ["loan_id"],
                            [desc("valid_from"), asc("status"), asc("customer_id")])
    return best.select("loan_id", "customer_id", "status", "valid_from")
