"""The loan pipeline: raw loans -> staged loans -> model features, with checks between layers.

``stage_loans`` and ``loan_features`` are pure DataFrame transformations. The job
functions (taking a session and the folder holding the tables) read the inputs, run the
transformations, write the layer tables and return what they produced.

Plan shape at scale:

* staging keeps the first row per loan key with ``row_number() == 1``; Spark limits each key
  to one row per map task before the single shuffle, so a dominant key stays cheap;
* features take one grouping-sets aggregate over the staged rows (group modes, group means,
  category lists, all from one scan), then a single projection; the small statistics table
  reaches the rows through a size-checked broadcast join, so the staged rows are never
  shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalar import normalize_label, timestamp_ntz_literal
from tidemark.operators import checks as chk
from tidemark.operators.clean import merge_categories, nullify_sentinels, require_values, with_completeness
from tidemark.operators.dedup import asc, best_row_per_key, desc
from tidemark.operators.features import GroupStatistics, discover_categories, impute_from, one_hot
from tidemark.operators.joins import materialize
from tidemark.schemas import LOAN_KEY, RAW_BUSINESS_COLUMNS, SENTINEL_INT_COLUMNS
from tidemark.sources.csv import utc_now
from tidemark.sources.store import TableStore
from tidemark.sources.tables import read_table

# Text tokens that mean "missing" in the raw loan columns, per column.
JOB_YEARS_MISSING = "n/a"
NUMBER_MISSING = "NA"
# Synonyms merged into one home-ownership label.
HOME_OWNERSHIP_SYNONYMS = {"HaveMortgage": "Home Mortgage"}
# Amount recorded for loans whose real amount is unknown.
PLACEHOLDER_AMOUNT = 99999999

STAGED_COLUMNS = RAW_BUSINESS_COLUMNS + ["loaded_at", "source_file", "completeness_score", "loaded_at_trans"]

# Feature table: numeric columns kept as they are (after imputation), in output order.
FEATURE_NUMERIC_COLUMNS = [
    "current_loan_amount", "credit_score", "anual_income", "monthly_debt", "years_credit_history",
    "num_open_accounts", "num_credit_problems", "current_credit_balance", "max_open_credit",
    "bankruptcies", "tax_liens",
]
# Columns a row must have to be used for features at all.
FEATURE_REQUIRED_COLUMNS = ["max_open_credit", "bankruptcies", "tax_liens"]
# Categorical columns encoded as indicators, in block order.
FEATURE_CATEGORY_COLUMNS = ["loan_status", "term", "years_in_current_job", "home_ownership", "purpose"]
# Groups within which missing values are imputed.
IMPUTATION_GROUPS = ["loan_status", "term", "home_ownership", "purpose"]

STAGED_LAYER, FEATURES_LAYER = "staged", "features"
STAGED_TABLE, FEATURES_TABLE = "bank_loans", "bank_loan_features"


def clean_raw_loans(raw: DataFrame) -> DataFrame:
    """Sentinels to NULL (then integers), synonyms merged, purpose labels normalised,
    and ``completeness_score``: the number of non-NULL business values after cleaning.
    Catalyst folds the steps into one projection."""
    tokens = {"years_in_current_job": JOB_YEARS_MISSING, **{c: NUMBER_MISSING for c in SENTINEL_INT_COLUMNS}}
    cleaned = nullify_sentinels(raw.select(*RAW_BUSINESS_COLUMNS, "loaded_at", "source_file"), tokens,
                                casts={c: "bigint" for c in SENTINEL_INT_COLUMNS})
    cleaned = merge_categories(cleaned, "home_ownership", HOME_OWNERSHIP_SYNONYMS)
    cleaned = cleaned.withColumn("purpose", normalize_label("purpose"))
    return with_completeness(cleaned, RAW_BUSINESS_COLUMNS)


def staging_order() -> list:
    """Which record of a key wins: the newest load, then the most complete, then the smallest
    business values in column order, then the source file; NULLs last throughout."""
    return ([desc("loaded_at"), desc("completeness_score")]
            + [asc(c) for c in RAW_BUSINESS_COLUMNS] + [asc("source_file")])


def stage_loans(raw: DataFrame, now: datetime | None = None) -> DataFrame:
    """Staged loans: the best current record of each (loan_id, customer_id) key.

    Among a key's rows only those of its newest load count; of those, the most complete
    cleaned record wins (exact copies are interchangeable). A newer, sparser record beats
    an older, complete one. NULL key parts are equal to each other. ``loaded_at_trans`` is
    the build time, one value for all rows.
    """
    now = now or utc_now()
    best = best_row_per_key(clean_raw_loans(raw), LOAN_KEY, staging_order())
    return best.select(*[F.col(c) for c in STAGED_COLUMNS[:-1]],
                       timestamp_ntz_literal(now).alias("loaded_at_trans"))


def loan_features(staged: DataFrame, group_by: Sequence[str] = tuple(IMPUTATION_GROUPS),
                  categories: dict[str, list[str]] | None = None, naming: str = "slug",
                  keep_columns: Sequence[str] = (), learn_from: Column | None = None) -> DataFrame:
    """Model features from staged loans.

    Rows missing ``max_open_credit``, ``bankruptcies`` or ``tax_liens`` are dropped first.
    ``credit_score`` and ``years_in_current_job`` take the group mode when missing, else the
    table mode; ``anual_income`` the group mean, else the table mean, rounded to an integer.
    Groups are ``group_by`` values, NULL being a group. Then one 0/1 indicator per category of
    loan_status, term, years_in_current_job, home_ownership and purpose. Rows with a NULL key
    part are dropped last, after statistics and categories are taken. ``keep_columns``
    (such as the key) are put in front of the features. With ``learn_from`` only the rows that
    meet this condition shape the filled values and the categories.
    """
    refined = require_values(staged, FEATURE_REQUIRED_COLUMNS)
    known = refined if learn_from is None else refined.where(learn_from)
    stats = GroupStatistics(known, list(group_by), mode_cols=["credit_score", "years_in_current_job"],
                            mean_cols=["anual_income"])
    imputed = impute_from(refined, stats, cast_to={"anual_income": "bigint"})
    if categories is not None:
        cats = categories
    elif set(FEATURE_CATEGORY_COLUMNS) <= set(group_by) | set(stats.mode_cols):
        # Imputed values are existing values, so the categories are those already counted.
        cats = stats.distinct_values(FEATURE_CATEGORY_COLUMNS)
    else:
        cats = discover_categories(imputed if learn_from is None else imputed.where(learn_from), FEATURE_CATEGORY_COLUMNS)
    keyed = imputed.where(F.col("loan_id").isNotNull() & F.col("customer_id").isNotNull())
    narrow = keyed.select(*[F.col(c) for c in keep_columns], *[F.col(c) for c in FEATURE_NUMERIC_COLUMNS],
                          *[F.col(c) for c in FEATURE_CATEGORY_COLUMNS])
    return one_hot(narrow, FEATURE_CATEGORY_COLUMNS, categories=cats, naming=naming)


# -- checks between layers --------------------------------------------------------------

LAYER_CHECKS = {
    "raw": ["loan_id"],
    STAGED_LAYER: ["loan_id", "customer_id"],
    FEATURES_LAYER: FEATURE_NUMERIC_COLUMNS,
}

LAYER_CHECK_SCHEMA = "layer string, check_name string, failures bigint, status string"


def _not_null_rules(layer: str) -> list[chk.RowRule]:
    return [chk.RowRule(f"not_null_{c}", rule=f"`{c}` is not null") for c in LAYER_CHECKS[layer]]


def build_loans(spark: SparkSession, raw: DataFrame, store: TableStore, now: datetime | None = None,
                stop_on_error: bool = True, suffix: str = "") -> DataFrame:
    """Build the staged and feature layers, checking each layer and stopping at a failed check.

    Each layer table is rewritten in full and the next step reads the written table, as do its
    checks, all in one scan of their columns. The result has one
    ``(layer, check_name, failures, status)`` row per check that ran. With ``stop_on_error=False``
    every layer is built and checked whatever the earlier checks say. ``suffix`` is added to the
    names of the layer tables.
    """
    found: list[tuple] = []

    def passes(layer: str, df: DataFrame) -> bool:
        rows = chk.judge_rows(df, _not_null_rules(layer)).collect()
        found.extend((layer, r.check_name, r.failures, r.status) for r in rows)
        return not stop_on_error or all(r.status == "pass" for r in rows)

    if passes("raw", raw):
        staged = store.publish(stage_loans(raw, now), STAGED_LAYER, STAGED_TABLE + suffix)
        if passes(STAGED_LAYER, staged):
            passes(FEATURES_LAYER, store.publish(loan_features(staged), FEATURES_LAYER, FEATURES_TABLE + suffix))
    return spark.createDataFrame(found, LAYER_CHECK_SCHEMA)


# -- jobs -------------------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_loans_raw")


def stage_bank_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staged loan table from ``bank_loans_raw``, replace the stored one, return it."""
    return TableStore(spark).publish(stage_loans(_raw(spark, data_dir)), STAGED_LAYER, STAGED_TABLE)


def build_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw loans and derive the feature table from the staged rows, replacing both tables."""
    store = TableStore(spark)
    staged = stage_bank_loans(spark, data_dir)
    return store.publish(loan_features(staged), FEATURES_LAYER, FEATURES_TABLE)


def build_loan_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check both layers for the loans so far and for the later loads, each with layer
    tables of its own; one row per check that ran. A failed check stops only its own raw table."""
    store = TableStore(spark)
    parts = [build_loans(spark, read_table(spark, data_dir, table), store, suffix=suffix)
             .select(F.lit(table).alias("raw_table"), "*")
             for table, suffix in (("bank_loans_raw", ""), ("loan_updates", "_updates"))]
    return parts[0].unionByName(parts[1])


def drop_sparse_loan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged column's NULL share, and store the staged table without the columns
    more than half NULL."""
    from tidemark.operators.clean import drop_sparse_columns

    store = TableStore(spark)
    staged = stage_bank_loans(spark, data_dir)
    report, kept = drop_sparse_columns(staged, 0.5)
    store.publish(kept, STAGED_LAYER, STAGED_TABLE + "_compact")
    return report


def customer_loan_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: staged loans, charged-off loans, placeholder amounts and the total of the
    other known amounts. A plain aggregate, combined map-side, so a customer holding a tenth
    of all loans is summed in parallel."""
    staged = stage_loans(_raw(spark, data_dir))
    amount = F.col("current_loan_amount")
    return staged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("loan_status") == "Charged Off").cast("bigint").alias("charged_off"),
        F.count_if(amount == PLACEHOLDER_AMOUNT).cast("bigint").alias("placeholder_amounts"),
        F.coalesce(F.sum(F.when(amount != PLACEHOLDER_AMOUNT, amount)), F.lit(0)).cast("bigint").alias("total_amount"))


def staged_for_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged loans, computed once for all checks that are given them."""
    return materialize(stage_loans(_raw(spark, data_dir)))


def check_staged_rowcount_equal(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """One row when the staged table does not have exactly one row per raw key, else none.
    Stages the raw loans unless ``staged`` has them."""
    raw = _raw(spark, data_dir)
    staged = stage_loans(raw) if staged is None else staged
    return chk.equal_rowcount(staged, raw.select(*LOAN_KEY).distinct()).select("count_a", "count_b", "diff")


def check_staged_loan_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """(loan_id, customer_id) pairs on more than one staged row; staging keeps one row per
    pair, so any row here is a staging fault."""
    return chk.unique_combination(stage_loans(_raw(spark, data_dir)), LOAN_KEY)


def check_features_fewer_than_staged(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """One row when the feature table is not strictly smaller than the staged table. Stages the
    raw loans unless ``staged`` has them."""
    staged = staged_for_checks(spark, data_dir) if staged is None else staged
    features = loan_features(staged)
    return chk.fewer_rows_than(features, staged).select("count_a", "count_b", "failures")
