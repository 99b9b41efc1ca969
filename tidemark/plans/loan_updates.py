"""Jobs on later loads of the loan table: merge them into the staged loans, keep the history of
every record, and compare the new loans with those so far.

``bank_loans_raw`` holds the loans so far and ``loan_updates`` the later loads, in the same
columns.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scalar import timestamp_ntz_literal
from tidemark.operators.dedup import best_row_per_key
from tidemark.operators.joins import materialize
from tidemark.operators.ordered import running_count
from tidemark.plans.loans import (
    STAGED_COLUMNS,
    STAGED_LAYER,
    STAGED_TABLE,
    clean_raw_loans,
    stage_bank_loans,
    stage_loans,
    staging_order,
)
from tidemark.schemas import LOAN_KEY, RAW_BUSINESS_COLUMNS
from tidemark.sources.csv import utc_now
from tidemark.sources.store import TableStore
from tidemark.sources.tables import read_table

HISTORY_LAYER, HISTORY_TABLE = "history", "bank_loans"
ATTRIBUTES = [c for c in RAW_BUSINESS_COLUMNS if c not in LOAN_KEY]


def _attributes(staged: DataFrame, side: str) -> DataFrame:
    """Key, business columns and completeness of staged loans, named for one side of a comparison."""
    return staged.select(*[F.col(c).alias(f"{side}_{c}") for c in LOAN_KEY], F.struct(*ATTRIBUTES).alias(side),
                         F.col("completeness_score").alias(f"score_{side}"))


def _same_key(side: str) -> Column:
    """Keys that match those of one side; missing parts are equal."""
    return (F.col("loan_id").eqNullSafe(F.col(f"{side}_loan_id"))
            & F.col("customer_id").eqNullSafe(F.col(f"{side}_customer_id")))


def merge_staged_loans(staged: DataFrame, updates: DataFrame, now: datetime | None = None) -> DataFrame:
    """Staged loans after further raw rows: the same table as staging all raw rows again.

    The best of a key's rows is the best of its staged row and its new rows, so the raw table
    is not read again.
    """
    columns = STAGED_COLUMNS[:-1]
    rows = staged.select(*columns).unionByName(clean_raw_loans(updates).select(*columns))
    best = best_row_per_key(rows, LOAN_KEY, staging_order())
    return best.select(*columns, timestamp_ntz_literal(now or utc_now()).alias("loaded_at_trans"))


def staged_changes(before: DataFrame, after: DataFrame, updates: DataFrame) -> DataFrame:
    """What a merge did to each key of ``updates``: ``action`` (insert, update or none), the
    changed business columns in schema order, and the completeness before and after."""
    keys = updates.select(*LOAN_KEY).distinct()
    joined = (keys.join(_attributes(after, "after"), _same_key("after"))
              .join(_attributes(before, "before"), _same_key("before"), "left"))
    inserted = F.col("score_before").isNull()
    changed = F.array(*[F.when(~inserted & ~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c))
                        for c in ATTRIBUTES])
    return joined.select(*LOAN_KEY, F.array_compact(changed).alias("changed_columns"),
                         "score_before", "score_after").select(
        *LOAN_KEY,
        F.when(inserted, "insert").when(F.size("changed_columns") > 0, "update").otherwise("none").alias("action"),
        "changed_columns", "score_before", "score_after")


def merge_loan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the later loads into the staged table and report, per loan in them, what changed."""
    updates = read_table(spark, data_dir, "loan_updates")
    before = stage_bank_loans(spark, data_dir)
    after = TableStore(spark).publish(merge_staged_loans(before, updates), STAGED_LAYER, STAGED_TABLE)
    return staged_changes(before, after, updates)


def record_history(raw: DataFrame) -> DataFrame:
    """Every version of each loan's cleaned record, with the time from which it held.

    Each load of a key counts with the record that staging would keep of it. A record equal to
    the one before continues its version, so a value that returns begins a new one. A key has
    one row per load by then, however many raw rows it has, so its window stays small.
    """
    loads = best_row_per_key(clean_raw_loans(raw), [*LOAN_KEY, "loaded_at"], staging_order())
    by_time = Window.partitionBy(*LOAN_KEY).orderBy(F.col("loaded_at").asc_nulls_first())
    record = F.struct(*ATTRIBUTES)
    starts = loads.withColumn("_before", F.lag(record).over(by_time)).where(~F.col("_before").eqNullSafe(record))
    valid_to = F.lead("loaded_at").over(by_time)
    return starts.select(*RAW_BUSINESS_COLUMNS, F.row_number().over(by_time).alias("version"),
                         F.col("loaded_at").alias("valid_from"), valid_to.alias("valid_to"),
                         valid_to.isNull().alias("is_current"))


def loan_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of all loan records, so that past states can be looked up."""
    rows = read_table(spark, data_dir, "bank_loans_raw").unionByName(read_table(spark, data_dir, "loan_updates"))
    return TableStore(spark).publish(record_history(rows), HISTORY_LAYER, HISTORY_TABLE)


def column_drift(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """How far the values of each column differ between two tables, from 0 (alike) to 1.

    Text columns take the total variation distance of their values, numbers the largest
    distance between the cumulative shares (Kolmogorov-Smirnov). Also gives the share of NULLs
    on each side. ``distance`` is NULL where a side has no value. Only counts per value are
    compared, in whole numbers; numbers are ordered over range partitions.
    """
    types = dict(old.dtypes)
    empty = {"string": F.lit(None).cast("string"), "bigint": F.lit(None).cast("bigint"),
             "double": F.lit(None).cast("double")}

    def values(df: DataFrame, is_new: int) -> DataFrame:
        cells = [x for c in columns
                 for x in (F.lit(c), *[F.col(c) if types[c] == kind else none for kind, none in empty.items()])]
        return df.select(F.stack(F.lit(len(columns)), *cells).alias("column_name", "text", "whole", "real"),
                         F.lit(is_new).alias("is_new"))

    counts = materialize(values(old, 0).unionByName(values(new, 1)).groupBy("column_name", "text", "whole", "real").agg(
        F.sum(1 - F.col("is_new")).alias("n_old"), F.sum("is_new").alias("n_new")))
    known = F.coalesce(F.col("text").isNotNull() | F.col("whole").isNotNull() | F.col("real").isNotNull(), F.lit(False))
    totals = counts.groupBy("column_name").agg(*[
        F.coalesce(F.sum(F.when(side, F.col(f"n_{name}"))), F.lit(0)).cast("decimal(19,0)").alias(f"{name}_{what}")
        for name in ("old", "new") for what, side in (("known", known), ("null", ~known))])
    # The difference of two shares, times both totals, is a whole number.
    differences = counts.where(known).join(totals, "column_name").select(
        "column_name", "text", F.struct("whole", "real").alias("number"),
        (F.col("n_old").cast("decimal(19,0)") * F.col("new_known")
         - F.col("n_new").cast("decimal(19,0)") * F.col("old_known")).alias("difference"))
    of_text = differences.where("text is not null").groupBy("column_name").agg(
        (F.sum(F.abs("difference")).cast("double") / 2).alias("apart"))
    of_numbers = running_count(differences.where("text is null").select("column_name", "number", "difference"),
                               ["column_name"], "number", "difference")
    # Values are distinct here, so each running sum is that of all values up to one.
    of_numbers = of_numbers.groupBy("column_name").agg(F.max(F.abs("_cum")).cast("double").alias("apart"))
    names = old.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    joined = names.join(totals, "column_name", "left").join(of_text.unionByName(of_numbers), "column_name", "left")

    def double(name: str) -> Column:
        return F.col(name).cast("double")

    return joined.select(
        "column_name",
        F.try_divide(double("old_null"), double("old_null") + double("old_known")).alias("old_missing"),
        F.try_divide(double("new_null"), double("new_null") + double("new_known")).alias("new_missing"),
        F.try_divide("apart", double("old_known") * double("new_known")).alias("distance"))


def loan_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the staged later loads with the staged loans so far, column by column, to see
    whether a model trained on the old ones still fits."""
    return column_drift(stage_loans(read_table(spark, data_dir, "bank_loans_raw")),
                        stage_loans(read_table(spark, data_dir, "loan_updates")), ATTRIBUTES)
