"""Incremental tables kept up to date from streams: staged loans, repayment totals and
deduplicated landing notifications.

Staged loans and payment versions keep "the best row per key" in Spark's state store: the
choice is a ``min`` over an ordering struct, which is associative, so each micro-batch only
merges its rows into the per-key state. Changed keys are emitted in update mode and written
as one partition per micro-batch (overwritten on replay, so exactly once); the current
table is the best row per key over those changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import Order, order_struct
from tidemark.plans.loans import STAGED_COLUMNS, clean_raw_loans, staging_order
from tidemark.plans.repayments import REPAYMENT_COLUMNS
from tidemark.schemas import EVENT_SCHEMA, LOAN_KEY, RAW_LOAN_SCHEMA
from tidemark.session import shared_dir
from tidemark.sources.store import TableStore
from tidemark.sources.tables import read_table
from tidemark.streaming.common import read_table_stream, run_to_end

# Lateness allowed for landing notifications before their dedup state is dropped: six hours
# inclusive, and an event exactly as old as the watermark counts as late.
EVENT_LATENESS = "6 hours 1 second"


def _best_struct(df: DataFrame, order: list[Order], payload: list[str]):
    return F.struct(order_struct(df, order).alias("k"), F.struct(*[F.col(c) for c in payload]).alias("v"))


def best_per_key_stream(df: DataFrame, keys: list[str], order: list[Order]) -> DataFrame:
    """Streaming aggregate: per key, the best row so far, as a struct column ``best``."""
    return df.groupBy(*keys).agg(F.min(_best_struct(df, order, df.columns)).alias("best"))


def resolve_changes(changes: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Current table from emitted changes: the best (smallest) version of each key."""
    best = changes.groupBy(*keys).agg(F.min("best").alias("best"))
    return best.select(*[F.col(f"best.v.{c}").alias(c) for c in columns])


def _changes_writer(store: TableStore, name: str):
    def write(batch: DataFrame, epoch: int) -> None:
        store.write_batch(batch, "changes", name, epoch)
    return write


def _run_keyed_state(spark: SparkSession, stream: DataFrame, keys: list[str], order: list[Order], name: str,
                     run_dir: str) -> DataFrame:
    store = TableStore(spark, f"{run_dir}/tables")
    state = best_per_key_stream(stream, keys, order)
    writer = state.writeStream.outputMode("update").foreachBatch(_changes_writer(store, name))
    run_to_end(writer, f"{run_dir}/checkpoint")
    # An input without rows writes no batch; the changes are then an empty table.
    return store.read_appended("changes", name, state.schema)


def stream_latest_loans(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged loans maintained from the raw table read as a stream: each key keeps its best
    record so far, and a later load replaces it. Equals batch staging (without the build time)."""
    run_dir = run_dir or f"{shared_dir(spark)}/streams/staged-{uuid.uuid4().hex}"
    raw = read_table_stream(spark, data_dir, "bank_loans_raw", RAW_LOAN_SCHEMA, max_files_per_trigger)
    cleaned = clean_raw_loans(raw)
    changes = _run_keyed_state(spark, cleaned, LOAN_KEY, staging_order(), "staged_loans", run_dir)
    return resolve_changes(changes, LOAN_KEY, STAGED_COLUMNS[:-1])


def stream_repayment_totals(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per loan, payments and amount paid over each payment's latest version, kept from the
    repayments table read as a stream. Corrections replace earlier versions; copies count once."""
    from tidemark.operators.dedup import asc, desc

    run_dir = run_dir or f"{shared_dir(spark)}/streams/repayments-{uuid.uuid4().hex}"
    schema = read_table(spark, data_dir, "repayments").schema
    stream = read_table_stream(spark, data_dir, "repayments", schema, max_files_per_trigger)
    others = [c for c in REPAYMENT_COLUMNS if c not in ("payment_id", "recorded_at")]
    order = [desc("recorded_at")] + [asc(c) for c in others]
    changes = _run_keyed_state(spark, stream, ["payment_id"], order, "payment_versions", run_dir)
    latest = resolve_changes(changes, ["payment_id"], REPAYMENT_COLUMNS)
    return latest.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount_paid"), F.lit(0.0)).alias("amount_paid_total"))


def dedup_events_stream(events: DataFrame, lateness: str = EVENT_LATENESS) -> DataFrame:
    """Each notification once: duplicates by ``event_id`` are dropped while the event is within
    ``lateness`` of the newest event time seen; older state is evicted, so state stays bounded."""
    columns = events.columns
    with_ts = events.withColumn("_event_ts", F.col("event_time").cast("timestamp"))
    deduped = with_ts.withWatermark("_event_ts", lateness).dropDuplicatesWithinWatermark(["event_id"])
    return deduped.select(*columns)


def stream_file_event_dedup(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing notifications deduplicated by event id from a stream, written to a Parquet sink
    (exactly once through the checkpoint); returns the sink's contents."""
    run_dir = run_dir or f"{shared_dir(spark)}/streams/events-{uuid.uuid4().hex}"
    events = read_table_stream(spark, data_dir, "loan_file_events", EVENT_SCHEMA, max_files_per_trigger)
    out = f"{run_dir}/tables/events"
    writer = dedup_events_stream(events).writeStream.format("parquet").option("path", out).outputMode("append")
    run_to_end(writer, f"{run_dir}/checkpoint")
    return spark.read.schema(EVENT_SCHEMA).parquet(out)
