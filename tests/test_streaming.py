"""Streaming jobs: results equal the batch jobs, and restarts neither lose nor repeat rows."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows
from tidemark.plans.landing import ingest_loan_files, qualifying_events
from tidemark.plans.loans import stage_loans
from tidemark.plans.repayments import latest_payment_versions
from tidemark.sources.tables import read_table
from tidemark.streaming.incremental import stream_file_event_dedup, stream_latest_loans, stream_repayment_totals
from tidemark.streaming.ingest import ingest_loan_file_stream


def _write_parts(df, folder, name, order_col, parts, start=0, stop=None):
    """Write ``df`` as numbered part files of table ``name``, split in ``order_col`` order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(order_col).asc_nulls_first())))
    for p in range(start, stop if stop is not None else parts):
        piece = ranked.where(F.col("_part") == p + 1).drop("_part")
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet", f"part={p:03d}"))


def test_stream_staging_survives_restart(spark, sf001, scratch):
    raw = read_table(spark, sf001, "bank_loans_raw")
    data = os.path.join(scratch, "data")
    run = os.path.join(scratch, "run")
    _write_parts(raw, data, "bank_loans_raw", "loaded_at", 4, 0, 2)
    stream_latest_loans(spark, data, run_dir=run, max_files_per_trigger=1).count()
    _write_parts(raw, data, "bank_loans_raw", "loaded_at", 4, 2, 4)
    streamed = stream_latest_loans(spark, data, run_dir=run, max_files_per_trigger=1)
    batch = stage_loans(raw).drop("loaded_at_trans")
    assert_same_rows(streamed.columns, [tuple(r) for r in streamed.collect()],
                     batch.columns, [tuple(r) for r in batch.collect()])


def test_stream_repayment_totals_count_latest_versions_once(spark, sf001, scratch):
    rep = read_table(spark, sf001, "repayments")
    data = os.path.join(scratch, "data")
    run = os.path.join(scratch, "run")
    _write_parts(rep, data, "repayments", "recorded_at", 3, 0, 1)
    stream_repayment_totals(spark, data, run_dir=run).count()
    _write_parts(rep, data, "repayments", "recorded_at", 3, 1, 3)
    streamed = stream_repayment_totals(spark, data, run_dir=run)
    batch = latest_payment_versions(rep).where("loan_id is not null").groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("amount_paid"), F.lit(0.0)).alias("amount_paid_total"))
    assert_same_rows(streamed.columns, [tuple(r) for r in streamed.collect()],
                     batch.columns, [tuple(r) for r in batch.collect()])


def test_stream_event_dedup_emits_each_event_once(spark, sf001, scratch):
    events = read_table(spark, sf001, "loan_file_events")
    # Every notification delivered twice, the copy in a later file.
    doubled = events.unionByName(events)
    data = os.path.join(scratch, "data")
    _write_parts(doubled, data, "loan_file_events", "received_at", 3)
    out = stream_file_event_dedup(spark, data, run_dir=os.path.join(scratch, "run"), max_files_per_trigger=1)
    assert out.count() == events.select("event_id").distinct().count()
    assert out.select("event_id").distinct().count() == out.count()


def test_stream_ingest_loads_each_file_once(spark, sf001, scratch):
    events = read_table(spark, sf001, "loan_file_events")
    data = os.path.join(scratch, "data")
    run = os.path.join(scratch, "run")
    for name in ("loan_csv_lines", "bank_loans_raw"):
        read_table(spark, sf001, name).write.parquet(os.path.join(data, f"{name}.parquet"))
    _write_parts(events, data, "loan_file_events", "received_at", 2, 0, 1)
    ingest_loan_file_stream(spark, data, run_dir=run).count()
    _write_parts(events, data, "loan_file_events", "received_at", 2, 1, 2)
    streamed = ingest_loan_file_stream(spark, data, run_dir=run)
    again = ingest_loan_file_stream(spark, data, run_dir=run)
    assert again.count() == streamed.count()

    known = read_table(spark, sf001, "bank_loans_raw").select("source_file").distinct()
    keys = (qualifying_events(events).where(F.col("event_name").startswith("ObjectCreated:"))
            .select(F.col("object_key").alias("source_file")).distinct().join(known, "source_file", "left_anti"))
    batch = ingest_loan_files(spark, sf001).join(keys, "source_file", "left_semi")
    cols = [c for c in batch.columns if c != "loaded_at"]
    assert_same_rows(cols, [tuple(r) for r in streamed.select(*cols).collect()],
                     cols, [tuple(r) for r in batch.select(*cols).collect()])


def test_stream_staging_of_an_empty_table(spark, sf001, scratch):
    raw = read_table(spark, sf001, "bank_loans_raw").limit(0)
    data = os.path.join(scratch, "data")
    raw.write.parquet(os.path.join(data, "bank_loans_raw.parquet"))
    assert stream_latest_loans(spark, data, run_dir=os.path.join(scratch, "run")).count() == 0
