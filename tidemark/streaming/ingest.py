"""Continuous ingest: object-store notifications in, newly announced CSV files loaded once.

Each micro-batch of notifications is handled in ``foreachBatch``:

1. keep object-created events on qualifying keys (``data/...csv``);
2. drop keys already loaded, either in the raw table as it was when the stream started or
   by an earlier micro-batch of this stream (a small per-batch manifest of loaded keys);
3. load the new keys' lines as batch ``stream-<epoch>`` of the raw loads, and record the
   keys in the manifest under the same epoch.

Both writes overwrite the epoch's own partition, so a micro-batch replayed after a failure
rewrites the same rows instead of adding them again; the checkpoint makes a restart resume
after the last committed epoch, and a run with no new events writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.plans.landing import (
    CREATED_EVENT_PREFIX,
    LOAD_SCHEMA,
    RAW_LAYER,
    LOADS_TABLE,
    accepted_rows,
    load_batch,
    qualifying_events,
)
from tidemark.schemas import EVENT_SCHEMA
from tidemark.session import shared_dir
from tidemark.sources.csv import utc_now
from tidemark.sources.store import TableStore
from tidemark.sources.tables import read_table
from tidemark.streaming.common import read_table_stream, run_to_end

LOADED_KEYS_TABLE = "loaded_keys"
KEY_SCHEMA = StructType([StructField("object_key", StringType())])


class FileLoader:
    """The ``foreachBatch`` handler: loads each micro-batch's newly announced files."""

    def __init__(self, store: TableStore, lines: DataFrame, known_keys: DataFrame):
        self.store = store
        self.lines = lines
        self.known_keys = known_keys

    def loaded_keys(self, exclude_batch: str) -> DataFrame:
        loaded = self.store.read_appended(RAW_LAYER, LOADED_KEYS_TABLE, KEY_SCHEMA)
        return loaded.where(F.col("batch") != exclude_batch).select("object_key")

    def __call__(self, events: DataFrame, epoch: int) -> None:
        batch = f"stream-{epoch}"
        created = qualifying_events(events).where(F.col("event_name").startswith(CREATED_EVENT_PREFIX))
        keys = created.select("object_key").distinct()
        done = self.known_keys.unionByName(self.loaded_keys(batch))
        new_keys = keys.join(done, "object_key", "left_anti")
        new_keys = self.store.publish(new_keys, "stream_work", f"new_keys_{batch}")
        lines = self.lines.join(new_keys.withColumnRenamed("object_key", "source_file"), "source_file", "left_semi")
        load_batch(self.store, lines, batch, utc_now())
        self.store.write_batch(new_keys, RAW_LAYER, LOADED_KEYS_TABLE, batch)


def ingest_stream(spark: SparkSession, events: DataFrame, lines: DataFrame, raw: DataFrame, store: TableStore,
                  checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    """Start continuous ingest of the files announced in the ``events`` stream.

    ``raw`` is the raw table before the stream; its source files count as loaded. The set of
    those keys is computed once and checkpointed, so batches never rescan the raw table.
    """
    known = raw.select(F.col("source_file").alias("object_key")).distinct()
    known = store.publish(known, "stream_work", "known_keys")
    loader = FileLoader(store, lines, known)
    writer = events.writeStream.foreachBatch(loader)
    return run_to_end(writer, checkpoint, available_now, processing_time)


def ingest_loan_file_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Load each newly announced landing CSV file once into the raw table; return the rows appended.

    ``run_dir`` holds the stream's checkpoint and tables; reusing it continues the same stream
    (a restart), a new one starts afresh.
    """
    run_dir = run_dir or f"{shared_dir(spark)}/streams/ingest-{uuid.uuid4().hex}"
    store = TableStore(spark, f"{run_dir}/tables")
    events = read_table_stream(spark, data_dir, "loan_file_events", EVENT_SCHEMA)
    ingest_stream(spark, events, read_table(spark, data_dir, "loan_csv_lines"),
                  read_table(spark, data_dir, "bank_loans_raw"), store, f"{run_dir}/checkpoint")
    return accepted_rows(store.read_appended(RAW_LAYER, LOADS_TABLE, LOAD_SCHEMA))
