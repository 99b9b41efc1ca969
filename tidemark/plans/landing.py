"""Landing jobs: load CSV files into the raw table, quarantine bad lines, list landing objects,
and read landing files with inferred types.

The landing files reach Spark as a table of lines (``source_file``, ``line_number``,
``line``). Parsing is a projection over those lines, so files of any size and number are
split across tasks; each load is written once, as a new batch of the append-only raw table,
with accepted and rejected lines in separate partitions of that batch.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.functions.scalar import timestamp_ntz_literal
from tidemark.operators.checks import RowRule, failing_rows, judge_rows
from tidemark.operators.joins import measured
from tidemark.plans.loans import (
    FEATURES_LAYER,
    FEATURES_TABLE,
    PLACEHOLDER_AMOUNT,
    STAGED_LAYER,
    STAGED_TABLE,
    loan_features,
    stage_loans,
)
from tidemark.schemas import RAW_BUSINESS_COLUMNS, RAW_BUSINESS_FIELDS, RAW_LOAN_SCHEMA, RAW_TEXT_WIDTHS
from tidemark.sources.csv import CSV_LINE_OPTIONS, UNREAD, infer_types, nullify_tokens, parse_csv_lines, single_lines, utc_now
from tidemark.sources.store import TableStore
from tidemark.sources.tables import read_table

RAW_LAYER, LOADS_TABLE = "raw", "loan_loads"
OUTCOME_COLUMN = "outcome"
LOADED, REJECTED = "loaded", "rejected"
QUARANTINE_COLUMNS = ["source_file", "line_number", "reason", "line"]

# Landing objects that qualify for loading: a key under this prefix with this suffix
# (case-sensitive), announced by an object-created event.
LANDING_PREFIX, LANDING_SUFFIX = "data/", ".csv"
CREATED_EVENT_PREFIX, REMOVED_EVENT_PREFIX = "ObjectCreated:", "ObjectRemoved:"
# Text tokens read as missing when types are inferred.
INFERRED_NULL_TOKENS = ("NA", "n/a", "")

LOAD_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("line_number", LongType())]
    + [f for f in RAW_LOAN_SCHEMA.fields if f.name in RAW_BUSINESS_COLUMNS]
    + [StructField("reason", StringType()), StructField("line", StringType()),
       StructField("loaded_at", RAW_LOAN_SCHEMA["loaded_at"].dataType)]
    + [StructField(OUTCOME_COLUMN, StringType())]
)


def parse_loan_lines(lines: DataFrame, loaded_at: datetime) -> DataFrame:
    """Landing lines -> typed loan rows with ``reason`` (NULL when loadable), the stored text of
    rejected lines, ``loaded_at`` and ``outcome``."""
    parsed = parse_csv_lines(lines, RAW_BUSINESS_FIELDS, RAW_TEXT_WIDTHS)
    return parsed.select(
        "source_file", "line_number", *RAW_BUSINESS_COLUMNS, "reason", "line",
        timestamp_ntz_literal(loaded_at).alias("loaded_at"),
        F.when(F.col("reason").isNull(), F.lit(LOADED)).otherwise(F.lit(REJECTED)).alias(OUTCOME_COLUMN))


def load_batch(store: TableStore, lines: DataFrame, batch_id: str | int, loaded_at: datetime,
               table: str = LOADS_TABLE) -> None:
    """Parse ``lines`` and write them as batch ``batch_id`` of the raw loads (idempotent per id)."""
    parsed = parse_loan_lines(lines, loaded_at)
    path = f"{store.path(RAW_LAYER, table)}/batch={batch_id}"
    parsed.write.mode("overwrite").partitionBy(OUTCOME_COLUMN).parquet(path)


def read_loads(store: TableStore, table: str = LOADS_TABLE) -> DataFrame:
    """Every written load batch (columns of ``LOAD_SCHEMA`` plus ``batch``)."""
    return store.read_appended(RAW_LAYER, table, LOAD_SCHEMA)


def accepted_rows(loads: DataFrame) -> DataFrame:
    """Loaded lines as raw loan rows (the 21 raw columns)."""
    return loads.where(F.col(OUTCOME_COLUMN) == LOADED).select(*[f.name for f in RAW_LOAN_SCHEMA.fields])


def rejected_rows(loads: DataFrame) -> DataFrame:
    return loads.where(F.col(OUTCOME_COLUMN) == REJECTED).select(*QUARANTINE_COLUMNS)


def ingest_loan_files(spark: SparkSession, data_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    """Load every landing file's lines into the raw table as one new batch; return the loaded rows.

    All files of the load share one ``loaded_at``. Rejected lines go to the same batch's
    quarantine partition.
    """
    store = TableStore(spark)
    batch_id = store.new_batch_id()
    load_batch(store, read_table(spark, data_dir, "loan_csv_lines"), batch_id, loaded_at or utc_now())
    batch = store.read_appended(RAW_LAYER, LOADS_TABLE, LOAD_SCHEMA).where(F.col("batch") == batch_id)
    return accepted_rows(batch)


def refresh_loans_from_landing(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Load the landing files that were not loaded before, then stage all loans loaded so far.

    New rows are appended to the loads kept for this data folder, rejected lines to their
    quarantine partition. A file counts as loaded once any of its lines is there or in
    ``bank_loans_raw``, so running again appends nothing. The load time is later than every
    earlier one: a loan in a landing file replaces its older record.
    """
    store, now = TableStore(spark), now or utc_now()
    # Each data folder has loads of its own, so those of different folders never mix.
    table = f"{LOADS_TABLE}_{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
    stored = read_table(spark, data_dir, "bank_loans_raw")
    loads = read_loads(store, table)
    seen = stored.select("source_file", "loaded_at").unionByName(loads.select("source_file", "loaded_at"))
    lines = read_table(spark, data_dir, "loan_csv_lines").join(
        seen.select("source_file").distinct(), "source_file", "left_anti")
    if not lines.isEmpty():
        newest = seen.agg(F.max("loaded_at")).first()[0]
        loaded_at = max(now, newest + timedelta(microseconds=1)) if newest else now
        load_batch(store, lines, store.new_batch_id(), loaded_at, table)
        loads = read_loads(store, table)
    staged = stage_loans(stored.unionByName(accepted_rows(loads)), now)
    return store.publish(staged, STAGED_LAYER, STAGED_TABLE)


def refresh_loan_features(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Load the waiting landing files, then build the feature table from the stored staged loans, so
    that loans from landing files reach it."""
    staged = refresh_loans_from_landing(spark, data_dir, now)
    return TableStore(spark).publish(loan_features(staged), FEATURES_LAYER, FEATURES_TABLE)


def quarantine_loan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing data line that cannot be loaded, with its file, line number, reason and text."""
    parsed = parse_loan_lines(read_table(spark, data_dir, "loan_csv_lines"), utc_now())
    return rejected_rows(parsed)


def qualifying_events(events: DataFrame) -> DataFrame:
    """Events on object keys that qualify for loading (prefix and suffix, case-sensitive)."""
    key = F.col("object_key")
    return events.where(key.startswith(LANDING_PREFIX) & key.endswith(LANDING_SUFFIX))


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per qualifying landing object: first creation, number of create events, latest
    event (ties to the largest event id) and whether that event was a removal.

    Repeated deliveries of an event are one event; arrival order does not matter.
    """
    events = qualifying_events(read_table(spark, data_dir, "loan_file_events")).dropDuplicates(["event_id"])
    created = F.col("event_name").startswith(CREATED_EVENT_PREFIX)
    manifest = events.groupBy("object_key").agg(
        F.min(F.when(created, F.col("event_time"))).alias("first_created_at"),
        F.count_if(created).cast("bigint").alias("create_events"),
        F.max("event_time").alias("last_event_time"),
        F.max_by("event_name", F.struct("event_time", "event_id")).alias("last_event_name"))
    return manifest.select(
        "object_key", F.col("first_created_at").cast("timestamp_ntz"), "create_events",
        F.col("last_event_time").cast("timestamp_ntz"), "last_event_name",
        F.col("last_event_name").startswith(REMOVED_EVENT_PREFIX).alias("is_deleted"))


def reconcile_landing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every landing file: one row per file that was announced, has lines
    waiting or has rows in the raw table.

    ``status`` is the first that applies: reloaded, loaded, deleted, pending (a line can load),
    unloadable (none can) or missing (announced only). Each input is counted by file first and
    the counts are stacked, so nothing larger than one row per file is joined.
    """
    one = F.lit(1)
    announced = landing_file_manifest(spark, data_dir).select(
        F.col("object_key").alias("source_file"), "create_events", F.col("is_deleted").cast("int").alias("deleted"))
    lines = read_table(spark, data_dir, "loan_csv_lines")
    data = parse_loan_lines(lines, utc_now()).groupBy("source_file").agg(
        F.count(one).alias("data_lines"), F.count("reason").alias("rejected_lines"))
    raw = read_table(spark, data_dir, "bank_loans_raw").groupBy("source_file").agg(
        F.count(one).alias("raw_rows"), F.count_distinct("loaded_at").alias("loads"))
    parts = announced
    for part in (lines.groupBy("source_file").agg(F.count(one).alias("lines")), data, raw):
        parts = parts.unionByName(part, allowMissingColumns=True)
    counts = [c for c in parts.columns if c != "source_file"]
    files = parts.groupBy("source_file").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    status = (F.when(F.col("loads") > 1, "reloaded").when(F.col("loads") == 1, "loaded")
              .when(F.col("deleted") > 0, "deleted").when(F.col("data_lines") > F.col("rejected_lines"), "pending")
              .when(F.col("lines") > 0, "unloadable").otherwise("missing"))
    return files.select("source_file", (F.col("create_events") > 0).alias("is_announced"), "data_lines",
                        "rejected_lines", "raw_rows", "loads", status.alias("status"))


def header_names(header: Column) -> Column:
    """The column names in a header line, as an array. Quoted names may hold commas; a name that is
    empty or taken, ignoring case, is named by its place."""
    # A comma separates names if an even number of quotes follows it.
    names = F.transform(F.split(header, r',(?=(?:[^"]*"[^"]*")*[^"]*$)'),
                        lambda n: F.replace(F.regexp_replace(F.trim(n), '^"(.*)"$', "$1"), F.lit('""'), F.lit('"')))
    lower = F.transform(names, lambda n: F.lower(n))
    return F.transform(names, lambda n, i: F.when((n == "") | (F.array_position(lower, F.lower(n)) <= i),
                                                  F.concat(F.lit("_c"), i.cast("string"))).otherwise(n))


def read_inferred_csv_lines(lines: DataFrame, null_tokens=INFERRED_NULL_TOKENS, keep_file: bool = False) -> DataFrame:
    """Landing lines read as CSV with a header: names from each file's own header, types inferred
    from the values, ``null_tokens`` read as NULL. Header and blank lines are not data, and a
    line delivered twice counts once. Files are stacked by column name. Where a line has more or
    fewer fields than its header, ``_unread`` keeps its text; without such lines there is no
    such column. With ``keep_file`` the ``source_file`` of each row comes first, as it is.

    Each line becomes a map from its header's names to its fields, so any number of different
    headers takes one scan. Only the column names reach the driver."""
    lines = single_lines(lines, ["source_file", "line_number"])
    text = F.regexp_replace(F.col("line"), "\r$", "")
    headers = measured(lines.where(F.col("line_number") == 1).select(
        "source_file", header_names(F.regexp_replace(text, "^\ufeff", "")).alias("_names")))
    first = ["source_file"] if keep_file else []
    # In the order in which the names come in the first header that has them.
    place = F.min(F.struct(F.array_join("_names", ","), F.col("_at")))
    columns = [r["_name"] for r in headers.select("_names", F.posexplode("_names").alias("_at", "_name"))
               .groupBy("_name").agg(place.alias("_place")).orderBy("_place").collect()]
    if not columns:
        # No file has a header line, so there are no columns (and no data lines) to read.
        return lines.sparkSession.createDataFrame([], "source_file string" if keep_file else StructType([]))
    most = headers.agg(F.max(F.size("_names"))).first()[0]
    # Each line is filled up to the widest header, so it has the right number of fields if it had before.
    data = lines.where((F.col("line_number") != 1) & (F.trim(text) != "")).join(headers, "source_file").select(
        *first, "_names", text.alias("_text"), F.concat(text, F.repeat(F.lit(","), most - F.size("_names"))).alias("_filled"))
    schema = ", ".join([*(f"_f{i} string" for i in range(most)), f"{UNREAD} string"])
    fields = F.from_csv("_filled", schema, CSV_LINE_OPTIONS | {"columnNameOfCorruptRecord": UNREAD})
    parsed = data.select(*first, "_names", "_text", F.inline(F.array(F.struct(fields.alias("_p")))))
    is_read = F.col(f"_p.{UNREAD}").isNull()
    values = F.slice(F.array(*[F.col(f"_p._f{i}") for i in range(most)]), 1, F.size("_names"))
    parsed = parsed.select(*first, F.when(is_read, F.map_from_arrays("_names", values)).alias("_row"),
                           F.when(~is_read, F.col("_text")).alias(UNREAD))
    parsed = parsed.select(*first, *[F.col("_row")[c].alias(c) for c in columns], UNREAD)
    kept = [*first, UNREAD]
    if parsed.where(F.col(UNREAD).isNotNull()).isEmpty():
        parsed, kept = parsed.drop(UNREAD), first
    return infer_types(nullify_tokens(parsed, null_tokens, exclude=kept), exclude=kept)


def read_inferred_loan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing loan files with a header, inferred types and NA / n/a / empty as NULL."""
    return read_inferred_csv_lines(read_table(spark, data_dir, "loan_csv_lines"))


# Checks of a landing file before it is loaded. A file with an error stays out.
_ACCEPTED = f"{OUTCOME_COLUMN} = '{LOADED}'"
_KEY_KNOWN = "loan_id is not null and customer_id is not null"
LANDING_RULES = [
    RowRule("line_loads", "line_number is not null", _ACCEPTED, error_if="failures > 5"),
    RowRule("key_known", _ACCEPTED, _KEY_KNOWN),
    RowRule("key_once", f"{_ACCEPTED} and {_KEY_KNOWN}", "not is_repeated", error_if="failures > 20"),
    RowRule("score_in_range", f"{_ACCEPTED} and credit_score is not null", "credit_score between 300 and 850",
            error_if="failures > 25"),
    RowRule("placeholder_is_paid", f"{_ACCEPTED} and current_loan_amount = {PLACEHOLDER_AMOUNT}",
            "loan_status <=> 'Fully Paid'"),
]


def gate_landing_files(spark: SparkSession, data_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    """Check every landing file, then load those without an error into the raw table.

    Returns one row per file and check, also for files without data lines. The rows that fail are
    stored with their file and the name of the check. The files are parsed once; checks, failing
    rows and the load read the parsed rows.
    """
    store = TableStore(spark)
    lines = read_table(spark, data_dir, "loan_csv_lines")
    parsed = store.publish(parse_loan_lines(lines, loaded_at or utc_now()), "landing", "parsed_lines")
    key = ["source_file", "loan_id", "customer_id"]
    repeated = measured(parsed.where(f"{_ACCEPTED} and {_KEY_KNOWN}").groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                        .where("_n > 1").select(*key, F.lit(True).alias("_again")))
    rows = parsed.join(repeated, key, "left").withColumn("is_repeated", F.col("_again").isNotNull()).drop("_again")
    # A row without a line stands for each file, so that files without data are judged as well.
    files = lines.select("source_file").distinct()
    found = measured(judge_rows(rows.unionByName(files, allowMissingColumns=True), LANDING_RULES, by=["source_file"]))
    stopped = measured(found.where("status = 'error'").select("source_file").distinct())
    store.publish(failing_rows(rows, LANDING_RULES), "check_failures", "landing_rows")
    batch = f"{store.path(RAW_LAYER, LOADS_TABLE)}/batch={store.new_batch_id()}"
    parsed.join(stopped, "source_file", "left_anti").write.partitionBy(OUTCOME_COLUMN).parquet(batch)
    is_stopped = stopped.withColumn("_stopped", F.lit(True))
    return found.join(is_stopped, "source_file", "left").select(
        "source_file", "check_name", "checked_rows", "failures", "status", F.col("_stopped").isNull().alias("is_loaded"))
