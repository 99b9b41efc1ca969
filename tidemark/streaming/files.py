"""Continuous ingest of CSV files dropped in a landing folder.

Spark's file source lists the folder each micro-batch and reads only files it has not seen;
the checkpoint records which files are done, so a restart reads only new files and a run
without new files adds no rows. Each micro-batch writes its loaded rows and its rejected
rows as partitions named after the micro-batch, overwritten if the batch is replayed, so
both outputs are written exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.sources.raw import with_audit
from tidemark.streaming.common import run_to_end

CORRUPT = "_corrupt_record"
BATCH_COLUMN = "batch"


def _too_long(widths: Mapping[str, int], columns) -> F.Column:
    out = F.lit(False)
    for c, n in widths.items():
        if c in columns:
            out = out | F.coalesce(F.length(F.col(f"`{c}`")) > n, F.lit(False))
    return out


class _BatchWriter:
    """``foreachBatch`` handler: loaded rows to ``target``, rejected rows to ``rejects``."""

    def __init__(self, target: str, rejects: str, widths: Mapping[str, int], columns: list[str]):
        self.target, self.rejects, self.widths, self.columns = target, rejects, dict(widths), columns
        self.fields = [c for c in columns if c not in ("loaded_at", "source_file")]

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        too_long = _too_long(self.widths, batch.columns)
        reason = (F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed"))
                  .when(too_long, F.lit("too_long")))
        marked = batch.withColumn("_reason", reason).persist()
        try:
            marked.where(F.col("_reason").isNull()).select(*self.columns) \
                .write.mode("overwrite").parquet(f"{self.target}/{BATCH_COLUMN}={epoch}")
            marked.where(F.col("_reason").isNotNull()).select(
                "source_file", F.col("_reason").alias("reason"), F.coalesce(F.col(CORRUPT), F.to_csv(F.struct(*self.fields))).alias("line"),
                "loaded_at").write.mode("overwrite").parquet(f"{self.rejects}/{BATCH_COLUMN}={epoch}")
        finally:
            marked.unpersist()


def ingest_csv_stream(spark: SparkSession, landing_path: str, schema: StructType, target: str, checkpoint: str,
                      widths: Mapping[str, int] | None = None, rejects: str | None = None,
                      available_now: bool = True, processing_time: str | None = None,
                      max_files_per_trigger: int | None = None, landing_root: str | None = None) -> StreamingQuery:
    """Load each new ``.csv`` file under ``landing_path`` into the Parquet table ``target``.

    Fields are read by position into ``schema`` with spaces trimmed; each row gets the
    micro-batch's load time and its source file. Rows Spark cannot read into the schema
    (wrong field count, a value of the wrong type) and rows with text over its width go to
    ``rejects`` (default ``<target>_rejects``) with a reason, instead of failing the stream.
    ``max_files_per_trigger=1`` makes every file its own load (its own load time).
    """
    read_schema = StructType(schema.fields + [StructField(CORRUPT, StringType(), True)])
    reader = (spark.readStream.schema(read_schema).option("header", "true")
              .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true")
              .option("escape", '"').option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
              .option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = with_audit(reader.csv(landing_path), landing_root=landing_root or landing_path)
    columns = [f.name for f in schema.fields] + ["loaded_at", "source_file"]
    handler = _BatchWriter(target, rejects or target.rstrip("/") + "_rejects", widths or {}, columns)
    return run_to_end(rows.writeStream.foreachBatch(handler), checkpoint, available_now, processing_time)
