"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidemark.sources.tables import table_path


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name``: ``<data_dir>/<name>.parquet`` when it is a
    folder of files (each new file is picked up once), or that single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    if file.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(file).isDirectory():
        return reader.parquet(path)
    # A stream reads a single file only where the path is a pattern.
    return reader.parquet(path[:-1] + f"[{path[-1]}]")


def run_to_end(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Start a query on ``writer`` with its checkpoint. With ``available_now`` it processes all
    input present at start in as many micro-batches as the source limits allow, then stops
    (and this call waits for that); otherwise it keeps running on ``processing_time``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()
