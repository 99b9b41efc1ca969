"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new load is reduced to one row per
digest and joined with the index bucket by bucket, so the index is neither shuffled nor sent
anywhere; only digests that it lacks are appended. Everything is built-in DataFrame work.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import materialize
from tidemark.session import shared_dir


def text_digest(text: str) -> Column:
    """SHA-256 of a text column; a missing text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256))


class DigestIndex:
    """Digests of all texts seen so far, with the id of the row that stands for each."""

    def __init__(self, spark: SparkSession, path: str | None = None, buckets: int | None = None,
                 id_type: str = "bigint"):
        """Open the index in folder ``path``, or start it there.

        Without ``path`` a new index is started in the shared folder. ``buckets`` fixes the
        number of buckets of a new index: about one for each 100 million texts expected, and
        not fewer than the cluster has cores. The default is the session's number of shuffle
        partitions.
        """
        self.spark = spark
        self.path = path or f"{shared_dir(spark)}/digest-index-{uuid.uuid4().hex}"
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"digest_index_{hashlib.md5(self.path.encode()).hexdigest()}"
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, load STRING)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION '{self.path}'""")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, groups: DataFrame, load: str) -> None:
        """Append the digests of ``groups`` (digest, keep_id) that the index lacks."""
        fresh = groups.join(self.entries(), "digest", "left_anti")
        (fresh.select("digest", "keep_id", F.lit(load).alias("load")).repartition(self.buckets, "digest")
         .write.insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)


def _resolve(docs: DataFrame, index: DigestIndex, id_column: str, text: str, load: str | None) -> DataFrame:
    """Add the texts of ``docs`` to the index; one row per digest says which row stays."""
    # Counted per id first: rows may repeat an id, and copies may be a third of the table.
    per_id = (docs.select(text_digest(text).alias("digest"), F.col(f"`{id_column}`").alias("id"))
              .groupBy("digest", "id").agg(F.count(F.lit(1)).alias("rows")))
    groups = materialize(
        per_id.groupBy("digest").agg(F.max(F.struct("id", "rows")).alias("last"), F.sum("rows").alias("group_size"))
        .select("digest", F.col("last.id").alias("keep_id"), F.col("last.rows").alias("keep_rows"), "group_size"))
    load = load or uuid.uuid4().hex
    index.append_new(groups, load)
    # Written out, so that both sides of the later join are shuffled and a large group of
    # copies can be split over tasks.
    return materialize(groups.drop("keep_id").join(index.entries(), "digest")
                       .select("digest", "keep_id", "keep_rows", "group_size", (F.col("load") == load).alias("is_new")))


def mark_copies(docs: DataFrame, index: DigestIndex, *, id_column: str = "doc_id", text: str = "text",
                load: str | None = None) -> DataFrame:
    """For every row of ``docs``: which row stays for its text, and whether it is this one.

    Texts are equal when identical; a missing text equals an empty one. Of equal texts the row
    with the largest id stays, unless an earlier load already brought the text; then all go.
    Rows without an id stay only where no equal text has one. Returns the id, ``keep_id``,
    ``group_size`` (equal texts in this load), ``kept`` and ``digest``. Rows that repeat id
    and text are marked alike; ``drop_copies`` keeps one of them.

    The index knows the texts before the result is written. Give each load a name of its own, and
    after a failure repeat it under that name: texts of the same load count as new.
    """
    rows = docs.select(F.col(f"`{id_column}`"), text_digest(text).alias("digest"))
    kept = F.col("is_new") & F.col(f"`{id_column}`").eqNullSafe(F.col("keep_id"))
    return rows.join(_resolve(docs, index, id_column, text, load), "digest").select(
        f"`{id_column}`", "keep_id", "group_size", kept.alias("kept"), "digest")


def drop_copies(docs: DataFrame, index: DigestIndex, *, id_column: str = "doc_id", text: str = "text",
                load: str | None = None) -> DataFrame:
    """``docs`` with one row for each text that the index did not have yet; same columns.

    ``load`` names this load, as in ``mark_copies``.
    """
    keep = _resolve(docs, index, id_column, text, load).filter("is_new").select(
        F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep_id"), F.col("keep_rows").alias("_keep_rows"))
    rows = docs.withColumn("_digest", text_digest(text)).join(keep, "_digest")
    rows = rows.filter(F.col(f"`{id_column}`").eqNullSafe(F.col("_keep_id")))
    single = rows.filter("_keep_rows = 1")
    repeated = rows.filter("_keep_rows > 1").dropDuplicates(["_digest"])
    return single.unionByName(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])
