"""Fixity audit of archive replicas with Merkle trees over offset ranges.

Each archive gets a tree. A leaf is the digest of a record, the lowest nodes cover fixed ranges
of byte offsets, and every higher node covers ``fan_out`` ranges of the level below. As ranges
depend on offsets alone, a lost or added record changes only the nodes above it. Replicas are
compared from the roots down, and only below ranges that differ.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import materialize

#: Bytes covered by a lowest node, and ranges joined by each higher one.
RANGE_BYTES = 1 << 20
FAN_OUT = 16


def record_digests(records: DataFrame, *, archive: str = "archive", offset: str = "offset",
                   content: str = "content") -> DataFrame:
    """One digest per archive and offset; records that share an offset are digested together.

    Missing content is told apart from empty content. A missing archive name or offset is a
    value of its own (offset -1).
    """
    digest = F.coalesce(F.sha2(F.col(f"`{content}`"), 256), F.lit("missing"))
    rows = records.select(F.col(f"`{archive}`").alias("archive"),
                          F.coalesce(F.col(f"`{offset}`"), F.lit(-1)).cast("long").alias("node"), digest.alias("digest"))
    same = rows.groupBy("archive", "node", "digest").agg(F.count(F.lit(1)).alias("n"))
    return same.groupBy("archive", "node").agg(
        F.when(F.sum("n") == 1, F.min("digest")).otherwise(F.sha2(F.concat_ws(
            ",", F.min("digest"), F.max("digest"), F.sum("n"), F.sum(F.xxhash64("digest", "n") % 1_000_000_007)), 256))
        .alias("digest"))


def merkle_levels(leaves: DataFrame, levels: int, range_bytes: int = RANGE_BYTES,
                  fan_out: int = FAN_OUT) -> list[DataFrame]:
    """The tree as tables (archive, node, digest), from the leaves to the roots."""
    tree = [materialize(leaves)]
    for level in range(levels):
        width = range_bytes if level == 0 else fan_out
        # A node has at most as many children as its range has bytes or ranges.
        children = F.array_sort(F.collect_list(F.struct("node", "digest")))
        joined = F.concat_ws(",", F.transform(children, lambda c: F.concat_ws(":", c["node"], c["digest"])))
        tree.append(materialize(tree[-1].groupBy("archive", F.floor(F.col("node") / width).alias("up"))
                                .agg(F.sha2(joined, 256).alias("digest"))
                                .select("archive", F.col("up").alias("node"), "digest")))
    return tree


def audit_replicas(first: DataFrame, second: DataFrame, *, archive: str = "archive", offset: str = "offset",
                   content: str = "content", range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """Locate records that differ between two replicas of the same archives.

    Returns ``archive``, ``offset``, ``first_digest``, ``second_digest`` and ``finding``:
    'changed', or 'missing' where the second replica lacks the record, or 'extra' where only
    it has one. Equal replicas, empty ones included, give no rows.
    """
    names = {"archive": archive, "offset": offset, "content": content}
    leaves = [record_digests(side, **names) for side in (first, second)]
    end = max([side.agg(F.max(F.col(f"`{offset}`").cast("long"))).first()[0] or 0 for side in (first, second)])
    levels = 1 + max(0, math.ceil(math.log(end // range_bytes + 1, fan_out)))
    trees = [merkle_levels(side, levels, range_bytes, fan_out) for side in leaves]

    differing = None
    for level in range(levels, -1, -1):
        width = range_bytes if level == 0 else fan_out
        sides = []
        for tree, name in zip(trees, ("first_digest", "second_digest")):
            nodes = tree[level].withColumnRenamed("digest", name)
            if differing is not None:
                nodes = nodes.withColumn("up", F.floor(F.col("node") / width)).join(
                    differing, F.col("archive").eqNullSafe(F.col("in_archive")) & (F.col("up") == F.col("in_node")),
                    "left_semi").drop("up")
            sides.append(nodes)
        left, right = sides[0].alias("a"), sides[1].alias("b")
        on = F.col("a.archive").eqNullSafe(F.col("b.archive")) & (F.col("a.node") == F.col("b.node"))
        pairs = left.join(right, on, "full_outer").filter(
            ~F.col("first_digest").eqNullSafe(F.col("second_digest"))).select(
            F.coalesce("a.archive", "b.archive").alias("in_archive"), F.coalesce("a.node", "b.node").alias("in_node"),
            "first_digest", "second_digest")
        differing = materialize(pairs) if level == 0 else materialize(pairs.select("in_archive", "in_node"))
    finding = (F.when(F.col("second_digest").isNull(), "missing").when(F.col("first_digest").isNull(), "extra")
               .otherwise("changed"))
    return differing.select(F.col("in_archive").alias("archive"), F.col("in_node").alias("offset"),
                            "first_digest", "second_digest", finding.alias("finding"))
