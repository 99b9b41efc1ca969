"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import materialize


#: Edges for each task. A round has many steps, so few small tasks are better than many.
TASK_EDGES = 500_000


def _to_least(edges: DataFrame) -> DataFrame:
    """Connect the neighbours of each node, and the node, with the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").select("a", "b", "least")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the least node it is connected to.

    Returns ``node`` and ``component``. Two steps alternate until nothing changes: each node
    hands its larger neighbours, then its smaller ones, to the least node it knows. Edges
    never multiply, and the number of rounds grows with the logarithm of the longest path.
    Loops and repeated edges do no harm; a null end is ignored.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    now, before = materialize(now), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        tasks = 1 + state[0] // TASK_EDGES
        now = now.coalesce(tasks)
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
        large = _to_least(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        small = _to_least(large.coalesce(tasks)).coalesce(tasks)
        now = materialize(small.select("a", F.col("least").alias("b")).unionByName(
            small.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .coalesce(tasks).distinct().coalesce(tasks))
