"""Drawing documents so that the sample resembles a target collection.

A text is a bag of word runs, hashed into a fixed number of slots. A slot that is more frequent
in the target than in the documents adds to a document's weight, a rarer one takes away. With
noise from a Gumbel distribution added to the weights, the highest scores are a sample without
replacement in which each document's chance grows with its weight.

The draw needs no global sort. The score of the last drawn document is found by bisection: each
job counts the stored scores above several thresholds, and a few jobs narrow the range to one
value, then the ids tied at that value. Only the drawn rows are sorted, over range partitions.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import as_bytes, letter_words, map_batches
from tidemark.operators.joins import materialize

#: Slots for hashed word runs. Their counts and gains are all that tasks and driver exchange.
SLOTS = 10_000
#: Thresholds that one job counts, so that it does the work of four halvings.
THRESHOLDS = 15
#: Rows of a partition that a row number from ``monotonically_increasing_id`` has room for.
_PLACES = 1 << 33


def run_slots(words: list[bytes]) -> np.ndarray:
    """The slot of every run of one to three words, repeats included."""
    # A checksum can be continued, so each run extends the one that is a word shorter.
    spaced = [b" " + w for w in words]
    one = list(map(crc32, words))
    two = list(map(crc32, spaced[1:], one))
    return np.array([*one, *two, *map(crc32, spaced[2:], two)], np.int64) % SLOTS


class _SlotCounter:
    """Adds up the slots of all texts of a task."""

    def __init__(self, text: str):
        self.text, self.counts = text, np.zeros(SLOTS, np.int64)

    def __call__(self, batch: pa.RecordBatch) -> dict:
        for raw in as_bytes(batch.column(self.text)):
            self.counts += np.bincount(run_slots(letter_words(raw)), minlength=SLOTS)
        return {"slot": [], "uses": []}

    def finish(self) -> dict:
        used = np.flatnonzero(self.counts)
        return {"slot": used, "uses": self.counts[used]}


def slot_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each slot occurs in all texts of ``docs``."""
    counted = map_batches(docs.select(F.col(f"`{text}`")), lambda: _SlotCounter(text), {"slot": "long", "uses": "long"})
    counts = np.zeros(SLOTS, np.int64)
    for row in counted.groupBy("slot").agg(F.sum("uses").alias("uses")).collect():  # one row for each slot at most
        counts[row.slot] = row.uses
    return counts


def slot_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one use of each slot adds to a weight: 1000 times the log of how much more frequent
    it is in the target, each slot counted once more than it occurs."""
    ratio = (target + 1.0) * (source.sum() + float(SLOTS)) / ((source + 1.0) * (target.sum() + float(SLOTS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def nth_largest(rows: DataFrame, value: Column, n: int) -> int:
    """The ``n``-th largest of whole numbers, repeats counted, from counting jobs over ``rows``."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        tried = sorted({low + (high - low) * k // (THRESHOLDS + 1) + 1 for k in range(THRESHOLDS)})
        counts = rows.agg(*[F.count_if(value >= F.lit(t)) for t in tried]).first()
        reached = [t for t, count in zip(tried, counts) if count >= n]
        low, high = max([low, *reached]), min([high, *(t - 1 for t in tried[len(reached):])])
    return low


def number_rows(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank``: 1, 2, 3 and so on over the whole table, sorted over range partitions."""
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_place", F.monotonically_increasing_id()))
    part = F.floor(F.col("_place") / _PLACES)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    starts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return placed.withColumn("_part", part).join(F.broadcast(starts), "_part").select(
        *[F.col(f"`{c}`") for c in rows.columns], (F.col("_start") + F.col("_place") % _PLACES + 1).alias("rank"))


def resample_to_target(docs: DataFrame, target: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                       percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents, those like the texts of ``target`` with a higher chance.

    Words are runs of digits, letters and non-ASCII characters, A-Z counted as a-z. Documents
    with fewer than ``min_words`` are scored but never drawn. Returns for each row of ``docs``
    its id, ``n_features`` (word runs), ``weight``, ``score`` (weight and noise, which depends on
    ``seed`` and the id alone) and ``rank``: 1 for the highest score, missing if not drawn. Equal
    scores are ranked by id, rows without one last; of rows with equal score and id any may be
    drawn. A missing text has no words. Without any word in either table all weights are 0.
    """
    gains = slot_gains(slot_counts(docs, text), slot_counts(target, text))

    def start():
        def step(batch: pa.RecordBatch) -> dict:
            out = {"n_words": [], "n_features": [], "weight": []}
            for raw in as_bytes(batch.column("_text")):
                words = letter_words(raw)
                slots = run_slots(words)
                for column, value in zip(out.values(), (len(words), len(slots), int(gains[slots].sum()))):
                    column.append(value)
            return out
        return step

    source = docs.select(F.col(f"`{id_column}`").alias("_id"), F.col(f"`{text}`").alias("_text"))
    weighted = map_batches(source, start, {"n_words": "long", "n_features": "long", "weight": "long"}, ["_id"])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    scored = materialize(weighted.withColumn("score", F.col("weight") + noise))

    eligible = scored.filter(F.col("n_words") >= min_words)
    wanted = percent * eligible.count() // 100
    columns = [F.col("_id").alias(id_column), "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*columns, unranked)
    # Smaller ids first; ~id falls as the id grows.
    by_id = F.coalesce(F.bitwise_not(F.col("_id").cast("long")), F.lit(-(1 << 63)))
    cutoff = nth_largest(eligible, F.col("score"), wanted)
    above = eligible.filter(F.col("score") > cutoff).count()
    last = nth_largest(eligible.filter(F.col("score") == cutoff), by_id, wanted - above)
    drawn = (F.col("n_words") >= min_words) & (
        (F.col("score") > cutoff) | ((F.col("score") == cutoff) & (by_id >= F.lit(last))))
    ranked = number_rows(scored.filter(drawn), [F.col("score").desc(), F.col("_id").asc_nulls_last()])
    return ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")).unionByName(
        scored.filter(~drawn).select(*columns, unranked))
