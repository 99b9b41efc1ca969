"""Components of similar sets, found from signatures and verified exactly.

Texts are cut into units (a whole document, or its paragraphs), and each unit is a set of word
runs. Units with equal sets are one set from then on, however many there are. Sets that share
a signature form families. Within a family the sets themselves are compared, and only links
between sets that are not connected yet are looked for, so a large family of near copies takes
about one comparison for each member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.texts import as_bytes, map_batches, mix
from tidemark.operators.joins import materialize

#: Sets, and elements of sets, in a block. A larger family is compared block by block.
BLOCK_SETS = 4096
BLOCK_ITEMS = 4_000_000

#: Cuts a text into units: sorted arrays of distinct hashes.
Units = Callable[[bytes], list[np.ndarray]]


def set_id(items: np.ndarray) -> int:
    """A 64-bit name for a set."""
    return xxhash.xxh3_64_intdigest(items.tobytes()) - (1 << 63)


def summarise(docs: DataFrame, units: Units, sign: Callable[[np.ndarray], np.ndarray], *, id_column: str,
              text: str) -> DataFrame:
    """One row per unit: its document, ``unit`` (from 0), ``set_id``, ``size`` and ``signatures``.

    An empty set has no ``set_id``. ``sign`` gives the signatures of a set.
    """
    def start():
        def step(batch: pa.RecordBatch) -> dict:
            out = {"rows": [], "unit": [], "set_id": [], "size": [], "signatures": []}
            for row, raw in enumerate(as_bytes(batch.column("text"))):
                for number, items in enumerate(units(raw)):
                    out["rows"].append(row)
                    out["unit"].append(number)
                    out["set_id"].append(set_id(items) if len(items) else None)
                    out["size"].append(len(items))
                    out["signatures"].append(sign(items).view(np.int64) if len(items) else [])
            return out
        return step

    source = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return materialize(map_batches(source, start, {"unit": "long", "set_id": "long", "size": "long",
                                                   "signatures": "array<long>"}, ["doc_id"]))


def _families(summary: DataFrame) -> DataFrame:
    """Sets that share signatures, directly or through others: ``node`` and ``component``.

    The signatures are sorted over all tasks, so even one that most sets have is spread over
    many of them. A task connects each set with the first one before it that has the same
    signature, and reports the ends of its range, where a signature may go on.
    """
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("signature", pa.int64())])
        last = None  # the signature read last and the first set that has it
        for batch in batches:
            names, sets = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("signature", "set_id"))
            if not len(names):
                continue
            new = np.r_[last is None or names[0] != last[0], names[1:] != names[:-1]]
            at = np.maximum.accumulate(np.where(new, np.arange(len(names)), -1))
            leader = np.where(at >= 0, sets[at], last[1] if last else 0)
            linked = np.flatnonzero(leader != sets)
            yield pa.RecordBatch.from_arrays([pa.array(sets[linked]), pa.array(leader[linked]),
                                              pa.nulls(len(linked), pa.int64())], schema=schema)
            ends = [(int(names[0]), int(leader[0]))] if last is None else []
            last = int(names[-1]), int(leader[-1])
            if ends:
                yield pa.RecordBatch.from_arrays([pa.array([ends[0][1]]), pa.nulls(1, pa.int64()),
                                                  pa.array([ends[0][0]])], schema=schema)
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([last[1]]), pa.nulls(1, pa.int64()), pa.array([last[0]])],
                                             schema=schema)

    signed = summary.select("set_id", F.explode("signatures").alias("signature"))
    found = materialize(signed.repartitionByRange("signature", "set_id").sortWithinPartitions("signature", "set_id")
                        .mapInArrow(connect, "a long, b long, signature long"))
    ends = found.filter("signature is not null").select("signature", "a")  # two rows for each task
    across = ends.join(ends.groupBy("signature").agg(F.min("a").alias("b")), "signature").select("a", "b")
    return connected_components(found.filter("signature is null").select("a", "b").unionByName(across))


def _fetch_items(docs: DataFrame, wanted: DataFrame, units: Units, id_column: str, text: str) -> DataFrame:
    """The elements of the sets in ``wanted``, read from their documents again.

    ``wanted`` lists for a document (doc_id) its ``sets``, each with its family and blocks.
    """
    source = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).join(
        wanted.withColumnRenamed("doc_id", "at").hint("merge"), F.col("doc_id").eqNullSafe(F.col("at")))

    def start():
        def step(batch: pa.RecordBatch) -> dict:
            out = {"set_id": [], "family": [], "blocks": [], "items": []}
            for raw, sets in zip(as_bytes(batch.column("text")), batch.column("sets").to_pylist()):
                sets = {x["set_id"]: x for x in sets}
                for items in units(raw):
                    if len(items) and (found := sets.pop(set_id(items), None)):
                        for column, value in zip(out.values(), (*found.values(), items.view(np.int64))):
                            column.append(value)
            return {**out, "rows": []}
        return step

    return map_batches(source.select("text", "sets"), start, {"set_id": "long", "family": "long", "blocks": "int",
                                                              "items": "array<long>"})


def parity_words(items: np.ndarray, words: int) -> np.ndarray:
    """A bit sketch: each element flips one bit. Sets differ in at least as many elements as bits."""
    sketch = np.zeros(words, np.uint64)
    mixed = mix(items)
    bits = np.uint64(1) << (mixed >> np.uint64(58))
    np.bitwise_xor.at(sketch, (mixed & np.uint64(0xFFFFFFFF)).astype(np.int64) % words, bits)
    return sketch


def spanning_links(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose Jaccard similarity is ``percent`` or more, and no others.

    Sets on different ``sides`` are compared, or all where there is one side only. Sketches
    rule out most pairs that are not similar; the others are compared exactly.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, sides, one_side = sizes[order], sides[order], len(np.unique(sides)) == 1
    share = (100 - percent) / (100 + percent)
    sketches = np.stack([parity_words(sets[i], 2 + int(share * sizes[-1] / 4)) for i in order])
    root, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 / percent + 1e-6, side="right")
        near = np.arange(i + 1, end)
        near = near[(root[near] != root[i]) & (one_side | (sides[near] != sides[i]))]
        if len(near):
            apart = np.bitwise_count(sketches[near] ^ sketches[i]).sum(1)
            near = near[apart <= share * (sizes[near] + sizes[i]) + 1e-6]
        while len(near):
            j, a, b = near[0], sets[order[i]], sets[order[near[0]]]
            both = len(np.intersect1d(a, b, assume_unique=True))
            if 100 * both >= percent * (len(a) + len(b) - both):
                links.append((order[i], order[j]))
                root[root == root[j]] = root[i]
                near = near[root[near] != root[i]]
            else:
                near = near[1:]
    return links


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The groups of rows sorted by ``key``, one at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[0].column(key)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def similar_sets(docs: DataFrame, summary: DataFrame, units: Units, percent: int, *, id_column: str,
                 text: str) -> DataFrame:
    """Connect sets with a Jaccard similarity of ``percent`` or more.

    ``summary`` comes from ``summarise`` over the same documents and units. Returns
    ``set_id`` and ``component`` for each set that is linked with another one.
    """
    families = materialize(_families(summary).select(F.col("node").alias("set_id"), F.col("component").alias("family")))
    # One document is read for each set; its list of sets is no longer than its list of units.
    members = families.join(summary.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size")),
                            "set_id")
    blocks = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_ITEMS)).cast("int").alias("blocks"))
    wanted = members.join(blocks, "family").groupBy("doc_id").agg(
        F.collect_list(F.struct("set_id", "family", "blocks")).alias("sets"))
    placed = _fetch_items(docs, wanted, units, id_column, text).withColumn(
        "block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    # Every two blocks of a family meet in one group.
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select(F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"),
                           "set_id", "block", "items")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for group in _groups(batches, "meeting"):
            if group.num_rows > 1:
                ids = group.column("set_id").to_numpy()
                sets = [np.asarray(x.values).view(np.uint64) for x in group.column("items")]
                found += [(ids[i], ids[j]) for i, j in spanning_links(sets, group.column("block").to_numpy(), percent)]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    links = placed.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a long, b long")
    return connected_components(links).select(F.col("node").alias("set_id"), "component")
