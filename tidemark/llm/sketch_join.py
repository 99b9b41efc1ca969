"""Similarity join of documents by parity sketches of their word runs.

The hash of every run of words is XORed into one word of a sketch, so a differing run changes
one word at most, and the distance of two sketches is a lower bound for the number of
differing runs. Two documents of given sizes that are similar enough differ in at most ``d``
runs. With more than ``d`` words, their sketches then agree in at least one of them, and
documents are compared only if they share such a word. The number of words depends on the
size, so documents are joined within bands of similar sizes; one near the upper end of a band
takes part in the next band as well.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.similar_sets import similar_sets, summarise
from tidemark.llm.texts import hash_words, lower_ascii, mix, shingle_set

#: Ratio between the ends of a size band, at least. Similar sets lie in the same or the next one.
BAND = 1.25
#: Words left out for each that can differ. Those with the fewest runs go, which unrelated
#: documents with a common phrase would share.
SPARED = 0.5


def sketch_signatures(items: np.ndarray, percent: int) -> np.ndarray:
    """Names of the sketch words of a set, for each size band in which it is joined."""
    size, names, ratio = len(items), [], max(BAND, 100 / percent)
    first = int(np.floor(np.log(size) / np.log(ratio) + 1e-9))
    mixed = mix(items) & np.uint64(0xFFFFFFFF)
    for band in (first, first + 1):
        # The next band is joined only if a set that large can be similar.
        if band > first and size * 100 < percent * ratio ** band * (1 - 1e-9):
            continue
        differing = int((100 - percent) / (100 + percent) * 2 * ratio ** (band + 1) + 1e-6)
        if not differing:  # only equal sets are similar
            continue
        # More words agree than are spared, and a word with the same runs has the same rank in both
        # documents. So the best word that agrees is kept in both when each leaves out its poorest.
        spared = 1 + int(differing * SPARED)
        words = differing + 1 + spared
        place = (mixed % np.uint64(words)).astype(np.int64)
        sketch = np.zeros(words, np.uint64)
        np.bitwise_xor.at(sketch, place, items)
        chosen = np.argsort(np.bincount(place, minlength=words), kind="stable")[spared:]
        names.append(mix(sketch[chosen] + mix((chosen + (band << 32)).astype(np.uint64))))
    return np.concatenate(names) if names else np.zeros(0, np.uint64)


def similar_documents(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", run: int = 3,
                      percent: int = 90) -> DataFrame:
    """Group documents whose sets of word runs have a Jaccard similarity of ``percent`` or more.

    Words are separated by ASCII white space, and A-Z count as a-z. A document with fewer than
    ``run`` words is its whole sequence as one run; one without words is linked with nothing.
    Returns for each document its id, ``n_shingles`` (different runs), ``component_id`` (the
    smallest id that links lead to, its own included) and ``set_id`` (equal for equal sets).
    Every link counts, none is sampled. Rows without an id take part and never name a group
    that has an id.
    """
    def units(raw: bytes) -> list[np.ndarray]:
        return [shingle_set(hash_words(lower_ascii(raw).split()), run)]

    names = {"id_column": id_column, "text": text}
    summary = summarise(docs, units, lambda items: sketch_signatures(items, percent), **names)
    linked = similar_sets(docs, summary, units, percent, **names)
    per_set = summary.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    per_set = per_set.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = per_set.groupBy("component").agg(F.min("first").alias("component_id"))
    named = per_set.join(named, "component").select("set_id", "component_id")
    return summary.join(named, "set_id", "left").select(
        F.col("doc_id").alias(id_column), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"), "set_id")


def drop_near_copies(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", run: int = 3,
                     percent: int = 90) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that with the smallest id.

    Rows that share an id stay or go together; they go only if each of them is similar to a
    document that stays. The same holds for rows without an id.
    """
    groups = similar_documents(docs, id_column=id_column, text=text, run=run, percent=percent)
    gone = groups.groupBy(F.col(f"`{id_column}`").alias("_gone")).agg(
        F.bool_and(~F.col(f"`{id_column}`").eqNullSafe(F.col("component_id"))).alias("_all")).filter("_all")
    return docs.join(gone.select("_gone"), F.col(f"`{id_column}`").eqNullSafe(F.col("_gone")), "left_anti")
