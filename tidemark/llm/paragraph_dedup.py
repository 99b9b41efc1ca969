"""Removal of paragraphs that repeat, exactly or nearly, across or within documents.

Paragraphs get MinHash signatures in bands. Those that share a band are compared exactly, by
the Jaccard similarity of their word runs, and of each group of similar paragraphs the first
one stays.

Passages that repeat inside longer lines, or with other line breaks, are found in what then
remains. Of every few successive runs of words the one with the least hash is compared, so the
choice depends on the words alone and is the same wherever a passage stands.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.similar_sets import set_id, similar_sets
from tidemark.llm.suffix_dedup import least_of
from tidemark.llm.texts import as_bytes, expand, hash_words, lower_ascii, map_batches, mix, shingle_set, shingles
from tidemark.operators.joins import materialize, measured

#: Hash values that have to agree in a band. Fewer find more pairs and compare more in vain.
BAND_ROWS = 3
#: Words of a compared run. A shared passage of twice as many words always holds one.
PASSAGE_WORDS = 25


def bands_for(similarity: float, missed: float = 0.002, rows: int = BAND_ROWS) -> int:
    """Bands needed so that at most the share ``missed`` of pairs this similar has no common band."""
    return max(1, math.ceil(math.log(missed) / math.log(1 - min(similarity, 1 - 1e-9) ** rows)))


def line_sets(names: np.ndarray, ends: np.ndarray, sizes: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """``shingle_set`` of many lines at once, end to end, and where each begins. ``names`` are the word
    hashes; a line has the ``sizes`` words before its end."""
    firsts = ends - sizes
    if not len(sizes) or sizes.min() < run:
        found = [shingle_set(names[a:b], run) for a, b in zip(firsts, ends)]
        lengths = np.array([len(x) for x in found], np.int64)
        return np.concatenate([*found, np.zeros(0, np.uint64)]), np.cumsum(lengths) - lengths
    counts = sizes - run + 1
    items, stops = shingles(names, run)[expand(firsts, counts)], np.cumsum(counts)
    for a, b in zip(stops - counts, stops):
        items[a:b].sort()
    new = np.r_[True, items[1:] != items[:-1]]
    new[stops - counts] = True
    return items[new], (np.cumsum(new) - new)[stops - counts]


def band_signatures(items: np.ndarray, starts: np.ndarray, bands: int, rows: int = BAND_ROWS) -> np.ndarray:
    """For each of the sets in ``items``, one hash for each band of its MinHash values."""
    total = np.tile(np.arange(bands, dtype=np.uint64), (len(starts), 1))
    if len(starts):
        for at, seed in enumerate(mix(np.arange(1, bands * rows + 1, dtype=np.uint64))):
            band = total[:, at // rows]
            band[:] = mix(band + np.minimum.reduceat(mix(items ^ seed), starts))
    return total


def paragraphs(raw: bytes, min_words: int) -> list[tuple[int, list[bytes]]]:
    """Line number and lower-cased words of each line with at least ``min_words`` words."""
    lines = ((k, line.split()) for k, line in enumerate(lower_ascii(raw).split(b"\n")))
    return [(k, words) for k, words in lines if len(words) >= min_words]


def passage_runs(texts: list[np.ndarray], size: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of ``size`` words (16 to 32) to compare, from the word hashes of each text: the
    text, the first word and a hash of each run."""
    lengths = np.array([len(t) for t in texts])
    # All texts in one row, with room between them so that no run reaches across.
    firsts = np.cumsum(lengths + size) - lengths - size
    names = np.concatenate([x for t in texts for x in (t, np.zeros(size, np.uint64))])
    inside = np.zeros(len(names), bool)
    inside[expand(firsts, np.maximum(lengths - size + 1, 0))] = True
    for step in (1, 2, 4, 8, size - 16):
        names = mix(names[:len(names) - step] * np.uint64(0x9E3779B97F4A7C15) + mix(names[step:]))
    inside = inside[:len(names)]
    names[~inside] = np.iinfo(np.uint64).max
    # A run is chosen if its hash is the largest of the least ones around it.
    edge = np.full(size - 1, np.iinfo(np.uint64).max)
    least = least_of(np.r_[edge, names, edge], size)
    chosen = np.flatnonzero((names == ~least_of(~least, size)) & inside)
    rows = np.searchsorted(firsts, chosen, side="right") - 1
    return rows, chosen - firsts[rows], names[chosen].view(np.int64)


def cut_text(raw: bytes, lines: set[int], starts: list[int], size: int = PASSAGE_WORDS) -> tuple[bytes, int]:
    """``raw`` without these lines and the runs of ``size`` words from ``starts`` on, and the number of cuts."""
    spans: list[list[int]] = []
    for a in sorted(starts):
        if spans and a <= spans[-1][1]:
            spans[-1][1] = a + size
        else:
            spans.append([a, a + size])
    words = [m.span() for m in re.finditer(rb"\S+", raw)] if spans else []
    pieces = []
    for a, b in spans:
        before = words[a - 1][1] if a else 0
        after = words[b][0] if b < len(words) else len(raw)
        # One of the two gaps stays, with the line break if there is one.
        gaps = raw[before:words[a][0]], raw[words[b - 1][1]:after]
        pieces.append((before, after, max(gaps, key=lambda gap: gap.count(b"\n"))))
    at = 0
    for number, line in enumerate(raw.split(b"\n")):
        if number in lines:
            pieces.append((at, at + len(line) + 1, b""))
        at += len(line) + 1
    out, at = [], 0
    for a, b, left in sorted(pieces):
        out += [raw[at:a], left]
        at = max(at, b)
    out.append(raw[at:])
    cut = b"".join(out)
    # The last line goes with the line break before it.
    return cut.removesuffix(b"\n") if len(raw.split(b"\n")) - 1 in lines else cut, len(spans) + len(lines)


def _scan(docs: DataFrame, bands: int, run: int, min_words: int) -> DataFrame:
    """One row for each paragraph (``unit``, ``set_id``, ``size``, ``signatures``) and one for each
    run of words to compare (``name``, ``start`` and the paragraphs from ``first_unit`` to before
    ``end_unit`` that it touches) of each text."""
    columns = {"unit": "long", "set_id": "long", "size": "long", "signatures": "array<long>", "name": "long",
               "start": "long", "first_unit": "long", "end_unit": "long"}

    def start():
        def step(batch: pa.RecordBatch) -> dict:
            texts, lengths = [], []
            for raw in as_bytes(batch.column("_text")):
                lines = [line.split() for line in lower_ascii(raw).split(b"\n")]
                texts.append(hash_words([w for words in lines for w in words]))
                lengths.append(np.array([len(words) for words in lines]))
            # Lines and their words numbered over the whole batch.
            sizes, n_lines = np.concatenate(lengths), np.array([len(x) for x in lengths])
            ends, before = np.cumsum(sizes), np.cumsum([len(t) for t in texts]) - [len(t) for t in texts]
            is_unit = sizes >= min_words
            units = np.r_[0, np.cumsum(is_unit)]
            earlier = units[np.cumsum(n_lines) - n_lines]  # paragraphs of earlier texts
            of_lines = np.repeat(np.arange(len(texts)), n_lines)[is_unit]
            items, starts = line_sets(np.concatenate(texts), ends[is_unit], sizes[is_unit], run)
            stops = np.r_[starts[1:], len(items)]
            signatures = band_signatures(items, starts, bands).view(np.int64)
            found = {"unit": np.arange(len(of_lines)) - earlier[of_lines], "size": stops - starts,
                     "set_id": [set_id(items[a:b]) for a, b in zip(starts, stops)]}
            rows, starts, names = passage_runs(texts)
            own = earlier[rows]
            first = np.searchsorted(ends, before[rows] + starts, side="right")
            last = np.searchsorted(ends, before[rows] + starts + PASSAGE_WORDS - 1, side="right")
            of_runs = {"name": names, "start": starts, "first_unit": units[first] - own, "end_unit": units[last + 1] - own}
            units_only, runs_only = pa.nulls(len(rows), pa.int64()), pa.nulls(len(of_lines), pa.int64())
            out = {"rows": np.r_[of_lines, rows]}
            out |= {name: pa.concat_arrays([pa.array(found[name], pa.int64()), units_only]) for name in ("unit", "set_id", "size")}
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(of_lines) + 1) * bands, pa.int32()), signatures.ravel())
            out["signatures"] = pa.concat_arrays([lists, pa.nulls(len(rows), lists.type)])
            return out | {name: pa.concat_arrays([runs_only, pa.array(x, pa.int64())]) for name, x in of_runs.items()}
        return step

    return measured(map_batches(docs, start, columns, ["doc_id", "_key"]))


def drop_repeated_paragraphs(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", run: int = 5,
                             percent: int = 80, min_words: int = 25) -> DataFrame:
    """``docs`` without paragraphs and passages that repeat an earlier one.

    A paragraph is a line; those with fewer than ``min_words`` words are common phrases and
    stay. Two are similar if their sets of ``run``-word runs have a Jaccard similarity of
    ``percent`` or more (a few pairs just above it may be missed, see ``bands_for``). Of
    similar paragraphs, directly or through others, the one with the smallest document id and
    the earliest place stays. From the other paragraphs, passages that stand earlier are cut,
    wherever their lines begin and end: every one of 50 words or more is found, and up to 24 words
    at each of its ends may stay. Adds ``n_paragraphs`` (lines with a word) and ``n_removed``
    (paragraphs and passages). A missing text stays missing. Rows that repeat an id and text lose
    the same paragraphs.

    The texts are read once to find paragraphs and passages. What goes is decided on tables of
    places; then the texts are joined with the decisions once.
    """
    def units(raw: bytes) -> list[np.ndarray]:
        return [shingle_set(hash_words(words), run) for _, words in paragraphs(raw, min_words)]

    # Rows are told apart by 128 bits from id and text, so those without an id are not all alike.
    own = [F.col(f"`{id_column}`"), F.col(f"`{text}`")]
    key = F.struct(F.xxhash64(*own).alias("a"), F.xxhash64(F.lit(1), *own).alias("b"))
    found = _scan(docs.select(F.col(f"`{id_column}`").alias("doc_id"), key.alias("_key"), F.col(f"`{text}`").alias("_text")),
                  bands_for(percent / 100), run, min_words)
    summary = found.filter("unit is not null").select("doc_id", "_key", "unit", "set_id", "size", "signatures")
    linked = similar_sets(docs, summary, units, percent, id_column=id_column, text=text)

    def place(column: str):  # rows without an id come last
        return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_key", column)

    per_set = summary.groupBy("set_id").agg(F.min(place("unit")).alias("first"), F.max(place("unit")).alias("last"))
    per_set = per_set.join(linked, "set_id", "left").withColumn("group", F.coalesce("component", "set_id"))
    groups = per_set.groupBy("group").agg(F.min("first").alias("stays"), F.max("last").alias("last"))
    repeated = per_set.join(groups.filter("stays < last").select("group", "stays"), "group").select("set_id", "stays")
    lines = materialize(summary.select("doc_id", "_key", "unit", "set_id").join(repeated, "set_id")
                        .filter(place("unit") != F.col("stays")).select("_key", "unit").distinct())
    # A passage in a paragraph that goes is neither an earlier one nor cut itself.
    runs = found.filter("name is not null").select("doc_id", "_key", "name", "start", "first_unit", "end_unit")
    touched = F.explode(F.sequence("first_unit", F.col("end_unit") - 1)).alias("unit")
    covered = (runs.filter("first_unit < end_unit").select("_key", "start", touched).join(lines, ["_key", "unit"])
               .select("_key", "start").distinct())
    runs = measured(runs.select("doc_id", "_key", "name", "start").join(covered, ["_key", "start"], "left_anti"))
    earlier = runs.groupBy("name").agg(F.min(place("start")).alias("stays"), F.max(place("start")).alias("last"))
    # Written out, so that both sides of the join are shuffled and a very frequent run is split over tasks.
    earlier = materialize(earlier.filter("stays < last").select("name", "stays"))
    passages = materialize(runs.join(earlier, "name").filter(place("start") != F.col("stays")).select("_key", "start"))
    none = F.lit(None).cast("long")
    gone = (lines.select("_key", "unit", none.alias("start")).unionByName(passages.select("_key", none.alias("unit"), "start"))
            .groupBy("_key").agg(F.collect_list("unit").alias("_units"), F.collect_set("start").alias("_starts")))

    rest = [c for c in docs.columns if c not in (text, "n_paragraphs", "n_removed")]
    joined = docs.select(*[F.col(f"`{c}`").alias(f"_{n}") for n, c in enumerate(rest)], F.col(f"`{text}`").alias("_text"),
                         key.alias("_key")).join(gone, "_key", "left").drop("_key")

    def start():
        def step(batch: pa.RecordBatch) -> dict:
            texts, out = batch.column("_text").to_pylist(), {"_left": [], "n_paragraphs": [], "n_removed": []}
            for kept, units, starts in zip(texts, batch.column("_units").to_pylist(), batch.column("_starts").to_pylist()):
                raw, cuts = (kept or "").encode(), 0
                out["n_paragraphs"].append(sum(1 for x in raw.split(b"\n") if x.split()))
                if units or starts:
                    numbers = [number for number, _ in paragraphs(raw, min_words)] if units else []
                    raw, cuts = cut_text(raw, {numbers[u] for u in units or ()}, starts or [])
                    kept = raw.decode()
                out["_left"].append(kept)
                out["n_removed"].append(cuts)
            return out
        return step

    cleaned = map_batches(joined, start, {"_left": "string", "n_paragraphs": "long", "n_removed": "long"},
                          [f"_{n}" for n in range(len(rest))])
    columns = {c: F.col(f"_{n}") for n, c in enumerate(rest)} | {text: F.col("_left")}
    return cleaned.select(*[columns[c].alias(c) for c in docs.columns if c in columns], "n_paragraphs", "n_removed")
