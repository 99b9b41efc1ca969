"""Removal of substrings that occur earlier in the corpus, found by suffix sorting.

Equal substrings of the wanted length are neighbours in the sorted order of all suffixes. Two
steps keep that order small enough to build for a corpus:

1. Every window of that length is named by the least hash of the short strings in it. Equal
   windows have equal names, so only stretches whose name occurs again can repeat. Sorted by
   name and content, a stretch that equals an earlier one is settled without its text, and
   different ones with the same name are brought together in one task. Where those are too many
   to sort at once, each of their windows gets a name of its own, the hash of all its bytes, so
   equal windows still meet while the others spread over the tasks. Nothing is lost.
2. A task sorts the suffixes of its stretches with a difference cover: it sorts the triples at
   two of every three places, names them, sorts the suffixes of the string of names the same
   way, and merges the remaining suffixes in. Then it compares neighbours.

Texts that equal an earlier one as a whole are settled before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import map_batches, mix

#: Bytes of the short strings whose hashes name a window.
GRAM = 16
#: Bytes of text that are sorted together. Small pieces stay in the processor's cache.
SORT_BYTES = 100_000
#: Different stretches with one name that are sorted together at most.
NAME_STRETCHES = 5_000
#: Repeated spans that a task holds before it passes them on.
SPANS = 100_000
#: What is to be done with a stretch: it repeats as a whole, is to be sorted, or compared window by window.
REPEATED, SORT, SPLIT = range(3)
_LAST_ID = (1 << 63) - 1


def _words64(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number."""
    return np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, from those of 1, 2, 4 and so on."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def stretches(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same name: name, start, number of windows, and ``again``.

    ``again`` tells whether the named string occurs at two or more places that name a window,
    without which no window of the run can repeat in this text.
    """
    if len(raw) < length:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, none
    words = _words64(np.frombuffer(raw, np.uint8)).copy()
    grams = mix(words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    width = length - GRAM + 1
    names = least_of(grams, width)
    edges = np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1, [len(names)]])
    starts = edges[:-1]
    # A place names a window if its hash is the largest name of the windows around it.
    around = np.full(len(names) + 2 * (width - 1), np.iinfo(np.uint64).max)
    around[width - 1:width - 1 + len(names)] = ~names
    places = np.sort(grams[grams == ~least_of(around, width)])
    runs = names[starts]
    again = np.searchsorted(places, runs, "right") - np.searchsorted(places, runs) > 1
    return runs, starts, edges[1:] - starts, again.astype(np.int64)


def _dense(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, and the rank of each from 1 on; equal keys share a rank."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.r_[True, np.diff(keys[order]) != 0]) if len(keys) else 0
    return order, ranks


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of a sequence of positive integers, in order."""
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.r_[symbols.astype(np.int64), 0, 0, 0]
    base = int(s.max()) + 1
    pairs = s[:-1] * base + s[1:]
    if max(base, n) ** 3 >= 1 << 62:  # keep the keys below in 64 bits
        pairs = _dense(pairs)[1]
    # Places 1 and 2 of every three are the sample; one more place may end its first half.
    first, second = slice(1, n + 1, 3), slice(2, n, 3)
    places = np.arange(n + 1)
    sample, half = np.r_[places[first], places[second]], len(places[first])
    triples = pairs[:-1] * base + s[2:]
    order, names = _dense(np.r_[triples[first], triples[second]])
    if names.max() < len(sample):
        order = sort_suffixes(names)
        names = np.empty(len(sample), np.int64)
        names[order] = np.arange(1, len(sample) + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[first], rank[second] = names[:half], names[half:]
    size = int(names.max()) + 1
    # Suffixes compare by their first one or two symbols and the rank of the sampled suffix after those.
    by_one, by_two = s[:n + 1] * size + rank[1:n + 2], pairs[:n + 1] * size + rank[2:]
    rest = 3 * np.argsort(by_one[:n:3])
    sorted_sample, in_first = sample[order], order < half
    # Where each remaining suffix belongs among the two halves of the sample.
    before = np.searchsorted(by_one[sorted_sample[in_first]], by_one[rest])
    before += np.searchsorted(by_two[sorted_sample[~in_first]], by_two[rest])
    merged = np.full(len(rest) + len(sorted_sample), -1, np.int64)
    merged[np.arange(len(rest)) + before] = rest
    merged[merged < 0] = sorted_sample
    return merged[merged < n]


def repeated_windows(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which windows of ``text`` (at ``starts``, rising) equal one that starts earlier there."""
    allowed = np.zeros(len(text) + 1, bool)
    allowed[starts] = True
    order = sort_suffixes(text.astype(np.int64) + 1)
    order = order[allowed[order]]
    words = _words64(text)
    same = np.arange(len(order) - 1)
    for offset in [*range(0, length - 7, 8), length - 8]:
        same = same[words[order[same] + offset] == words[order[same + 1] + offset]]
    joined = np.zeros(len(order), bool)
    joined[same + 1] = True
    groups = np.cumsum(~joined) - 1
    earliest = np.full(int(groups[-1]) + 1 if len(groups) else 0, len(text))
    np.minimum.at(earliest, groups, order)
    allowed[order] = order != earliest[groups]
    return allowed[starts]


class _Stretches:
    """Stretches of one task, sorted by name and place, until there are enough to sort."""

    def __init__(self, length: int):
        self.length = length
        self.clear()

    def clear(self) -> None:
        self.size, self.pieces, self.places = 0, [], []
        self.spans: list[tuple[int, int, int]] = []

    def add(self, text_id: int, start: int, end: int, piece: bytes | None) -> None:
        if piece is None:  # known to occur earlier
            self.spans.append((text_id, start, end))
        else:
            self.pieces.append(piece)
            self.places.append((text_id, start))
            self.size += len(piece)

    def finish(self) -> list[tuple[int, int, int]]:
        """Repeated spans (text, from, to) of all stretches so far."""
        if self.pieces:
            text = np.frombuffer(b"".join(self.pieces) + bytes(8), np.uint8)
            sizes = np.array([len(p) for p in self.pieces])
            offsets = np.r_[0, np.cumsum(sizes)[:-1]]
            windows = sizes - self.length + 1
            owner = np.repeat(np.arange(len(sizes)), windows)
            local = np.arange(len(owner)) - np.repeat(np.r_[0, np.cumsum(windows)[:-1]], windows)
            found = np.flatnonzero(repeated_windows(text, offsets[owner] + local, self.length))
            if len(found):
                breaks = np.flatnonzero((np.diff(found) != 1) | (np.diff(owner[found]) != 0))
                for a, b in zip(found[np.r_[0, breaks + 1]], found[np.r_[breaks, len(found) - 1]]):
                    text_id, start = self.places[owner[a]]
                    self.spans.append((text_id, start + int(local[a]), start + int(local[b]) + self.length))
        spans = self.spans
        self.clear()
        return spans


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide about stretches sorted by name, content and place.

    One that equals the stretch before it repeats as a whole. Others are to be sorted if their
    name has another content or may repeat inside, and split if the name has too many of them.
    A name at the edge of the task's range may go on in the next task, where its number is not
    known, so its stretches are always split. Rows that repeat a document bring its stretches
    again; each is taken once.
    """
    schema = pa.schema([("text_id", pa.int64()), ("name", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                        ("action", pa.int32())])
    held, first, last = None, True, None

    def decide(t: pa.Table, edge: bool, final: bool) -> pa.RecordBatch:
        name, digest, again = (t.column(c).to_numpy() for c in ("name", "digest", "again"))
        new = np.r_[True, name[1:] != name[:-1]]
        other = new | np.r_[True, digest[1:] != digest[:-1]]
        group = np.cumsum(new) - 1
        several = (np.bincount(group, other) > 1) | (np.bincount(group, again) > 0)
        many = np.bincount(group, other) > NAME_STRETCHES
        many[0] |= edge
        many[-1] |= final
        several |= many
        action = np.where(other, np.where(many[group], SPLIT, SORT), REPEATED)
        keep = np.flatnonzero(~other | several[group])
        columns = [t.column(c).combine_chunks().take(pa.array(keep)) for c in ("text_id", "name", "start", "end")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(action[keep], pa.int32())], schema=schema)

    for batch in batches:
        if not batch.num_rows:
            continue
        # Equal rows are neighbours, and a range never parts them.
        keys = np.stack([batch.column(c).to_numpy() for c in ("name", "text_id", "start")])
        new = np.r_[last is None or (keys[:, 0] != last).any(), (keys[:, 1:] != keys[:, :-1]).any(0)]
        last = keys[:, -1]
        if not new.all():
            batch = batch.filter(pa.array(new))
            if not batch.num_rows:
                continue
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        names = rows.column("name").to_numpy()
        # The last name may go on in the next batch.
        cut = int(np.searchsorted(names, names[-1]))
        if cut:
            yield decide(rows.slice(0, cut), first, False)
            first = False
        held = rows.slice(cut)
        if held.num_rows > 200_000:  # a very frequent name: its stretches are split in any case
            yield decide(held, True, True)
            held, first = None, True
    if held is not None:
        yield decide(held, first, True)


def _covered(spans: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """The union of spans, as separate ones in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((x["start"], x["end"]) for x in spans or ()):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, min(b, size)))
    return out


def drop_repeated_substrings(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                             length: int = 100) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one; strings
    may overlap, and all are judged on the texts as given. No string crosses two documents.
    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the
    remaining bytes; a cut may fall inside a character). A missing text is empty. Rows without
    an id come last. Rows that repeat an id and text, or have no id and the same text, count as
    one document, and each of them shows what remains of it.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    rows = docs.select(F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(_LAST_ID)).alias("at"),
                       F.xxhash64(content).alias("text_id"), content.alias("content"))
    # The texts are shuffled by this key once and read from there in each step that needs them.
    firsts = rows.groupBy("text_id").agg(F.min("at").alias("first")).hint("merge")
    # Written so that ``at`` does not become a second join key, which would shuffle the texts anew.
    sources = rows.join(firsts, "text_id").filter("greatest(at, first) = first")

    def find():
        def step(batch: pa.RecordBatch) -> dict:
            out = {"rows": [], "name": [], "start": [], "end": [], "again": [], "digest": []}
            for row, raw in enumerate(batch.column("content").to_pylist()):
                names, starts, windows, again = stretches(raw, length)
                ends = starts + windows + length - 1
                digests = [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                for column, values in zip(out.values(), (np.full(len(names), row), names.view(np.int64), starts, ends,
                                                         again, np.array(digests, np.uint64).view(np.int64))):
                    column.append(values)
            return {k: np.concatenate(v) for k, v in out.items()}
        return step

    named = map_batches(sources.select("at", "text_id", "content"), find, {
        "name": "long", "start": "long", "end": "long", "again": "int", "digest": "long"}, ["at", "text_id"])
    order = ["name", "digest", "at", "text_id", "start"]
    settled = named.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _settle, "text_id long, name long, start long, end long, action int")
    # A text has fewer stretches than bytes.
    wanted = settled.groupBy("text_id").agg(F.collect_list(F.struct("name", "start", "end", "action")).alias("found"))

    def slice_texts():
        def step(batch: pa.RecordBatch) -> dict:
            out = {"rows": [], "name": [], "start": [], "end": [], "piece": []}
            for row, (raw, found) in enumerate(zip(batch.column("content").to_pylist(), batch.column("found").to_pylist())):
                for x in found:
                    a, b = x["start"], x["end"]
                    if x["action"] == SPLIT:
                        places = range(a, b - length + 1)
                        names = np.array([xxhash.xxh3_64_intdigest(raw[p:p + length]) for p in places], np.uint64)
                        parts = [(row, name, p, p + length, b"") for name, p in zip(names.view(np.int64).tolist(), places)]
                    else:
                        parts = [(row, x["name"], a, b, raw[a:b] if x["action"] == SORT else None)]
                    for part in parts:
                        for column, value in zip(out.values(), part):
                            column.append(value)
            return out
        return step

    pieces = map_batches(sources.join(wanted.hint("merge"), "text_id").select("at", "text_id", "content", "found"), slice_texts,
                         {"name": "long", "start": "long", "end": "long", "piece": "binary"}, ["at", "text_id"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, place, window = _Stretches(length), None, None, None
        schema = pa.schema([("text_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

        def record(spans):
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in spans], pa.int64()) for k in range(3)], schema=schema)

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("name", "text_id", "start", "end", "piece")]
            for name, *stretch in zip(*columns):
                if (name, *stretch[:2]) == place:  # from a row that repeats the document
                    continue
                place = (name, *stretch[:2])
                if name != last and held.size >= SORT_BYTES:
                    yield record(held.finish())
                if len(held.spans) >= SPANS:
                    yield record(held.spans)
                    held.spans = []
                last = name
                if stretch[-1] != b"":
                    held.add(*stretch)
                elif name == window:  # the same bytes as an earlier window
                    held.add(*stretch[:-1], None)
                else:
                    window = name
        yield record(held.finish())

    spans = (pieces.repartition("name").sortWithinPartitions("name", "at", "text_id", "start")
             .mapInArrow(sort, "text_id long, start long, end long")
             .groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    judged = rows.join(firsts, "text_id").join(spans.hint("merge"), "text_id", "left")

    def cut():
        def step(batch: pa.RecordBatch) -> dict:
            out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            first = [a == b for a, b in zip(batch.column("at").to_pylist(), batch.column("first").to_pylist())]
            for raw, is_first, found in zip(batch.column("content").to_pylist(), first, batch.column("spans").to_pylist()):
                whole = not is_first and len(raw) >= length
                gone = [(0, len(raw))] if whole else _covered(found, len(raw))
                edges = [0, *(x for span in gone for x in span), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                for column, value in zip(out.values(), (len(raw), len(raw) - len(kept), len(gone), kept)):
                    column.append(value)
            return out
        return step

    result = map_batches(judged, cut, {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}, ["at"])
    doc_id = F.when(F.col("at") != _LAST_ID, F.col("at")).cast(docs.schema[id_column].dataType)
    return result.select(doc_id.alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")
