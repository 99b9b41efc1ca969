"""Helpers for operators that work on whole texts in Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Types of output columns: for Arrow and for Spark.
_TYPES = {
    "long": (pa.int64(), T.LongType()), "int": (pa.int32(), T.IntegerType()), "double": (pa.float64(), T.DoubleType()),
    "string": (pa.string(), T.StringType()), "binary": (pa.binary(), T.BinaryType()),
    "array<int>": (pa.list_(pa.int32()), T.ArrayType(T.IntegerType())),
    "array<long>": (pa.list_(pa.int64()), T.ArrayType(T.LongType())),
    "array<string>": (pa.list_(pa.string()), T.ArrayType(T.StringType())),
}

#: Text bytes worked on at once; a longer text is a piece of its own.
PIECE_BYTES = 1_000_000


def map_batches(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], dict]],
                columns: dict[str, str], carry: Sequence[str] = (), piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Apply a function to small pieces of ``df`` on the executors.

    ``start`` runs once per task and returns the function; that gets a record batch of
    limited size and returns the new columns, whose names and Spark types ``columns`` gives.
    The columns in ``carry`` are copied to the output. Where the function does not return one
    row for each input row, it names the input row of each output row under ``rows``. If it
    has a method ``finish``, that gives the last output of the task and nothing is carried.
    """
    new = pa.schema([(name, _TYPES[kind][0]) for name, kind in columns.items()])
    carried = list(carry)

    def record(kept: list[pa.Array], out: dict) -> pa.RecordBatch:
        made = [x if isinstance(x := out[f.name], pa.Array) else pa.array(x, f.type) for f in new]
        return pa.RecordBatch.from_arrays(kept + made, names=carried + new.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            rows = max(1, int(piece_bytes * batch.num_rows / max(1, batch.nbytes)))
            for at in range(0, batch.num_rows, rows):
                piece = batch.slice(at, rows)
                out = step(piece)
                kept = [piece.column(c) for c in carried]
                if "rows" in out:
                    places = pa.array(out["rows"], pa.int64())
                    kept = [c.take(places) for c in kept]
                yield record(kept, out)
        if hasattr(step, "finish"):
            yield record([], step.finish())

    return df.mapInArrow(run, T.StructType(
        [df.schema[c] for c in carried] + [T.StructField(name, _TYPES[kind][1]) for name, kind in columns.items()]))


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts of a column in UTF-8; a missing text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


_LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def lower_ascii(text: bytes) -> bytes:
    """``text`` with A-Z in lower case and every other character as it is."""
    return text.translate(_LOWER_ASCII)


# Digits, lower-case letters and non-ASCII bytes stay; all other ASCII becomes a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def letter_words(text: bytes) -> list[bytes]:
    """The words of a text: runs of digits, lower-cased letters and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, in their order. There are ``size`` words or more."""
    count = len(hashes) - size + 1
    total = np.full(count, np.uint64(size))
    for k in range(size):
        total = mix(total * _ODD[k % len(_ODD)] + hashes[k:count + k])
    return total


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words as sorted hashes.

    A text with fewer words gives its whole sequence as one run; no words give none.
    """
    return np.unique(shingles(hashes, min(size, len(hashes)))) if len(hashes) else hashes


class WordTable:
    """Results by word. ``compute`` gives those of a list of words that the table lacks.

    A full table becomes the older one, from which words that come up again are taken over;
    what was in the older one before is forgotten. Frequent words so stay, in bounded memory.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]], entries: int = 300_000):
        self.compute, self.entries, self.newer, self.older = compute, entries, {}, {}

    def join(self, words: list[str]) -> bytes:
        """The results of all words, one after the other."""
        missing = set(words).difference(self.newer)
        if missing:
            if len(self.newer) >= self.entries:
                self.newer, self.older = {}, self.newer
                missing = set(words)
            new = [w for w in missing if w not in self.older]
            self.newer.update((w, self.older[w]) for w in missing if w in self.older)
            self.newer.update(zip(new, self.compute(new)))
        return b"".join(map(self.newer.__getitem__, words))


# How byte-level tokenizers cut a text into words, in terms of Python's character classes. Some
# numbers are no digits in Python.
_BYTE_LEVEL_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_²³¹¼½¾]+| ?[\d²³¹¼½¾]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Characters outside these ranges have another class in Python or in other versions of Unicode.
_OTHER_CLASS = re.compile("[^\t-\r -~\xa0-\u0557\u2010-\u2060\u3001-\u3006\u3010-\u3020\u3040-\u318f\u3400-\u9fff]")


def byte_level_words(text: str) -> list[str] | None:
    """The words of a text for byte-level tokenizers; None if they depend on the version of Unicode."""
    return None if _OTHER_CLASS.search(text) else _BYTE_LEVEL_WORDS.findall(text)


def byte_level_spans(text: str) -> list[tuple[int, int]]:
    """Where the words of a text begin and end, each character taken for what it is in Python."""
    return [m.span() for m in _BYTE_LEVEL_WORDS.finditer(text)]


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class TokenTable:
    """Tokens of whole texts, put together from those of their words.

    ``split`` cuts a text into words. ``encode`` gets the words of a batch that are new and
    returns their tokens, end to end, and the number of tokens of each. The table starts again
    when it holds ``entries`` words or 16 times as many tokens, so its memory is bounded.
    """

    def __init__(self, split: Callable[[str], list[str]],
                 encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], entries: int = 400_000):
        self.split, self.encode, self.entries = split, encode, entries
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.tokens, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def __call__(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts, end to end, and the place where those of each text begin, with the last end."""
        if len(self.numbers) > self.entries or len(self.tokens) > 16 * self.entries:
            self._clear()
        known = len(self.numbers)
        words = [np.fromiter(map(self.numbers.__getitem__, self.split(t)), np.int32) for t in texts]
        if len(self.numbers) > known:
            tokens, sizes = self.encode(list(islice(self.numbers, known, None)))
            self.tokens = np.concatenate([self.tokens, tokens.astype(np.int32, copy=False)])
            self.sizes = np.concatenate([self.sizes, sizes.astype(np.int32, copy=False)])
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        found = np.concatenate([*words, np.zeros(0, np.int32)])
        places = expand((np.cumsum(self.sizes) - self.sizes)[found], self.sizes[found])
        return self.tokens[places], np.r_[0, np.cumsum(self.sizes[found])][np.r_[0, ends]]


def expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, end to end."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
