"""Quality rules on repetition inside a text, found with a suffix array over its words.

The suffixes of a text that start with the same words lie side by side in the suffix array.
The common prefix of two neighbours is a repeated passage, and no longer repeat starts at
either place. The union of these spans is the repeated part of the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import as_bytes, map_batches

SYMBOLS = (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")
SPACES = (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")

COLUMNS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
    "n_repeat_words": "long", "longest_repeat": "long",
}


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order all suffixes of a sequence of integers by doubling the compared length.

    Returns the start of each suffix in order, and for each doubling step the ranks by the
    first 1, 2, 4, ... symbols (equal ranks mean equal symbols). Only suffixes that still tie
    are sorted again, so text without repeats takes one or two steps.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranks = np.zeros(n + 1, np.int64)
    ranks[n] = -1
    heads = np.flatnonzero(np.r_[True, np.diff(symbols[order]) != 0])
    ranks[order] = np.repeat(heads, np.diff(np.r_[heads, n]))
    levels, width = [ranks.copy()], 1
    sizes = np.diff(np.r_[heads, n])
    slots = np.flatnonzero(np.repeat(sizes > 1, sizes))
    while len(slots):
        tied = order[slots]
        keys = ranks[tied] * (n + 1) + ranks[np.minimum(tied + width, n)] + 1
        by_key = np.argsort(keys, kind="stable")
        tied, keys = tied[by_key], keys[by_key]
        order[slots] = tied
        heads = np.flatnonzero(np.r_[True, np.diff(keys) != 0])
        sizes = np.diff(np.r_[heads, len(keys)])
        ranks[tied] = np.repeat(slots[heads], sizes)
        levels.append(ranks.copy())
        slots = slots[np.repeat(sizes > 1, sizes)]
        width *= 2
    return order, levels


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Length of the common prefix of each suffix and the next one in ``order``."""
    n = len(order)
    length = np.zeros(max(0, n - 1), np.int64)
    near = np.flatnonzero(levels[0][order[:-1]] == levels[0][order[1:]])
    left, right = order[:-1][near], order[1:][near]
    shared = np.zeros(len(near), np.int64)
    for step in range(len(levels) - 1, -1, -1):
        ranks = levels[step]
        same = (ranks[np.minimum(left + shared, n)] == ranks[np.minimum(right + shared, n)]) \
            & (right + shared < n) & (left + shared < n)
        shared[same] += 1 << step
    length[near] = shared
    return length


def repeated_words(words: list[list[bytes]], min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words inside passages of ``min_words`` or more that occur twice, and the longest."""
    counts = np.array([len(w) for w in words], np.int64)
    total = int(counts.sum())
    covered, longest = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    if total < 2:
        return covered, longest
    flat = np.empty(total, object)
    flat[:] = [w for text in words for w in text]
    ids, _ = pd.factorize(flat)
    owner = np.repeat(np.arange(len(words)), counts)
    # A word counts as another symbol in each text, so no repeat crosses two texts.
    order, levels = suffix_array(owner * (int(ids.max()) + 1) + ids)
    lengths = common_prefixes(order, levels)
    at = np.flatnonzero(lengths >= min_words)
    starts, spans = np.r_[order[at], order[at + 1]], np.r_[lengths[at], lengths[at]]
    edges = np.bincount(starts, minlength=total + 1) - np.bincount(starts + spans, minlength=total + 1)
    covered += np.bincount(owner, np.cumsum(edges[:total]) > 0, len(words)).astype(np.int64)
    np.maximum.at(longest, owner[starts], spans)
    return covered, longest


def _measure(texts: list[bytes], min_words: int) -> dict:
    words = [t.split() for t in texts]
    covered, longest = repeated_words(words, min_words)
    lines = [[x for x in t.split(b"\n") if x.strip(b"".join(SPACES))] for t in texts]
    return {
        "n_words": [len(w) for w in words],
        "word_chars": [len(t.decode()) - sum(t.count(s) for s in SPACES) for t in texts],
        "n_symbols": [sum(t.count(s) for s in SYMBOLS) for t in texts],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": covered, "longest_repeat": longest,
    }


def score_repetition(docs: DataFrame, *, text: str = "text", window: int = 5, min_words: int = 10,
                     max_repeated: float = 0.2, max_longest: int = 200) -> DataFrame:
    """Add repetition measures and a verdict to every row of ``docs``.

    A text fails the base rules with fewer than ``min_words`` words, or when more than the
    share ``max_repeated`` of its words lies in passages of ``window`` or more words that
    occur at least twice. ``kept`` also needs the longest repeated passage to have at most
    ``max_longest`` words. A missing or empty text has no words and fails. Columns of
    ``docs`` that have the name of a measure are replaced. Repeated rows are judged alike.
    """
    source = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in {*COLUMNS, "base_failed", "kept"}])

    def start():
        return lambda batch: _measure(as_bytes(batch.column(text)), window)

    measured = map_batches(source, start, COLUMNS, source.columns)
    too_repetitive = F.col("n_repeat_words") > F.lit(max_repeated) * F.col("n_words")
    failed = (F.col("n_words") < min_words) | too_repetitive
    return measured.select("*", failed.alias("base_failed"),
                           (~failed & (F.col("longest_repeat") <= max_longest)).alias("kept"))
