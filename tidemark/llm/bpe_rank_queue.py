"""Byte-pair encoding by merge ranks, with a queue that finds the next merge at once.

A word starts as a list of bytes, and again and again the leftmost pair with the lowest rank
becomes one token. Looking for that pair among all others takes time that grows with the square
of the word. Here each rank has a bucket of the places where its pair stands, and a bitmap of the
ranks in use, with a second bitmap over its words, leads to the lowest one. A merge changes the
pairs beside it; their old places stay in the buckets and are skipped when they come up. So a
word of a million letters without a space takes a few seconds.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import TokenTable, byte_level_spans, byte_level_words, expand, map_batches

#: Splits a text into words before merging; merges never cross words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Ranks in one word of the bitmap.
WIDTH = 256
#: Places of one rank from which on they are merged together.
MANY = 40
#: Text bytes encoded at once; the more, the more places share a bucket.
BATCH_BYTES = 8_000_000


class RankQueue:
    """Places in buckets, one for each rank; the lowest rank comes first."""

    def __init__(self, ranks: int):
        self.words = [0] * (ranks // WIDTH + 1)
        self.used = 0  # the words that are not 0
        self.places: dict[int, list[int]] = {}

    def add(self, rank: int, places: list[int]) -> None:
        if rank in self.places:
            self.places[rank] += places
        else:
            self.places[rank] = places
            self.words[rank // WIDTH] |= 1 << rank % WIDTH
            self.used |= 1 << rank // WIDTH

    def add_all(self, ranks: np.ndarray, places: np.ndarray) -> None:
        """Add places, each with its rank; those with rank -1 are left out."""
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0):]
        ranks, places = ranks[order], places[order].tolist()
        firsts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, a, b in zip(ranks[firsts].tolist(), firsts.tolist(), [*firsts[1:].tolist(), len(places)]):
            self.add(rank, places[a:b])

    def take(self) -> tuple[int, list[int]]:
        """The lowest rank, found as the first bit in use of both bitmaps, and its places."""
        word = (self.used & -self.used).bit_length() - 1
        bits = self.words[word]
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.used &= self.used - 1
        rank = word * WIDTH + (bits & -bits).bit_length() - 1
        return rank, self.places.pop(rank)


class CharacterClasses(dict):
    """A character of the same class as each one that Python's Unicode tables may see otherwise.

    The class (letter, number, white space or other) is read off from how the tokenizer library
    splits the character from one before it: joined pairs have tokens here, from 256 on.
    """

    SAMPLES = {"z": "z", "0": "0", "!": "!"}

    def __init__(self):
        super().__init__({n: n for n in range(128) if not 28 <= n <= 31})
        pairs = [bytes([b]) for b in range(256)] + [bytes([ord(x), b]) for x in self.SAMPLES for b in range(256)]
        self.probe = tiktoken.Encoding("classes", pat_str=PATTERN, mergeable_ranks={p: n for n, p in enumerate(pairs)},
                                       special_tokens={})

    def __missing__(self, character: int) -> str:
        joined = [x for x in self.SAMPLES if self.probe.encode_ordinary(x + chr(character))[0] > 255]
        self[character] = joined[0] if joined else "\t"
        return self[character]


class WordSplitter:
    """Splits texts as ``PATTERN`` does in the tokenizer library."""

    def __init__(self):
        self.classes = CharacterClasses()

    def __call__(self, text: str) -> list[str]:
        words = byte_level_words(text)
        if words is None:
            words = [text[a:b] for a, b in byte_level_spans(text.translate(self.classes))]
        return words


class RankedVocabulary:
    """A byte-level vocabulary whose merge order is the order of its ids."""

    def __init__(self, definition: str):
        lines = (line.split() for line in definition.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = 1 + max(self.ranks.values())
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        labels = [b""] * self.size
        for token, rank in self.ranks.items():
            labels[rank] = token
        self.label_sizes = np.array([len(x) for x in labels])
        self.label_starts = np.cumsum(self.label_sizes) - self.label_sizes
        self.labels = np.frombuffer(b"".join(labels), np.uint8)
        # All pairs of tokens that make a token, as sorted numbers.
        pairs = np.array(sorted((left * self.size + right, rank) for token, rank in self.ranks.items()
                                for k in range(1, len(token))
                                if (left := self.ranks.get(token[:k])) is not None
                                and (right := self.ranks.get(token[k:])) is not None), np.int64).reshape(-1, 2)
        self.pairs, self.pair_ranks = pairs[:, 0], pairs[:, 1].astype(np.int32)
        # Tokens that can be part of a pair with a lower rank: their merges may have to wait.
        self.may_fall = np.zeros(self.size, bool)
        for part in (self.pairs // self.size, self.pairs % self.size):
            self.may_fall[part[self.pair_ranks <= part]] = True
        self.table = TokenTable(WordSplitter(), self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.merge([w.encode() for w in words])

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, or -1."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], -1) if len(self.pairs) else np.full(len(left), -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, end to end, and how many each word has.

        The words lie end to end in one linked list, and their pairs in one queue; no pair
        reaches across the end of a word.
        """
        raw, rank_of = b"".join(words), self.ranks.get
        size, sizes = len(raw), np.array([len(w) for w in words])
        starts = np.cumsum(sizes) - sizes
        # Tables by place, for single places and, over the same memory, for many at once. A token
        # begins at each place that is not merged away. A queued place is outdated if the pair that
        # begins there has another rank by now.
        tables = [array("i", bytes(4 * (size + 1))) for _ in range(4)]
        token, after, before, pair = tables
        all_token, all_after, all_before, all_pair = (np.frombuffer(t, np.int32) for t in tables)
        word_start, gone = bytearray(size + 1), np.zeros(size, bool)
        is_start = np.frombuffer(word_start, bool)
        is_start[np.r_[starts, size]] = True
        all_token[:size] = self.of_byte[np.frombuffer(raw, np.uint8)]
        all_after[:] = np.arange(1, size + 2)
        all_before[:] = np.arange(-1, size)

        # A word that is a token itself needs no merges.
        whole = np.fromiter((rank_of(w, -1) for w in words), np.int32, len(words))
        is_whole = np.repeat(whole >= 0, sizes)
        gone[is_whole & ~is_start[:size]] = True
        all_token[starts[whole >= 0]] = whole[whole >= 0]
        places = np.flatnonzero(~is_whole & ~is_start[1:])
        all_pair[:] = -1
        all_pair[places] = self._ranks_of(all_token[places], all_token[places + 1])
        queue = RankQueue(self.size)
        queue.add_all(all_pair[places], places)

        def falls(rank: int, places: np.ndarray) -> bool:
            """Whether a token of this rank would get a pair that has to be merged before the other places."""
            ends = all_after[all_after[places]]
            right, left = all_token[ends[~is_start[ends]]], all_token[all_before[places[~is_start[places]]]]
            made = np.r_[self._ranks_of(np.full(len(right), rank), right), self._ranks_of(left, np.full(len(left), rank)),
                         self._ranks_of(np.array([rank]), np.array([rank]))]
            return bool(((made >= 0) & (made <= rank)).any())

        while queue.used:
            rank, waiting = queue.take()
            places = np.zeros(0, np.int64)
            if len(waiting) >= MANY:
                places = np.array(waiting, np.int64)
                places = np.unique(places[all_pair[places] == rank])
                if not len(places):
                    continue
            if len(places) and not (self.may_fall[rank] and falls(rank, places)):
                # Of pairs that overlap in a row, every second one is left over.
                alone = np.r_[True, all_after[places[:-1]] != places[1:]][:len(places)]
                order = np.arange(len(places))
                places = places[(order - np.maximum.accumulate(np.where(alone, order, 0))) % 2 == 0]
                second = all_after[places]
                ends = all_after[second]
                gone[second] = True
                all_pair[second] = all_pair[places] = -1
                all_token[places] = rank
                all_after[places] = ends
                all_before[ends] = places
                changed = np.r_[places[~is_start[ends]], all_before[places[~is_start[places]]]]
                all_pair[changed] = self._ranks_of(all_token[changed], all_token[all_after[changed]])
                queue.add_all(all_pair[changed], changed)
                continue
            waiting.sort()
            for number, place in enumerate(waiting, 1):
                if pair[place] != rank:
                    continue
                second = after[place]
                end = after[second]
                gone[second] = True
                pair[second] = pair[place] = -1
                token[place], after[place], before[end] = rank, end, place
                lowest = rank + 1
                for changed in ([] if word_start[end] else [place]) + ([] if word_start[place] else [before[place]]):
                    pair[changed] = new = rank_of(raw[changed:after[after[changed]]], -1)
                    if new >= 0:
                        queue.add(new, [changed])
                        lowest = min(lowest, new)
                if lowest <= rank:  # a pair beside this one comes before the other places
                    queue.add(rank, waiting[number:])
                    break
        return all_token[:size][~gone], np.add.reduceat(~gone, starts, dtype=np.int64)

    def decode(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the tokens stand for, end to end, and how many lie before each token."""
        sizes = self.label_sizes[tokens]
        return self.labels[expand(self.label_starts[tokens], sizes)], np.r_[0, np.cumsum(sizes)]


@lru_cache(maxsize=2)
def ranked_vocabulary(definition: str) -> RankedVocabulary:
    """Read a vocabulary once per process."""
    return RankedVocabulary(definition)


COLUMNS = {"tokens": "array<int>", "decoded": "binary"}


def encode_by_rank(docs: DataFrame, definition: str, *, text: str = "text") -> DataFrame:
    """Add ``tokens`` and ``decoded``, the bytes that these tokens stand for, to ``docs``.

    ``definition`` is the content of a rank file: a token in base 64 and its rank on each line,
    all 256 single bytes among them. Special tokens written out in a text are ordinary text. A
    missing or empty text has no tokens. Columns of ``docs`` with the name of a result are
    replaced; repeated rows get equal results. While it is encoded, a single word needs about
    60 bytes of memory for each of its own.
    """
    source = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c == text or c not in COLUMNS])
    carried = [c for c in source.columns if c not in COLUMNS]

    def start():
        vocabulary = ranked_vocabulary(definition)

        def step(batch: pa.RecordBatch) -> dict:
            tokens, ends = vocabulary.table(t or "" for t in batch.column(text).to_pylist())
            decoded, bytes_before = vocabulary.decode(tokens)
            return {"tokens": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens)),
                    "decoded": pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
                        None, pa.py_buffer(bytes_before[ends].astype(np.int32)), pa.py_buffer(decoded)])}
        return step

    return map_batches(source, start, COLUMNS, carried, BATCH_BYTES)
