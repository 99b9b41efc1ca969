"""Packing of tokenised documents into sequences of a fixed capacity.

A piece of length ``n`` belongs to class ``k`` when ``k`` such pieces fit into a sequence and
``k + 1`` do not. A sequence of class ``k`` is full after exactly ``k`` pieces, so every task
fills its sequences alone, without looking for one that has room.

A document gives full sequences first. Of the rest, a length that ``k`` pieces would waste is
cut to the exact slot of class ``k + 1``, which leaves a much shorter rest; three or four cuts
are the most. What a task has in unfinished sequences at its end is laid end to end, and the
last tokens go into sequences of falling powers of two, which need no padding.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.texts import TokenTable, map_batches

CAPACITY = 4096
#: Tokens of a sequence that may stay empty before a piece is cut instead.
MAX_PADDING = 64
END_OF_TEXT = 2


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that works word by word.

    Words that the task has met before are looked up. This holds for texts in Latin script,
    whose words can be found without the tokenizer; other texts go through it as a whole.
    """

    # Letters, single numbers and runs of other characters, with the numbers that are no digits in Python.
    _WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\s\w]|_)+").findall
    _OTHER = re.compile("[^\t\n\r -~\xa0-ɏ]|<\\|").search

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[n for token, n in vocabulary.items() if token.endswith("</w>")]] = True
        self.table = TokenTable(self._split, self._encode_words)

    def _split(self, text: str) -> list[str]:
        return [text] if self._OTHER(text) else self._WORDS(text.lower())

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = " ".join(words)
        if not self._OTHER(joined):
            tokens = self._encode(joined)
            return tokens, np.diff(np.flatnonzero(self.ends_word[tokens]), prepend=-1)
        whole = np.array([self._OTHER(w) is not None for w in words])
        tokens = self._encode(" ".join(w for w, is_text in zip(words, whole) if not is_text))
        sizes = np.zeros(len(words), np.int64)
        sizes[~whole] = np.diff(np.flatnonzero(self.ends_word[tokens]), prepend=-1)
        texts = [self._encode(words[k]) for k in np.flatnonzero(whole)]
        sizes[whole] = [len(t) for t in texts]
        of_text = np.repeat(whole, sizes)
        out = np.empty(len(of_text), np.int32)
        out[~of_text] = tokens
        out[of_text] = np.concatenate([*texts, np.zeros(0, np.int32)])
        return out, sizes


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def cut_lengths(length: int, capacity: int = CAPACITY, max_padding: int = MAX_PADDING) -> list[int]:
    """Lengths of the pieces of a document, in order."""
    pieces, length = [capacity] * (length // capacity), length % capacity
    while length:
        slots = capacity // length
        piece = length if capacity - slots * length <= max_padding else capacity // (slots + 1)
        pieces.append(piece)
        length -= piece
    return pieces


COLUMNS = {"start": "long", "length": "long", "tokens": "binary", "doc_tokens": "long", "sequence_id": "long",
           "offset": "long"}


class _Packer:
    """Places the pieces of one task."""

    def __init__(self, tokenize, id_column: str, text: str, capacity: int, max_padding: int):
        self.tokenize, self.id_column, self.text = tokenize, id_column, text
        self.capacity, self.max_padding = capacity, max_padding
        self.open: dict[int, list[tuple]] = {}
        # Tasks number their sequences apart; a task that runs again numbers them alike.
        context = TaskContext.get()
        self.next_id = (context.partitionId() if context else 0) << 40

    def _close(self, pieces: list[tuple], out: list[tuple]) -> None:
        offset = 0
        for doc, start, tokens, total in pieces:
            out.append((doc, start, len(tokens) // 4, tokens, total, self.next_id, offset))
            offset += len(tokens) // 4
        self.next_id += 1

    def _columns(self, out: list[tuple]) -> dict:
        names = [self.id_column, *COLUMNS]
        return dict(zip(names, map(list, zip(*out)))) if out else {c: [] for c in names}

    def __call__(self, batch: pa.RecordBatch) -> dict:
        out: list[tuple] = []
        end = END_OF_TEXT.to_bytes(4, "little")
        ids, ends = self.tokenize(text or "" for text in batch.column(self.text).to_pylist())
        for doc, first, last in zip(batch.column(self.id_column).to_pylist(), ends, ends[1:]):
            tokens, at = ids[first:last].tobytes() + end, 0
            total = len(tokens) // 4
            for length in cut_lengths(total, self.capacity, self.max_padding):
                slots = self.capacity // length
                pieces = self.open.setdefault(slots, [])
                pieces.append((doc, at, tokens[4 * at:4 * (at + length)], total))
                at += length
                if len(pieces) == slots:
                    self._close(self.open.pop(slots), out)
        return self._columns(out)

    def finish(self) -> dict:
        out: list[tuple] = []
        rest = [piece for slots in sorted(self.open) for piece in self.open[slots]]
        left = sum(len(p[2]) // 4 for p in rest)
        rest.reverse()
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            pieces = []
            while room:
                doc, start, tokens, total = rest.pop()
                taken = min(room, len(tokens) // 4)
                pieces.append((doc, start, tokens[:4 * taken], total))
                if 4 * taken < len(tokens):
                    rest.append((doc, start + taken, tokens[4 * taken:], total))
                room -= taken
            self._close(pieces, out)
        return self._columns(out)


def pack_documents(docs: DataFrame, definition: str, *, id_column: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, max_padding: int = MAX_PADDING) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most ``capacity`` tokens.

    ``definition`` is the content of the tokenizer's JSON file. Each document ends with the
    token ``END_OF_TEXT``, so a missing or empty text has one token. Returns a row for each
    piece: its document, ``start`` in the document's tokens, ``length``, ``tokens``
    (little-endian unsigned 32-bit integers), the document's ``doc_tokens``, its
    ``sequence_id`` and its ``offset`` there. ``capacity`` must be a power of two. Sequence
    ids are unique and have gaps. Rows with equal ids are packed as documents of their own.
    """
    source = docs.select(F.col(f"`{id_column}`").cast("long"), F.col(f"`{text}`"))

    def start():
        return _Packer(_tokenizer(definition).table, id_column, text, capacity, max_padding)

    return map_batches(source, start, {id_column: "long", **COLUMNS})
