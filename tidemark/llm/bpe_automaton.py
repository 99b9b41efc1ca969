"""Byte-pair encoding with a token automaton compiled from the merge list.

The automaton reads tokens. It accepts exactly the token sequences that the merge rules
produce, one for each text, so encoding a word means finding the accepted path that spells it.

It is built by one gadget per merge, in the order of the list. The start has a state for each
byte and an arc between any two. Merging ``a b`` into ``ab`` then

* removes the arc ``b`` from the state reached by ``a``, as that pair no longer stays apart;
* adds a state reached by ``ab`` with the arcs that the state of ``b`` has now;
* adds an arc ``ab`` wherever there is an arc ``a`` now.

With tens of thousands of merges the full arc table would have billions of entries. The states
therefore keep what they were copied from and when, and an arc is worked out when a text first
needs it, then read from the table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.texts import WordTable, map_batches

#: Splits a text into words before merging; merges never cross words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Arcs held in a task's table before it starts again.
TABLE_ENTRIES = 300_000


def byte_letters() -> dict[str, int]:
    """The printable letter that a vocabulary file writes for each byte, as letter to byte.

    Printable Latin-1 characters stand for themselves, the others for those from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


class TokenAutomaton:
    """The automaton of a byte-level vocabulary with its merge list."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        letters = byte_letters()
        self.labels = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
        #: How each token's state came about: (time, left part, right part); bytes have time 0.
        self.origin: dict[int, tuple[int, int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.by_label: dict[bytes, int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        for token, number in vocabulary.items():
            self.labels[number] = bytes(letters[c] for c in token)
            if len(token) == 1:
                self.origin[number] = (0, number, number)
                self.by_label[self.labels[number]] = number
        for time, (left, right) in enumerate(merges, 1):
            self._add_gadget(time, vocabulary[left], vocabulary[right], vocabulary[left + right])
        for token, number in special.items():
            self.labels[number] = token.encode()
        self.special = {token: number.to_bytes(4, "little") for token, number in special.items()}
        self.longest = max(map(len, self.by_label))
        self.words = WordTable(self._encode_words)

    def _add_gadget(self, time: int, left: int, right: int, token: int) -> None:
        reached = left in self.origin and right in self.origin and self._arc_at(left, right, time - 1)
        self.merged.setdefault((left, right), time)
        if reached and token not in self.origin:
            self.origin[token] = (time, left, right)
            self.by_label[self.labels[token]] = token

    def _arc_at(self, state: int, token: int, time: int) -> bool:
        """Whether ``token`` could follow ``state`` after the merges up to ``time``.

        Walks back through the gadgets that copied the arc, to the bytes or to the merge that
        removed it.
        """
        while self.merged.get((state, token), time + 1) > time:
            made, _, tail = self.origin[state]
            came, head, _ = self.origin[token]
            if made > came:  # the state got the arcs of its right part before the pair lost its own
                state, time = tail, made - 1
            elif came > made:  # the arc was put beside that of its left part
                token, time = head, came
            elif made:  # a token after itself
                state, token, time = tail, head, made - 1
            else:
                return True
        return False

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token that led to ``state``."""
        known = self.arcs.get((state, token))
        if known is None:
            if len(self.arcs) >= TABLE_ENTRIES:
                self.arcs.clear()
            known = self.arcs[state, token] = self._arc_at(state, token, len(self.merged))
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of one word: the only accepted path whose labels spell it."""
        path: list[int] = []
        dead: set[int] = set()
        at, length = 0, min(self.longest, len(word))
        while at < len(word):
            while length:
                token = self.by_label.get(word[at:at + length])
                if token is not None and at + length not in dead and (not path or self.has_arc(path[-1], token)):
                    break
                length -= 1
            if length:
                path.append(token)
                at += length
                length = min(self.longest, len(word) - at)
            else:  # no way on from here: the token before must be a shorter one
                dead.add(at)
                length = len(self.labels[path.pop()])
                at -= length
                length -= 1
        return path

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [b"".join(t.to_bytes(4, "little") for t in self.encode_word(w.encode())) for w in words]

    def encode(self, text: str, split: Callable[[str], list[str]]) -> bytes:
        """The tokens of a text as little-endian unsigned 32-bit integers."""
        if not any(token in text for token in self.special):
            return self.words.join(split(text))
        parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
        return b"".join(self.special[p] if k % 2 else self.words.join(split(p))
                        for k, p in enumerate(parts))

    def decode(self, tokens: bytes) -> bytes:
        """The labels of the arcs on the path, one after the other."""
        return b"".join(map(self.labels.__getitem__, memoryview(tokens).cast("I")))


@lru_cache(maxsize=2)
def compile_automaton(definition: str) -> TokenAutomaton:
    """Compile the automaton of a tokenizer definition (JSON with a byte-level BPE model)."""
    parsed = json.loads(definition)
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in parsed["model"]["merges"]]
    return TokenAutomaton(parsed["model"]["vocab"], merges, {t["content"]: t["id"] for t in parsed["added_tokens"]})


def word_splitter(definition: str) -> Callable[[str], list[str]]:
    """A function that splits a text into words as the tokenizer does.

    Which characters are letters or digits depends on the version of Unicode. Texts with
    characters for which that can matter are split by the tokenizer library's own rule.
    """
    split, unsettled = regex.compile(WORDS).findall, re.compile("[^\x00-\u0557\u2010-\u2060\u3000-\u9fff]").search
    rule = Tokenizer.from_str(definition).pre_tokenizer

    def words(text: str) -> list[str]:
        if unsettled(text):
            return [text[a:b] for _, (a, b) in rule.pre_tokenize_str(text)]
        return split(text)

    return words


COLUMNS = {"n_tokens": "long", "tokens": "binary", "decoded": "string"}


def encode_texts(docs: DataFrame, definition: str, *, text: str = "text") -> DataFrame:
    """Add the tokens of every text, and the text decoded from them again, to ``docs``.

    ``definition`` is the content of the tokenizer's JSON file. ``tokens`` holds little-endian
    unsigned 32-bit integers. Special tokens written out in a text are encoded as such. A
    missing or empty text has no tokens. Columns of ``docs`` with the name of a result are
    replaced; repeated rows get equal results.
    """
    source = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in COLUMNS])

    def start():
        automaton, split = compile_automaton(definition), word_splitter(definition)

        def step(batch: pa.RecordBatch) -> dict:
            tokens = [automaton.encode(t or "", split) for t in batch.column(text).to_pylist()]
            return {"n_tokens": [len(t) // 4 for t in tokens], "tokens": tokens,
                    "decoded": [automaton.decode(t).decode("utf-8", "replace") for t in tokens]}
        return step

    return map_batches(source, start, COLUMNS, source.columns)
