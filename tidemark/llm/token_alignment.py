"""Alignment of the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes. Where tokens of both end at one byte, the text can be
cut; the tokens between two such cuts form a group. To find the groups, every token points to the
token that overlaps it and reaches farthest to the right. Doubling the pointers, for all tokens of
a batch at once, leads each token to the last one of its group, however long that is.

Tokens that often cover the same text, counted over all documents, are each other's likely
translation. The counts come back to the texts as slices of a fixed largest size, so neither the
texts nor the links are shuffled.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.bpe_automaton import byte_letters
from tidemark.llm.texts import TokenTable, byte_level_words, expand, map_batches
from tidemark.session import shared_dir

#: Token pairs in a slice of the counts, which take 16 bytes each in every task.
SLICE_PAIRS = 4_000_000
#: Text bytes worked on at once.
TEXT_BYTES = 2_000_000
#: Words that a tokenizer gets at once; what the libraries return for a word takes about a kilobyte.
WORDS_AT_ONCE = 2_000


class Vocabulary:
    """The tokens of one tokenizer for whole texts, and the bytes that each token stands for."""

    def __init__(self, split, encode, labels: list[bytes]):
        self.encode_words = encode
        self.table = TokenTable(split, self._encode_new, entries=200_000)
        self.sizes = np.array([len(x) for x in labels])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.labels = np.frombuffer(b"".join(labels), np.uint8)

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokens, sizes = array("i"), array("i")
        for at in range(0, len(words), WORDS_AT_ONCE):
            for found in self.encode_words(words[at:at + WORDS_AT_ONCE]):
                tokens.extend(found)
                sizes.append(len(found))
        return np.array(tokens), np.array(sizes)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The tokens of all texts, how many each text has, and which texts they spell exactly."""
        tokens, ends = self.table(texts)
        sizes = self.sizes[tokens]
        spelt = self.labels[expand(self.starts[tokens], sizes)].tobytes()
        at = np.r_[0, np.cumsum(sizes)][ends].tolist()
        return tokens, np.diff(ends), np.array([spelt[a:b] == t.encode() for a, b, t in zip(at, at[1:], texts)], bool)


def byte_level_vocabulary(definition: str) -> Vocabulary:
    """A byte-level tokenizer from its JSON file. Special tokens written out in a text are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks share the cores already
    tokenizer, letters = Tokenizer.from_str(definition), byte_letters()
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    tokens = json.loads(definition)["model"]["vocab"]
    labels = [b""] * (1 + max(tokens.values()))
    for token, number in tokens.items():
        labels[number] = bytes(letters[c] for c in token) if letters.keys() >= set(token) else token.encode()
    return Vocabulary(lambda text: [text] if (words := byte_level_words(text)) is None else words,
                      lambda words: [x.ids for x in tokenizer.encode_batch(words, add_special_tokens=False)], labels)


def piece_vocabulary(model: bytes) -> Vocabulary:
    """A tokenizer from its sentencepiece model, which puts a space before each text."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [tokenizer.id_to_piece(n) for n in range(tokenizer.get_piece_size())]
    labels = [bytes([int(p[3:5], 16)]) if tokenizer.is_byte(n) else p.replace("▁", " ").encode()
              for n, p in enumerate(pieces)]
    # A space after another character always begins a new piece, if no piece holds both.
    apart = not any(re.search("[^▁]▁", p) for p in pieces)
    space = [tokenizer.piece_to_id("▁")]  # the library gives no token for an empty text
    return Vocabulary(re.compile(" +[^ ]*").findall if apart else lambda text: [text] if text else [],
                      lambda words: [t if w != " " else space for w, t in
                                     zip(words, tokenizer.encode([w[1:] for w in words], num_threads=1))], labels)


@lru_cache(maxsize=2)
def _vocabularies(definition: str, model: bytes) -> tuple[Vocabulary, Vocabulary]:
    return byte_level_vocabulary(definition), piece_vocabulary(model)


def pack_tokens(tokens: np.ndarray, sizes: np.ndarray, vocabulary: int) -> pa.Array:
    """The tokens of each text as bytes, in the smallest whole numbers that hold the ``vocabulary``.

    Spark copies such a value at once. Arrays of numbers it copies one by one, into buffers twice as large.
    """
    packed = tokens.astype(np.min_scalar_type(vocabulary - 1))
    ends = pa.array(np.r_[0, np.cumsum(sizes)] * packed.itemsize, pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, ends.buffers()[1], pa.py_buffer(packed)])


def unpack_tokens(column: pa.Array, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts, end to end, and how many each text has."""
    kind, texts = np.min_scalar_type(vocabulary - 1), column.to_pylist()
    return np.frombuffer(b"".join(texts), kind), np.array([len(t) for t in texts], np.int64) // kind.itemsize


def tokenize_twice(docs: DataFrame, definition: str, model: bytes, text: str) -> DataFrame:
    """Replace the texts by their packed tokens from both tokenizers, ``a`` and ``b``.

    Both see a space before the text. A text that the tokens of one do not spell has none.
    """
    def start():
        vocabularies = _vocabularies(definition, model)

        def step(batch: pa.RecordBatch) -> dict:
            texts = [" " + t if t else "" for t in batch.column(text).to_pylist()]
            found = [v.encode(texts) for v in vocabularies]
            usable = found[0][2] & found[1][2]
            return {name: pack_tokens(tokens[np.repeat(usable, sizes)], sizes * usable, len(v.sizes))
                    for name, v, (tokens, sizes, _) in zip("ab", vocabularies, found)}
        return step

    carried = [c for c in docs.columns if c not in ("a", "b", text)]
    return map_batches(docs, start, {"a": "binary", "b": "binary"}, carried, TEXT_BYTES)


class Overlaps:
    """Which tokens of a batch of texts overlap.

    ``a`` and ``b`` are the tokens of both tokenizers, ``rows`` their texts. ``last_b`` is for
    each token of the first the token of the second that holds its last byte; ``last_a`` is the
    reverse.
    """

    def __init__(self, batch: pa.RecordBatch, a_sizes: np.ndarray, b_sizes: np.ndarray):
        (self.a, a_counts), (self.b, b_counts) = (
            unpack_tokens(batch.column("a"), len(a_sizes)), unpack_tokens(batch.column("b"), len(b_sizes)))
        self.a_rows, self.b_rows = (np.repeat(np.arange(batch.num_rows), n) for n in (a_counts, b_counts))
        self.a_ends, self.b_ends = np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])
        self.last_b = np.searchsorted(self.b_ends, self.a_ends)
        self.last_a = np.searchsorted(self.a_ends, self.b_ends)
        #: Tokens of the second that end inside one of the first.
        self.inside = np.flatnonzero(self.a_ends[self.last_a] != self.b_ends)

    def links(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """All overlapping pairs, as a * ``width`` + b, and their texts.

        The common bytes of two tokens end where one of them ends, so each end gives one pair.
        """
        a = np.r_[self.a, self.a[self.last_a[self.inside]]].astype(np.int64)
        b = np.r_[self.b[self.last_b], self.b[self.inside]]
        return a * width + b, np.r_[self.a_rows, self.b_rows[self.inside]]

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """The group of each token of either tokenizer, numbered from 0 over the batch."""
        n = len(self.a)
        # Tokens of the second follow those of the first. The last token of a group points to itself.
        to = np.r_[n + self.last_b, n + np.arange(len(self.b))]
        to[n + self.inside] = self.last_a[self.inside]
        while not np.array_equal(farther := to[to], to):
            to = farther
        last = np.zeros(len(to), np.int64)
        last[to] = 1
        number = (np.cumsum(last) - 1)[to]
        return number[:n], number[n:]


def _group_texts(found: Overlaps, a_groups: np.ndarray, b_groups: np.ndarray, rows: int) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    # In a group the tokens of the first come before those of the second.
    a_place = np.arange(len(a_groups)) + np.searchsorted(b_groups, a_groups)
    b_place = np.arange(len(b_groups)) + np.searchsorted(a_groups, b_groups, side="right")
    tokens = np.empty(len(a_place) + len(b_place), np.int64)
    tokens[a_place], tokens[b_place] = found.a, found.b
    numbers = [b"%d," % n for n in range(int(tokens.max(initial=0)) + 1)]
    sizes = np.array([len(x) for x in numbers])
    ends = np.cumsum(sizes[tokens])
    out = np.frombuffer(b"".join(numbers), np.uint8)[expand((np.cumsum(sizes) - sizes)[tokens], sizes[tokens])]
    out[ends[a_place[np.diff(a_groups, append=-1) != 0]] - 1] = ord("|")
    out[ends[b_place[np.diff(b_groups, append=-1) != 0]] - 1] = ord(";")
    of_row = np.cumsum(np.bincount(found.a_rows, minlength=rows) + np.bincount(found.b_rows, minlength=rows))
    cuts, whole = np.r_[0, np.r_[0, ends][of_row]].tolist(), out.tobytes()
    return pa.array([whole[a:max(a, b - 1)] for a, b in zip(cuts, cuts[1:])], pa.binary()).cast(pa.string())


def _add_counts(batch: pa.RecordBatch, links: np.ndarray, rows: np.ndarray, counts: list[np.ndarray]) -> dict:
    """``n_best`` and ``count_sum`` of the batch with what one slice of the counts adds to them."""
    pairs, documents, is_best = counts
    out = {name: batch.column(name).to_numpy().copy() for name in ("n_best", "count_sum")}
    if len(pairs):
        at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
        held = pairs[at] == links
        np.add.at(out["n_best"], rows[held], is_best[at[held]])
        np.add.at(out["count_sum"], rows[held], documents[at[held]])
    return out


def count_links(tokens: DataFrame, a_sizes: np.ndarray, b_sizes: np.ndarray) -> DataFrame:
    """For each pair of tokens that overlap anywhere: ``pair``, the number of ``documents`` in which
    they do, and whether this is the highest one of the first token (``is_best``)."""
    width = len(b_sizes)

    def start():
        def step(batch: pa.RecordBatch) -> dict:
            pairs, rows = Overlaps(batch, a_sizes, b_sizes).links(width)
            each = np.sort(pairs * batch.num_rows + rows)
            pairs = each[np.diff(each, prepend=-1) != 0] // batch.num_rows  # once for each text
            firsts = np.flatnonzero(np.diff(pairs, prepend=-1))
            return {"pair": pairs[firsts], "documents": np.diff(firsts, append=len(pairs))}
        return step

    counts = (map_batches(tokens.select("a", "b"), start, {"pair": "long", "documents": "long"})
              .groupBy("pair").agg(F.sum("documents").alias("documents")))
    # A token has no more partners than the second tokenizer has tokens.
    highest = F.max("documents").over(Window.partitionBy(F.floor(F.col("pair") / width)))
    return counts.withColumn("is_best", F.col("documents") == highest)


def align_tokens(docs: DataFrame, definition: str, model: bytes, *, id_column: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer with those of a sentencepiece model.

    ``definition`` is the content of the first one's JSON file, ``model`` that of the other's
    file. Returns for each row of ``docs`` its id, the numbers of tokens (``n_a``, ``n_b``), of
    groups and of links (pairs of overlapping tokens), ``n_best`` (links whose pair occurs in more
    documents than any other of its first token, ties included), ``count_sum`` (documents with
    the pair, added up over the links) and ``groups``: the token ids as ``a1,a2|b1;a3|b2,b3``.
    Missing and empty texts, and those that a tokenizer does not give back exactly, have no
    tokens. Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    a_sizes, b_sizes = (v.sizes for v in _vocabularies(definition, model))
    width = len(b_sizes)
    folder = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    source = docs.select(F.col(f"`{id_column}`").alias("_id"), F.col(f"`{text}`").alias("_text"))
    tokenize_twice(source, definition, model, "_text").write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    count_links(tokens, a_sizes, b_sizes).write.parquet(f"{folder}-links")
    counts = spark.read.parquet(f"{folder}-links")

    def counted(aligned: DataFrame, part: DataFrame, is_last: bool) -> DataFrame:
        """Add what one slice of the counts gives; after the last one, describe the groups as well."""
        known = part.orderBy("pair").toArrow()
        sent = spark.sparkContext.broadcast([
            known.column("pair").to_numpy(), known.column("documents").to_numpy(),
            known.column("is_best").cast(pa.int64()).to_numpy()])

        def start():
            def step(batch: pa.RecordBatch) -> dict:
                found, n = Overlaps(batch, a_sizes, b_sizes), batch.num_rows
                links, rows = found.links(width)
                out = _add_counts(batch, links, rows, sent.value)
                if is_last:
                    a_groups, b_groups = found.groups()
                    ends = np.flatnonzero(np.diff(a_groups, append=-1))
                    for name, of_row in (("n_a", found.a_rows), ("n_b", found.b_rows), ("n_groups", found.a_rows[ends]),
                                         ("n_links", rows)):
                        out[name] = np.bincount(of_row, minlength=n)
                    out["groups"] = _group_texts(found, a_groups, b_groups, n)
                return out
            return step

        return map_batches(aligned, start, results if is_last else dict(list(results.items())[:2]),
                           ["_id"] if is_last else ["_id", "a", "b"])

    results = {**dict.fromkeys(("n_best", "count_sum", "n_a", "n_b", "n_groups", "n_links"), "long"), "groups": "string"}
    aligned = tokens.withColumn("n_best", F.lit(0).cast("long")).withColumn("count_sum", F.lit(0).cast("long"))
    slices = max(1, -(-counts.count() // SLICE_PAIRS))
    for k in range(slices):
        part = counts.filter(F.pmod(F.xxhash64("pair"), F.lit(slices)) == k)
        aligned = counted(aligned, part, k == slices - 1)
    return aligned.select(F.col("_id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
