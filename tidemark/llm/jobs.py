"""Corpus jobs: each applies one operator to the whole corpus in a data folder.

The tables are ``documents`` (doc_id, text and more), ``labels`` (doc_id, toxic) and
``benchmark`` (text).
Tokenizer definitions come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe_automaton import encode_texts
from tidemark.llm.bpe_rank_queue import encode_by_rank
from tidemark.llm.exact_dedup import DigestIndex, mark_copies
from tidemark.llm.importance import resample_to_target
from tidemark.llm.licenses import scan_licenses
from tidemark.llm.packing import pack_documents
from tidemark.llm.paragraph_dedup import drop_repeated_paragraphs
from tidemark.llm.repetition import score_repetition
from tidemark.llm.sketch_join import similar_documents
from tidemark.llm.suffix_dedup import drop_repeated_substrings
from tidemark.llm.token_alignment import align_tokens
from tidemark.llm.toxicity import score_toxicity
from tidemark.sources.tables import read_table


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON or rank file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenizer_model(name: str, folder: str | None = None) -> bytes:
    """The content of a sentencepiece model file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stays of all documents with the same text."""
    marked = mark_copies(_texts(spark, data_dir), DigestIndex(spark))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    scored = score_toxicity(_texts(spark, data_dir), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, and where it has the basic licence phrases."""
    return scan_licenses(_texts(spark, data_dir)).drop("text")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-pair tokens and of the text decoded from them."""
    encoded = encode_texts(_texts(spark, data_dir), tokenizer_definition("byte_bpe_50k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def multilingual_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's tokens by merge ranks and of the bytes decoded from them."""
    encoded = encode_by_rank(_texts(spark, data_dir), tokenizer_definition("byte_bpe_multi_50k.tiktoken"))
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn to resemble the benchmark texts, with all scores."""
    return resample_to_target(_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, with a digest of the groups."""
    aligned = align_tokens(_texts(spark, data_dir), tokenizer_definition("byte_bpe_50k.json"),
                           tokenizer_model("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of each document and whether it is good enough to keep."""
    return score_repetition(_texts(spark, data_dir)).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = pack_documents(_texts(spark, data_dir), tokenizer_definition("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word runs."""
    return similar_documents(_texts(spark, data_dir)).drop("set_id")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the paragraphs that repeat an earlier one."""
    return drop_repeated_paragraphs(_texts(spark, data_dir))


def texts_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without strings of 100 bytes that occur earlier."""
    cut = drop_repeated_substrings(_texts(spark, data_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
