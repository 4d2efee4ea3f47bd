"""The operators of this package applied to the tables of a folder, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duoscore.llm import (
    byte_bpe,
    embedding_pairs,
    exact_dedup,
    language_id,
    packing,
    shared_passages,
    simhash,
    suffix_dedup,
    token_alignment,
    token_files,
    warc_zip,
)
from duoscore.sources.paths import fresh_dir


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out() -> F.Column:
    """A fifth of the documents, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings of one label."""
    return embedding_pairs.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), cosine=0.93)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from the token files written for the table."""
    target = fresh_dir(spark, "tokens")
    parts = token_files.write_token_files(documents(spark, folder), target, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(parts, target)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document when passages of 400 repeated bytes are removed."""
    cut = suffix_dedup.remove_repeats(documents(spark, folder), min_bytes=400)
    text = F.make_valid_utf8(F.col("kept").cast("string"))  # a cut can split a character
    return cut.select("*", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text")).drop("kept")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents whose fingerprints differ in at most three bits."""
    return simhash.near_duplicates(documents(spark, folder), shingle_words=3, max_bits=3)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded as byte-level tokens and decoded again."""
    return byte_bpe.round_trip(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with profiles learned from four fifths of them."""
    docs = documents(spark, folder)
    profiles = language_id.train(docs.where(~held_out()))
    return language_id.identify(docs, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the WARC packages written for the table."""
    target = fresh_dir(spark, "warc")
    packages = warc_zip.write_packages(spark.read.parquet(f"{folder}/pages.parquet"), target, min_revisit_bytes=0)
    return warc_zip.read_packages(packages, target)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which one stays."""
    return exact_dedup.duplicate_groups(documents(spark, folder))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.alignment_statistics(documents(spark, folder), *paths)


def first_copies_of_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages of 13 words that an earlier document has."""
    cut = shared_passages.remove_shared_passages(documents(spark, folder), window=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"), F.col("kept").alias("text"))
