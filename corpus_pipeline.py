"""From crawled documents to packed training sequences.

Documents without an identifiable language go; of exact copies and of near
copies one stays; passages that repeat across documents are cut out; what is
left is packed into sequences of 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duoscore.llm import exact_dedup, language_id, packing, simhash, suffix_dedup
from duoscore.llm.queries import documents, tokenizer_file
from duoscore.llm.storage import stored


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language, by profiles learned from the labelled ones.

    A document without a label gets the language found. Where no document can teach a
    profile, all texts with a letter stay as they are.
    """
    profiles = language_id.train(docs)
    if not profiles:
        return docs.where(language_id.has_letters("text"))
    found = language_id.identify(docs, profiles).select("doc_id", F.col("lang_pred").alias("_found"))
    return (
        docs.join(found.where(F.col("_found") != language_id.UNKNOWN), on="doc_id")
        .withColumn("lang", F.coalesce("lang", "_found"))
        .select(docs.columns)
    )


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest id. All NULL and empty texts are equal."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with close SimHash fingerprints, the one with the smallest id.

    Texts without words have fingerprint zero and are close to each other.
    """
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 280 bytes or more that occur more than once.

    Few passages of over 50 words are shorter than that. A NULL or empty text stays as it is.
    """
    return suffix_dedup.without_repeats(docs, min_bytes=280)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document, or piece of one, in the training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024)


STAGES = [
    ("language identification", identified),
    ("exact deduplication", without_exact_copies),
    ("near deduplication", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a table folder; each stage's result is kept on disk for the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
