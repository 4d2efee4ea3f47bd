"""Exact deduplication by content-defined chunk recipes, in Spark's own functions.

Each text is cut into chunks at sentence or line ends, so a cut depends only on
nearby text. A chunk is named by a 64-bit hash, and a document by its *recipe*,
the ordered list of those names. Chunk texts travel once, to verify that a name
stands for a single chunk; after that only recipes are compared. Documents that
hold a name shared by different chunks (a hash collision) are told apart by the
SHA-256 of their text as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duoscore.sources.paths import shared_scratch_root

#: 512 to 4096 characters up to the end of a sentence or line; a plain cut where none comes.
CHUNK_PATTERN = r"(?s).{512,4096}?(?<=[.!?\n。])|.{1,4096}"


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined, they give the text back. An empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def ambiguous_names(texts: DataFrame) -> DataFrame:
    """(name) of chunks whose hash stands for more than one text; ``texts`` has a column ``text``."""
    named = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(
        F.xxhash64("chunk").alias("name"), "chunk"
    )
    verified = named.groupBy("name").agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
    return verified.where(F.col("least") != F.col("most")).select("name")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored. A
    NULL text counts as empty, and all empty texts are equal. Of equal texts the
    largest ``doc_id`` is kept. An empty table gives an empty result.
    """
    shared_scratch_root(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Narrow, and read by several steps below: written once.
    recipes = texts.select(
        "doc_id",
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.transform(chunks(F.col("text")), lambda c: F.xxhash64(c)).alias("recipe"),
    ).checkpoint()
    unsure = (
        recipes.select("doc_id", F.explode("recipe").alias("name"))
        .join(ambiguous_names(texts), on="name", how="left_semi")
        .select("doc_id", F.lit(True).alias("unsure"))
        .distinct()
    )
    keyed = recipes.join(unsure, on="doc_id", how="left").select(
        "doc_id",
        "text_sha256",
        "recipe",
        F.when(F.col("unsure"), F.col("text_sha256")).otherwise("").alias("told_apart"),
        F.size("recipe").alias("n_chunks"),
    )
    groups = keyed.groupBy("recipe", "told_apart").agg(
        F.max("doc_id").alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"),
        F.max("n_chunks").alias("n_chunks"),
    )
    # n_chunks follows from the recipe. As a third key it makes Spark deal out both sides
    # for the join, so that a group with a large share of the rows can be split.
    return keyed.join(groups, on=["recipe", "told_apart", "n_chunks"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when of equal texts only the largest ``doc_id`` does."""
    dropped = duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, on="doc_id", how="left_anti").select(docs.columns)
