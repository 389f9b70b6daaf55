"""Corpus jobs over the stored tables, one function per job.

Each takes a session and the folder that holds the Parquet tables, and runs
over whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm import (
    byte_pairs, decontamination, html_text, mixing, near_duplicates, quality, repeats, sharding, vectors, warc,
)
from listing_lake.session import work_dir
from listing_lake.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of sources by weight takes of each document."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-equal vectors, whatever their labels."""
    return vectors.near_vectors(read_table(spark, root, "embeddings"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose shingles nearly agree, and the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every stored page."""
    return html_text.extract_pages(read_table(spark, root, "pages"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without passages of earlier ones."""
    return repeats.repeated_passages(read_table(spark, root, "documents")).drop("kept_text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels."""
    return quality.score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document and its bytes."""
    return sharding.assign_shards(read_table(spark, root, "documents"), columns=["doc_id"])


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages and lists the records read back."""
    return warc.archived_pages(read_table(spark, root, "pages"), f"{work_dir(spark, 'archives')}/pages")


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    ``tokenizers`` is the folder of the rank files, by default the one that
    the environment names in TOKENIZER_DIR.
    """
    vocabulary = byte_pairs.read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pairs.tokenized(read_table(spark, root, "documents"), vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
