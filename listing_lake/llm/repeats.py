"""Long passages that repeat across documents, removed after their first use.

A passage repeats when 50 consecutive words of a document also occur in a
document with a smaller id.

1. Of every 26 consecutive 25-word grams, 50 words in all, the smallest gram
   hash is an anchor, so equal passages have equal anchors.
2. Documents that are copies as a whole are settled by one hash.
3. The others are joined on their anchors.  Around anchors that two or more
   documents share, the match is extended word by word both ways: every
   50-word window that chose such an anchor is looked up among all documents,
   and gives the smallest document that holds it.
4. Overlapping windows that an earlier document holds merge into maximal
   repeats, and their words are removed.

All lookups are minimums with map-side partial results, so a passage that a
third of all documents share costs each task one row.  Windows are told apart
by 64 bits of hash.

A null text has no words.  Rows without an id are kept whole and take no part.
Rows with the same id do not remove each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from listing_lake.llm.words import as_long, hash_words, split_words, window_hashes, winnow
from listing_lake.session import work_dir

PASSAGE_WORDS = 50
GRAM_WORDS = 25


def anchors(hashes: np.ndarray) -> np.ndarray:
    """The anchor of every passage of a text, in order; empty for short texts."""
    if len(hashes) < PASSAGE_WORDS:
        return np.empty(0, np.uint64)
    grams = window_hashes(hashes, GRAM_WORDS)
    return grams[winnow(grams, PASSAGE_WORDS - GRAM_WORDS + 1)]


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, keys, digests, chosen = [], [], [], []
        for text in batch.column("text").to_pylist():
            words = split_words(text)
            joined = b" ".join(words)
            counts.append(len(words))
            keys.append(xxh3_128_digest(joined))
            digests.append(sha256(joined).hexdigest())
            chosen.append(as_long(np.unique(anchors(hash_words(words)))) if len(words) >= PASSAGE_WORDS else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(digests, pa.string()), pa.array(chosen, pa.list_(pa.int64()))],
            ["doc_id", "n_words", "text_key", "whole_sha256", "anchors"],
        )


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, keys = [], []
        for text, shared in zip(batch.column("text").to_pylist(), batch.column("shared")):
            words = split_words(text)
            keys.append(xxh3_128_digest(b" ".join(words)))
            hashes = hash_words(words)
            own = as_long(anchors(hashes))
            repeated = np.isin(own, shared.values.to_numpy())
            found.append(as_long(np.unique(window_hashes(hashes, PASSAGE_WORDS)[repeated])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "windows"],
        )


def without_windows(words: list[bytes], repeated: np.ndarray) -> list[bytes]:
    """The words outside the passages that start where ``repeated`` is true."""
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    change[starts] += 1
    np.subtract.at(change, starts + PASSAGE_WORDS, 1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _kept_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, removed, texts = [], [], []
        for text, windows in zip(batch.column("text").to_pylist(), batch.column("repeated")):
            words = split_words(text)
            keys.append(xxh3_128_digest(b" ".join(words)))
            own = as_long(window_hashes(hash_words(words), PASSAGE_WORDS))
            kept = without_windows(words, np.isin(own, windows.values.to_numpy()))
            removed.append(len(words) - len(kept))
            texts.append(b" ".join(kept).decode("utf-8"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(removed, pa.int64()),
             pa.array(texts, pa.string())],
            ["doc_id", "text_key", "removed", "kept_text"],
        )


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept
    words joined by one space) and ``kept_text``, which is null where no word
    or every word is removed.

    ``documents`` has a long ``doc_id`` and ``text``.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "repeats")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(
        _profile_batches,
        "doc_id long, n_words long, text_key binary, whole_sha256 string, anchors array<long>",
    ).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")

    long_texts = profiles.where((F.col("n_words") >= PASSAGE_WORDS) & F.col("doc_id").isNotNull())
    firsts = long_texts.groupBy("text_key").agg(F.min(F.struct("doc_id", "anchors")).alias("first")).select(
        "text_key", F.col("first.doc_id").alias("first_id"), F.col("first.anchors").alias("anchors")
    )
    firsts.write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")

    seeds = firsts.select(F.col("first_id").alias("doc_id"), F.explode("anchors").alias("anchor"))
    shared = _shared(seeds, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
    texts.where(F.length("text") >= 2 * PASSAGE_WORDS - 1).join(shared, "doc_id").write.parquet(f"{folder}/matching")
    matching = spark.read.parquet(f"{folder}/matching")

    matching.mapInArrow(_window_batches, "doc_id long, text_key binary, windows array<long>").write.parquet(
        f"{folder}/windows"
    )
    windows = spark.read.parquet(f"{folder}/windows").select("doc_id", F.explode("windows").alias("window"))
    repeated = (
        _shared(windows, "window").where(F.col("doc_id") != F.col("first"))
        .groupBy("doc_id").agg(F.collect_set("window").alias("repeated"))
    )
    matching.select("doc_id", "text").join(repeated, "doc_id").mapInArrow(
        _kept_batches, "doc_id long, text_key binary, removed long, kept_text string"
    ).write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept").dropDuplicates(["doc_id", "text_key"])

    copy = F.col("first_id") < F.col("doc_id")
    return (
        profiles.select("doc_id", "n_words", "text_key", "whole_sha256")
        .join(firsts.select("text_key", "first_id"), "text_key", "left")
        .join(kept, ["doc_id", "text_key"], "left")
        .select(
            "doc_id",
            "n_words",
            F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
            F.when(copy, F.sha2(F.lit(""), 256))
            .otherwise(F.coalesce(F.sha2("kept_text", 256), F.col("whole_sha256"))).alias("kept_sha256"),
            F.when(~F.coalesce(copy, F.lit(False)), F.col("kept_text")).alias("kept_text"),
        )
    )


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs in two or more documents, with the first."""
    first = rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("_last"))
    return rows.join(first.where(F.col("first") != F.col("_last")).drop("_last"), key)
