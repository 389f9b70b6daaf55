"""Benchmark passages in training documents, found by winnowed fingerprints.

A window is a run of 13 words of a benchmark item (a shorter item is one
window).  Of every run of seven 7-word grams, 13 words in all, the smallest
gram hash is a fingerprint.  A document that holds a window therefore shares
at least one fingerprint with it.

1. Benchmark items give a table of windows, and their fingerprints set bits
   in a table of fixed size, which every task receives.  Its size does not
   depend on the benchmark; a large benchmark only lets more candidates pass.
2. One pass over the documents tests their fingerprints against the bits and
   extends each hit to the windows around it.
3. Those candidate windows are joined with the benchmark's windows on 128 bits
   of hash, which settles each of them.

Rows with a null or blank text have no words and no hits.  Every row is
judged by itself, also when ids repeat or are null.  Benchmark items without
an id count as hits, but are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.llm.words import SECOND, as_long, hash_words, mix, window_hashes, winnow
from listing_lake.llm.rows import numbered_rows
from listing_lake.session import work_dir

WINDOW_WORDS = 13
GRAM_WORDS = 7
# A document is contaminated when at least one word in 20 is hit.
WORDS_PER_HIT = 20
# The bit table takes 2**FILTER_BITS / 8 bytes: 4 MB.
FILTER_BITS = 25

# A-Z in lower case; every other ASCII character but digits and letters
# separates words.
_FOLD = bytes(
    c if c >= 128 or chr(c).isdigit() or "a" <= chr(c) <= "z" else c + 32 if "A" <= chr(c) <= "Z" else 32
    for c in range(256)
)

_WINDOWS = pa.struct([("start", pa.int32()), ("size", pa.int32()), ("a", pa.int64()), ("b", pa.int64())])


def text_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


def fingerprints(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's winnowed grams."""
    grams = window_hashes(hashes, GRAM_WORDS)
    chosen = np.unique(winnow(grams, WINDOW_WORDS - GRAM_WORDS + 1))
    return chosen, grams[chosen]


def _short(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints for items shorter than a window: every run of their size."""
    return mix(window_hashes(hashes, size) + np.uint64(size))


def _item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        windows, prints = [], []
        for text in batch.column("text").to_pylist():
            hashes = hash_words(text_words(text))
            size = min(WINDOW_WORDS, len(hashes))
            if not size:
                windows.append([])
                prints.append([])
                continue
            found = zip(as_long(window_hashes(hashes, size)).tolist(),
                        as_long(window_hashes(hashes, size, SECOND)).tolist())
            windows.append([{"start": i, "size": size, "a": a, "b": b} for i, (a, b) in enumerate(found)])
            prints.append(as_long(fingerprints(hashes)[1] if size == WINDOW_WORDS else _short(hashes, size)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), pa.array(windows, pa.list_(_WINDOWS)), pa.array(prints, pa.list_(pa.int64()))],
            ["item_id", "windows", "prints"],
        )


def _bit_table(items: DataFrame) -> np.ndarray:
    """The benchmark's fingerprints as bits; at most 2**FILTER_BITS of them
    reach the session, whatever the benchmark's size."""
    place = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    words = items.select(F.explode("prints").alias("print")).groupBy(
        F.shiftright(place, 6).alias("word")
    ).agg(F.bit_or(F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - FILTER_BITS}) & 63L as int))"
    )).alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _candidates(hashes: np.ndarray, table: np.ndarray, sizes: list[int]) -> list[dict]:
    def known(values):
        place = values >> np.uint64(64 - FILTER_BITS)
        return (table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    found = []
    for size in sizes:
        last = len(hashes) - size
        if last < 0:
            continue
        if size == WINDOW_WORDS:
            places, grams = fingerprints(hashes)
            hits = places[known(grams)]
            around = hits[:, None] - np.arange(WINDOW_WORDS - GRAM_WORDS + 1)
            starts = np.unique(around[(around >= 0) & (around <= last)])
        else:
            starts = np.flatnonzero(known(_short(hashes, size)))
        if len(starts):
            a = as_long(window_hashes(hashes, size)[starts]).tolist()
            b = as_long(window_hashes(hashes, size, SECOND)[starts]).tolist()
            found += [{"start": s, "size": size, "a": x, "b": y} for s, x, y in zip(starts.tolist(), a, b)]
    return found


def _document_batches(shared, sizes: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text").to_pylist():
                words = text_words(text)
                counts.append(len(words))
                found.append(_candidates(hash_words(words), table, sizes) if words else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, pa.list_(_WINDOWS))],
                ["doc_id", "n_words", "windows"],
            )

    return run


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its words, the words inside benchmark windows, the items
    they come from and whether it counts as contaminated.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    and ``text``.  ``items`` lists the ids as text, sorted.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "decontamination")
    window = "array<struct<start int, size int, a long, b long>>"
    benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _item_batches, f"item_id string, windows {window}, prints array<long>"
    ).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    known = items.select("item_id", F.inline("windows")).select("item_id", "size", "a", "b").distinct()
    sizes = sorted(r["size"] for r in known.select("size").distinct().collect())  # 13 at most
    shared = spark.sparkContext.broadcast(_bit_table(items))

    documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _document_batches(shared, sizes), f"doc_id long, n_words long, windows {window}"
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")

    candidates = rows.where(F.size("windows") > 0).select("row", F.inline("windows"))
    hits = candidates.join(known.select("size", "a", "b").distinct(), ["size", "a", "b"], "left_semi")
    end = F.col("start") + F.col("size")
    before = Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hits.select("row", "start", "size", end.alias("end"))
        .withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
        .groupBy("row")
        .agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "done"))).alias("hit"))
    )
    named = (
        candidates.select("row", "size", "a", "b").distinct()
        .join(known.where(F.col("item_id").isNotNull()), ["size", "a", "b"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("item_id")).alias("found"))
    )
    n_hit = F.coalesce("hit", F.lit(0)).cast("long")
    return (
        rows.select("row", "doc_id", "n_words").join(covered, "row", "left").join(named, "row", "left")
        .select(
            "doc_id", "n_words", n_hit.alias("n_hit"),
            F.coalesce("found", F.array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (n_hit * WORDS_PER_HIT >= F.col("n_words"))).alias("contaminated"),
        )
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns.  Each row
    is judged by its own text, also where ids repeat or are null."""
    rows = numbered_rows(documents)
    bad = contamination(rows.select(F.col("row").alias("doc_id"), "document.text"), benchmark).where("contaminated")
    return rows.join(bad.select(F.col("doc_id").alias("row")), "row", "left_anti").select("document.*")
