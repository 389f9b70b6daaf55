"""Near-duplicate documents by compressed MinHash sketches.

A document is the set of its distinct five-word shingles.  Its sketch is a
HyperMinHash: shingle hashes fall into 512 buckets by their first bits, and a
bucket keeps of its smallest hash only the number of leading zeros and ten
bits after them.  Runs of nine registers form bands; documents that share a
band are candidates.  Two sets of similarity 0.85 share none of the 56 bands
with a probability of about 4e-7, small sets included.

1. Documents with equal sets form one class, so that exact copies cost one
   row from here on.
2. Classes that share a band, directly or through others, form a family.
3. A family's sets are dealt into parts of bounded size, and every two parts
   meet in one task.  There the registers give an estimate of each pair's
   similarity, corrected for registers that agree by chance; pairs that may
   reach the threshold are confirmed on the full sets.  A pair already
   connected through confirmed links needs no test, and a task returns at
   most one link per class.
4. Confirmed links are closed transitively.

Rows with a null or blank text have no shingles and link with nothing.
Repeated rows give repeated rows.  Documents without an id are judged like
others, but have no id to return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from listing_lake.llm.words import as_long, hash_words, mix, window_hashes
from listing_lake.llm.rows import numbered_rows
from listing_lake.operators.components import connected_components
from listing_lake.session import work_dir

SHINGLE_WORDS = 5
# Similarity threshold in hundredths, compared in integers.
SIMILARITY = 85
BUCKET_BITS = 9
MANTISSA_BITS = 10
BAND_REGISTERS = 9
BANDS = (1 << BUCKET_BITS) // BAND_REGISTERS
# Shingles of one side of a comparison task (8 bytes each).
PART_SHINGLES = 1_000_000
# What a set's sketch adds to the size of a part, so that parts of tiny sets
# stay small too.
SKETCH_COST = 500

# One odd multiplier per register, which orders a set's hashes anew.
_ORDERS = np.random.default_rng(17).integers(0, 1 << 63, 1 << BUCKET_BITS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text of fewer words is
    one shingle.  A-Z are lower-cased first."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(hash_words(words), min(size, len(words))))


def registers(hashes: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of the smallest hash per bucket, 0 for an
    empty bucket.  ``hashes`` are sorted."""
    out = np.zeros(1 << BUCKET_BITS, np.uint16)
    buckets, first = np.unique(hashes >> np.uint64(64 - BUCKET_BITS), return_index=True)
    rest = (hashes[first] << np.uint64(BUCKET_BITS)).astype(np.float64)
    fraction, exponent = np.frexp(rest)
    mantissa = (np.maximum(2 * fraction - 1, 0) * (1 << MANTISSA_BITS)).astype(np.int64)
    zeros = np.minimum(64 - exponent, 62)
    out[buckets.astype(np.int64)] = (zeros << MANTISSA_BITS) + mantissa + 1
    return out


def band_keys(hashes: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """One key per band of a set and its registers; the key includes the
    band's place.

    In a small set most buckets are empty.  Such a register takes the set's
    smallest hash in an order of its own, so that each register agrees with a
    chance of the sets' similarity, whatever their size.
    """
    values = sketch[:BANDS * BAND_REGISTERS].astype(np.uint64)
    empty = np.flatnonzero(values == 0)
    if len(empty):
        values[empty] = (hashes * _ORDERS[empty, None]).min(axis=1)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(40)
    for column in values.reshape(BANDS, BAND_REGISTERS).T:
        keys = mix(keys + column + np.uint64(1))
    return keys


def estimate(sketches: np.ndarray, filled: np.ndarray, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarity of one sketch with each of others, and the number
    of registers it rests on.  ``filled`` is 1.0 where a register has a value.

    Two different minima fall into the same register value with a chance of
    about 0.17 / 2**MANTISSA_BITS at any set size; the share of agreeing
    registers is corrected by it.
    """
    both = filled[others] @ filled[one]
    used = filled[one].sum() + filled[others].sum(axis=1) - both
    equal = np.count_nonzero(sketches[others] == sketches[one], axis=1)
    agree = (equal - (sketches.shape[1] - used)) / used
    chance = 0.17 / (1 << MANTISSA_BITS)
    return (agree - chance) / (1 - chance), used


def similar(a: np.ndarray, b: np.ndarray, similarity: int = SIMILARITY) -> bool:
    """Exact test of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < similarity * len(b):
        return False
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= similarity * (len(a) + len(b) - common)


def confirmed_labels(sets: list[np.ndarray], sides: np.ndarray, similarity: int) -> np.ndarray:
    """Label of each set after linking similar ones; equal labels are linked.

    ``sides`` tells the part a set comes from; with two parts only pairs
    across them are compared, as others meet in another task.
    """
    labels = np.arange(len(sets))
    sketches = np.stack([registers(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    filled = (sketches > 0).astype(np.float32)
    across = sides.min() != sides.max()
    limit = similarity / 100
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        near = (labels[rest] != labels[i]) & (
            100 * np.minimum(sizes[rest], sizes[i]) >= similarity * np.maximum(sizes[rest], sizes[i])
        )
        if across:
            near &= sides[rest] != sides[i]
        rest = rest[near]
        if not len(rest):
            continue
        guess, count = estimate(sketches, filled, i, rest)
        # Five standard deviations of the estimate below the threshold.
        rest = rest[guess >= limit - 5 * np.sqrt(limit * (1 - limit) / count)]
        for j in rest[np.argsort(-sizes[rest], kind="stable")]:
            if labels[j] != labels[i] and similar(sets[i], sets[j], similarity):
                labels[labels == labels[j]] = labels[i]
    return labels


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands = [], [], []
        for text in batch.column("text").to_pylist():
            found = shingles(text)
            sizes.append(len(found))
            keys.append(xxh3_128_digest(found.tobytes()) if len(found) else None)
            bands.append(as_long(band_keys(found, registers(found))) if len(found) else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "bands"],
        )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text).tobytes() for text in batch.column("text").to_pylist()]
        rest = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in rest), pa.array(sets, pa.binary())], [*rest, "shingles"]
        )


def _link_task(similarity: int):
    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        packed = table.column("shingles").to_pylist()
        sets = [np.frombuffer(packed[i], np.uint64) for i in order]
        ids, sides = ids[order], table.column("part").to_numpy()[order]
        labels = confirmed_labels(sets, sides, similarity)
        linked = labels != np.arange(len(labels))
        return pa.table({"doc_id": ids[linked], "other": ids[labels[linked]]})

    return link


def near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Every document with ``n_shingles``, ``component_id`` (the smallest
    doc_id it is linked with, itself included) and ``kept``.

    ``documents`` has a long ``doc_id`` and ``text``.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    folder = work_dir(spark, "near-duplicates")
    rows.mapInArrow(
        _sketch_batches, "doc_id long, n_shingles long, set_key binary, bands array<long>"
    ).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    classes = (
        sketches.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
        .select("set_key", "first.*")
    )
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    links = _confirmed_links(rows, classes, similarity, folder)
    groups = connected_components(links)

    labelled = (
        classes.join(groups, F.col("doc_id") == F.col("id"), "left")
        .select("set_key", F.coalesce("component", "doc_id").alias("_component"))
    )
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(labelled, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _confirmed_links(rows: DataFrame, classes: DataFrame, similarity: int, folder: str) -> DataFrame:
    """Links between classes, named by their smallest doc_id, that connect
    exactly the classes of similar sets."""
    spark = rows.sparkSession
    bands = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = (
        bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where(F.col("low") != F.col("high")).select("band", "low")
    )
    families = connected_components(
        bands.join(shared, "band").where(F.col("doc_id") != F.col("low")).select("doc_id", "low")
    ).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
    members = families.join(classes.select("doc_id", "set_key", "n_shingles"), "doc_id")
    parts = members.groupBy("family").agg(
        F.ceil(F.sum(F.col("n_shingles") + SKETCH_COST) / PART_SHINGLES).cast("int").alias("parts")
    )
    dealt = members.join(parts, "family").select(
        "doc_id", "family", "parts", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part")
    )
    # A repeated row of a document would only meet itself.
    sets = dealt.join(rows.where(F.col("text").isNotNull()), "doc_id").mapInArrow(
        _set_batches, "doc_id long, family long, parts int, part int, shingles binary"
    )
    meeting = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    task = (F.least("part", "other").alias("_a"), F.greatest("part", "other").alias("_b"))
    meeting.select("doc_id", "part", "shingles", "family", *task).groupBy("family", "_a", "_b").applyInArrow(
        _link_task(similarity), "doc_id long, other long"
    ).write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the first row stays.
    Each row is judged by its own text, also where ids repeat or are null."""
    rows = numbered_rows(documents)
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    kept = found.where("kept").select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").select("document.*")
