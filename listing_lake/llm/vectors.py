"""Near-duplicate vectors by a pigeonhole join over subspaces.

Vectors of cosine ``c`` or more have, at unit length, a squared distance of at
most ``2 - 2c``.  After a rotation that spreads the energy evenly, the
dimensions are cut into four blocks.  The distance is the sum over blocks, so
in at least one block two near vectors stay within that block's share of the
budget.

1. Equal vectors form one class, counted once.
2. In every block, vectors are dealt to ranges of its first coordinate, and
   also visit the next range where the budget reaches it.
3. The vectors of a range meet in one task, or in tasks for every two parts of
   a range that is large.  Pairs within the block's budget are candidates, and
   their cosine is computed in double precision on the full vectors.
4. A near pair counts in the first block whose budget it keeps, so links add
   up without listing pairs; a task returns one row per linked vector.

The number of far vectors that share a range still grows with the table, as
for any exact join at this distance in this many dimensions.

Vectors that are null, empty, zero or hold null or non-finite components link
with nothing.  Vectors of different lengths do not link.  Repeated rows count
as vectors of their own; rows without an id are returned without links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.components import connected_components
from listing_lake.session import work_dir

COSINE = 0.95
BLOCKS = 4
PART_VECTORS = 16384
# Rotated coordinates are whole multiples of 2**-20, so that every task finds
# the same block distances.
UNITS = float(1 << 20)
_TILE = 512


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))[0]


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in rotated whole coordinates, padded to full blocks."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    size = vectors.shape[1]
    out = np.zeros((len(vectors), -(-size // BLOCKS) * BLOCKS))
    out[:, :size] = np.rint(unit @ _rotation(size) * UNITS)
    return out


def _budget(cosine: float, width: int) -> float:
    """Squared distance, in units, that a block may take.  The second term
    covers the rounding of coordinates."""
    return (np.sqrt((2 - 2 * cosine) / BLOCKS) * UNITS + 2 * np.sqrt(width)) ** 2


def _vector(vector: np.ndarray) -> np.ndarray | None:
    """Components in double precision, or None if they cannot link."""
    largest = np.abs(vector).max(initial=0.0)
    if not np.isfinite(largest) or largest == 0:
        return None
    vector = vector + 0.0  # -0.0 equals 0.0
    return vector if 1e-100 < largest < 1e100 else vector / largest


def _place_batches(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed = batch.column("vec_id").to_numpy(), batch.column("vector").to_pylist()
            sizes = np.array([len(p) // 8 for p in packed], np.int32)
            for size in np.unique(sizes):
                chosen = np.flatnonzero(sizes == size)
                vectors = np.frombuffer(b"".join(packed[i] for i in chosen)).reshape(len(chosen), size)
                first = rotated(vectors).reshape(len(chosen), BLOCKS, -1)
                reach = np.sqrt(_budget(cosine, first.shape[2])) + 1
                place = first[:, :, 0] / (2 * reach)
                home, last = np.floor(place).astype(np.int32), np.floor(place + 0.5).astype(np.int32)
                row, block = np.indices(home.shape)
                visits = last > home
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in (
                        (ids[chosen][row.ravel()], ids[chosen][row[visits]]),
                        (np.full(home.size, size, np.int32), np.full(visits.sum(), size, np.int32)),
                        (block.ravel().astype(np.int32), block[visits].astype(np.int32)),
                        (home.ravel(), last[visits]),
                        (np.ones(home.size, bool), np.zeros(visits.sum(), bool)),
                    )],
                    ["vec_id", "size", "block", "range", "home"],
                )

    return run


def _near_pairs(vectors: np.ndarray, home: np.ndarray, sides: np.ndarray, block: int, cosine: float):
    """Index pairs of near vectors that belong to this block.  Two visitors
    meet where one of them is at home."""
    coordinates = rotated(vectors)
    width = coordinates.shape[1] // BLOCKS
    budget = _budget(cosine, width)
    limit = np.float32(budget / UNITS ** 2 + 1e-5)
    lengths = np.linalg.norm(vectors, axis=1)
    across = sides.min() != sides.max()
    places = np.argsort(~home, kind="stable")  # those at home first
    own = (coordinates[places, block * width:(block + 1) * width] / UNITS).astype(np.float32)
    squares, ones = (own ** 2).sum(axis=1)[:, None], np.ones((len(own), 1), np.float32)
    # One product gives all squared distances.
    left, right = np.hstack([own, squares, ones]), np.hstack([-2 * own, ones, squares]).T.copy()
    for top in range(0, int(home.sum()), _TILE):
        rows = left[top:min(top + _TILE, int(home.sum()))]
        for start in range(top, len(own), 4 * _TILE):
            found = np.flatnonzero(rows @ right[:, start:start + 4 * _TILE] <= limit)
            first, second = np.divmod(found, min(4 * _TILE, len(own) - start))
            later = second + start > first + top
            first, second = places[first[later] + top], places[second[later] + start]
            if across:
                wanted = sides[first] != sides[second]
                first, second = first[wanted], second[wanted]
            for at in range(0, len(first), 1 << 15):
                i, j = first[at:at + (1 << 15)], second[at:at + (1 << 15)]
                linked = np.einsum("nd,nd->n", vectors[i], vectors[j]) / (lengths[i] * lengths[j]) >= cosine
                i, j = i[linked], j[linked]
                parts = ((coordinates[i] - coordinates[j]) ** 2).reshape(len(i), BLOCKS, width).sum(axis=2)
                counted = (parts <= budget).argmax(axis=1) == block
                if counted.any():
                    yield i[counted], j[counted]


def _joined(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels after linking pairs, each the smallest index of its group."""
    while True:
        low = np.minimum(labels[i], labels[j])
        after = labels.copy()
        np.minimum.at(after, labels[i], low)
        np.minimum.at(after, labels[j], low)
        after = after[after]
        if (after == labels).all():
            return labels
        labels = after


def _link_task(cosine: float):
    def link(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("vec_id").to_numpy(), kind="stable")
        ids, copies, sides = (table.column(c).to_numpy()[order] for c in ("vec_id", "copies", "part"))
        home = table.column("home").to_numpy(zero_copy_only=False)[order]
        packed = table.column("vector").to_pylist()
        vectors = np.stack([np.frombuffer(packed[k]) for k in order])
        links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, j in _near_pairs(vectors, home, sides, table.column("block")[0].as_py(), cosine):
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            labels = _joined(labels, i, j)
        found = links > 0
        return pa.table({"vec_id": ids[found], "links": links[found], "other": ids[labels[found]]})

    return link


def _class_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("embedding")
        found = [_vector(v.values.to_numpy(zero_copy_only=False)) if v.is_valid else None for v in column]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array([None if v is None else v.tobytes() for v in found], pa.binary())],
            ["vec_id", "vector"],
        )


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Every vector with ``n_links``, ``component_id`` (the smallest vec_id
    reachable by links, itself included) and ``kept``.

    ``vectors`` has a long ``vec_id`` and an array ``embedding``.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "near-vectors")
    vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(
        _class_batches, "vec_id long, vector binary"
    ).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    usable = F.col("vector").isNotNull() & F.col("vec_id").isNotNull()
    rows.where(usable).groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")
    ).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    classes.repartition("vec_id").select("vec_id", "vector").mapInArrow(
        _place_batches(cosine), "vec_id long, size int, block int, range int, home boolean"
    ).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    key = ["size", "block", "range"]
    parts = places.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).cast("int").alias("parts"))
    members = places.join(parts, key).withColumn("part", F.pmod(F.hash("vec_id"), F.col("parts")))
    meeting = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    meeting.join(classes, "vec_id").select(
        "vec_id", "copies", "vector", "home", "part", *key,
        F.least("part", "other").alias("_a"), F.greatest("part", "other").alias("_b"),
    ).groupBy(*key, "_a", "_b").applyInArrow(
        _link_task(cosine), "vec_id long, links long, other long"
    ).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    groups = connected_components(links.select("vec_id", "other"))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    labelled = classes.join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("id"), "left").select(
        F.col("vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
        F.coalesce("component", "vec_id").alias("_component"),
    )
    result = rows.where(usable).join(labelled, "vector").select(
        "vec_id", F.col("_links").alias("n_links"), F.col("_component").alias("component_id")
    ).union(rows.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
